"""Pipeline that converts raw documents into packed training sequences.

Each stage takes a SparkSession, the previous stage's output, and the data directory. All stages except the
last preserve the input columns, regardless of how any extra columns are named. Every stage processes texts
of any length without truncation and returns an empty DataFrame for empty input.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from topicloom.llm.exact_dedup import drop_exact_duplicates
from topicloom.llm.frames import stored
from topicloom.llm.mixing import mix_documents, assign_copy_numbers
from topicloom.llm.quality import drop_low_quality
from topicloom.llm.queries import MIXTURE, pack_for_training, read_table
from topicloom.llm.simhash import drop_near_duplicates


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that are too short, too repetitive or atypical for their language.

    Null and empty texts count as too short. A text with no language is compared only with corpus-wide character
    statistics. Duplicate rows are kept or dropped together, and other columns are ignored.
    """
    return drop_low_quality(docs)


def remove_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate identical texts, keeping the document with the largest id.

    Null and empty texts are treated as equal, null ids have the lowest priority, and duplicate rows collapse to one.
    """
    return drop_exact_duplicates(docs, keep="largest")


def remove_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove near duplicates by SimHash fingerprint, keeping the document with the smallest id in each group.

    Null and blank texts form one group. Rows with the same id are kept or dropped together. Null ids are always kept.
    """
    return drop_near_duplicates(docs, shingle_words=4, max_distance=4)


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample one shuffled epoch with each source at its target proportion. Copies keep the original document id.

    A null source is treated as its own source. Duplicate rows are counted separately and get the same number of
    copies. Text, null or not, is ignored except as the sampling key for rows with a null id.
    """
    return mix_documents(docs, **MIXTURE)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Assign each piece of each document copy to a 1024-token sequence, to be built by ``assemble_sequences``.

    Rows are keyed by ``doc_id``, ``copy`` and ``piece``, and contain the token ``ids`` and the copy's ``shuffle_key``
    in the mixture. A null or empty text yields only the end token. Duplicate rows are treated as copies, and rows
    with a null id are packed normally.
    """
    return pack_for_training(
        assign_copy_numbers(docs.select("doc_id", "text")), keep=["copy", "shuffle_key"]
    )


STAGES = [
    ("quality_rules", filter_quality),
    ("exact_dedup", remove_exact_copies),
    ("simhash_near_dedup", remove_near_copies),
    ("source_mixing", mix),
    ("best_fit_packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table, materializing each result in shared storage for the next stage."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir))
    return docs
