"""Queries that run each operator on the tables in a data directory, using production parameters.

Results contain digests in place of full text; call the operators directly to get the text.
"""

from __future__ import annotations

import os
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, crc32, lit, lower, lpad, sha2, size

from topicloom.llm.chats import format_chats
from topicloom.llm.exact_dedup import find_exact_duplicates
from topicloom.llm.language_model import fit_ngram_model
from topicloom.llm.mixing import mix_sources
from topicloom.llm.packing import pack_documents
from topicloom.llm.quality import METRIC_COLUMNS, DECISION_COLUMNS, evaluate_quality
from topicloom.llm.simhash import find_near_duplicates
from topicloom.llm.substring_dedup import remove_repeated_passages
from topicloom.llm.suffix_dedup import remove_repeated_bytes
from topicloom.llm.token_files import checksum, write_token_files
from topicloom.llm.url_filter import (
    UrlRule,
    filter_urls,
    fit_url_model,
    label_by_host_words,
)
from topicloom.sources.scratch import create_scratch_folder

URL_RULES = (
    UrlRule("block", "net", "/"),
    UrlRule("allow", "example.net", "/en/"),
    UrlRule("block", "example.com", "/de/"),
    UrlRule("allow", "org", "/fr/"),
)

# Source weights for the training mixture. Each unlisted source has weight 1, regardless of its size.
MIXTURE = {
    "weights": {"src0": 2, "src1": 4, "src2": 4, "src3": 2, "src4": 0.5, "src5": 0.5},
    "other_weight": 1,
}


def read_table(spark: SparkSession, data: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data}/{name}.parquet")


def simhash_dedup(spark: SparkSession, data: str) -> DataFrame:
    """Return each document's SimHash fingerprint and near-duplicate group."""
    groups = find_near_duplicates(
        read_table(spark, data, "documents"), shingle_words=4, max_distance=4, seed=42
    )
    return groups.withColumn("fingerprint", lpad(lower(F.hex("fingerprint")), 16, "0"))


def url_filter(spark: SparkSession, data: str, labels: str | None = None) -> DataFrame:
    """Classify each page's URL using ``URL_RULES``, falling back to a boosted tree model.

    The model is trained on the ``url`` and ``blocked`` columns at ``labels``, or by default on hostname keyword labels.
    """
    pages = read_table(spark, data, "pages").select("page_id", "url")
    model = fit_url_model(
        spark.read.parquet(labels) if labels else label_by_host_words(pages)
    )
    return filter_urls(pages, model, URL_RULES).drop("url")


def substring_dedup(spark: SparkSession, data: str) -> DataFrame:
    """Report each document's removed passages: runs of 13 or more words also found in a document with a smaller id."""
    deduped_df = remove_repeated_passages(
        read_table(spark, data, "documents"), min_words=13
    )
    return deduped_df.select(
        "doc_id",
        "n_words",
        "n_removed",
        sha2("kept_text", 256).alias("kept_sha256"),
        "spans",
    )


def perplexity_scores(spark: SparkSession, data: str) -> DataFrame:
    """Score every document with a trigram model trained on 80% of the documents, holding out the other 20%."""
    docs = read_table(spark, data, "documents")
    is_held_out = (crc32(col("doc_id").cast("string")) % 5).eqNullSafe(1)
    model = fit_ngram_model(docs.filter(~is_held_out), order=3)
    train_tokens = lit(model.n_tokens).cast("bigint").alias("train_tokens")
    return model.score(docs).select(
        "doc_id",
        is_held_out.alias("held_out"),
        "n_tokens",
        "n_known",
        train_tokens,
        "base_score",
        "score",
        "perplexity",
    )


def suffix_dedup(spark: SparkSession, data: str) -> DataFrame:
    """Report each document's removed spans: 100-byte substrings that also occur at an earlier offset in the corpus."""
    deduped_df = remove_repeated_bytes(
        read_table(spark, data, "documents"), min_bytes=100
    )
    summary_df = deduped_df.withColumns(
        {
            "n_spans": size("spans").cast("bigint"),
            "kept_sha256": sha2("kept_bytes", 256),
        }
    )
    return summary_df.select(
        "doc_id", "n_bytes", "n_removed", "n_spans", "kept_sha256", "spans"
    )


def exact_dedup(spark: SparkSession, data: str) -> DataFrame:
    """Return each document's exact-duplicate group, marking the largest id as the one to keep."""
    return find_exact_duplicates(read_table(spark, data, "documents"), keep="largest")


def quality_rules(spark: SparkSession, data: str) -> DataFrame:
    """Return each document's quality metrics and filter decision, using references fitted on all documents."""
    return evaluate_quality(read_table(spark, data, "documents")).select(
        "doc_id", *METRIC_COLUMNS, *DECISION_COLUMNS
    )


def chat_formatting(spark: SparkSession, data: str) -> DataFrame:
    """Render conversations as ChatML, excluding any that is a prefix of a longer one."""
    return format_chats(read_table(spark, data, "conversations"))


def source_mixing(spark: SparkSession, data: str) -> DataFrame:
    """Sample one shuffled epoch of documents, weighting sources according to ``MIXTURE``."""
    return mix_sources(read_table(spark, data, "documents"), **MIXTURE)


def sequence_packing(spark: SparkSession, data: str) -> DataFrame:
    """Pack documents into 1024-token sequences and return the position of each document chunk."""
    return pack_for_training(read_table(spark, data, "documents"), with_ids=False)


def pack_for_training(
    docs: DataFrame,
    with_ids: bool = True,
    keep: Sequence[str] = (),
    tokenizer_dir: str | None = None,
) -> DataFrame:
    """Pack documents using the byte-level BPE tokenizer in ``tokenizer_dir`` (default: ``$TOKENIZER_DIR``)."""
    tokenizer_file = _tokenizer_file("byte_bpe_50k.json", tokenizer_dir)
    return pack_documents(
        docs, tokenizer_file, capacity=1024, end_id=2, with_ids=with_ids, keep=keep
    )


def token_output(
    spark: SparkSession,
    data: str,
    output: str | None = None,
    tokenizer_dir: str | None = None,
) -> DataFrame:
    """Write each document's token ids to the new directory ``output`` and read its location back from the files."""
    tokenizer_file = _tokenizer_file("word_bpe_49k.json", tokenizer_dir)
    output = output or create_scratch_folder(spark)
    token_files = write_token_files(
        read_table(spark, data, "documents"), output, tokenizer_file, end_id=2
    )
    return token_files.documents().select(
        "doc_id", "start", "n_tokens", checksum("ids").alias("ids_crc32")
    )


def _tokenizer_file(filename: str, tokenizer_dir: str | None) -> str:
    return f"{tokenizer_dir or os.environ['TOKENIZER_DIR']}/{filename}"
