"""Read and write the intermediate JSON Lines folders that pass articles between pipeline stages."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, exists, raise_error, size, when

from topicloom.functions.text import join_tokens, split_tokens
from topicloom.sources.files import read_json_lines, write_json_lines

ARTICLE_KEY = ("source", "record_id")
_KEY_SCHEMA = "source string, record_id bigint"


def _read_with_required_key(spark: SparkSession, folder: str, schema: str) -> DataFrame:
    """Read a stage folder, failing on null article keys because the stages join and partition on them."""
    missing_key_error = raise_error(
        f"{folder} has articles without a key; prepare_corpus_folder gives them one"
    )
    records = read_json_lines(spark, folder, f"{_KEY_SCHEMA}, {schema}")
    return records.withColumns(
        {name: coalesce(name, missing_key_error) for name in ARTICLE_KEY}
    )


def read_corpus(spark: SparkSession, folder: str, with_path: bool = False) -> DataFrame:
    """Read a corpus folder. A corpus built from raw files also has each article's source ``path``."""
    return _read_with_required_key(
        spark, folder, f"{'path string, ' if with_path else ''}article string"
    )


def write_lemmas(articles: DataFrame, folder: str) -> None:
    """Overwrite ``folder`` with each article's comma-separated lemmas.

    Empty arrays and lemmas containing a comma do not round-trip in this format, so the original
    array is also stored for those rare articles.
    """
    lemmas = col("lemmas")
    is_lossy = (size(lemmas) == 0) | exists(lemmas, lambda lemma: lemma.contains(","))
    records = articles.select(
        *ARTICLE_KEY,
        join_tokens(lemmas).alias("lemma_text"),
        when(is_lossy, lemmas).alias("lemmas"),
    )
    write_json_lines(records, folder)


def read_lemmas(spark: SparkSession, folder: str) -> DataFrame:
    """Read a lemma folder, restoring each article's original ``lemmas`` array."""
    records = _read_with_required_key(
        spark, folder, "lemmas array<string>, lemma_text string"
    )
    return records.withColumn("lemmas", coalesce("lemmas", split_tokens("lemma_text")))


def read_learned_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Read article vectors built from learned word vectors."""
    return _read_with_required_key(spark, folder, "n_lemmas int, vector array<double>")


def read_feature_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Read article vectors built from pretrained word vectors."""
    return _read_with_required_key(
        spark, folder, "n_tokens int, n_known int, vector array<double>"
    )
