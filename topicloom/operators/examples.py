"""Parse, join and split labelled vectors for training."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, concat_ws, lit, raise_error, when

from topicloom.functions.numbers import deterministic_uniform
from topicloom.functions.parsing import parse_vector
from topicloom.functions.reuse import pushdown_barrier
from topicloom.operators.catalog import Catalog
from topicloom.operators.lexicon import WORD_VECTOR_WIDTH


def parse_examples(
    df: DataFrame, catalog: Catalog, width: int = WORD_VECTOR_WIDTH
) -> DataFrame:
    """Add ``features``, ``label`` and a ``status`` of ``ok``, ``bad_vector`` or ``unknown_topic``."""
    status = when(col("features").isNull(), "bad_vector").when(
        col("label").isNull(), "unknown_topic"
    )
    return (
        df.withColumn(
            "features", pushdown_barrier(parse_vector(col("article_embedding"), width))
        )
        .withColumn("label", catalog.index_of(col("topic")))
        .withColumn("status", status.otherwise("ok"))
    )


def filter_valid_examples(examples: DataFrame) -> DataFrame:
    """Return the parsed examples that have both a vector and a label."""
    return examples.filter(col("status") == "ok").select(
        "example_id", "topic", "features", "label"
    )


def filter_invalid_examples(examples: DataFrame) -> DataFrame:
    """Return the invalid examples with their raw values and error ``status``."""
    return examples.filter(col("status") != "ok").select(
        "example_id", "article_embedding", "topic", "status"
    )


def _unpaired_key_error(key: Sequence[str]) -> Column:
    return raise_error(
        concat_ws(" ", lit("not exactly one vector and one label for"), *key)
    )


def require_unique(df: DataFrame, key: Sequence[str]) -> None:
    """Raise ``ValueError`` on a duplicate key. Only the key columns are read and shuffled."""
    duplicate = df.groupBy(*key).count().filter(col("count") > 1).first()
    if duplicate:
        raise ValueError(f"a key occurs more than once: {duplicate}")


def as_examples(df: DataFrame, key: Sequence[str], catalog: Catalog) -> DataFrame:
    """Convert rows with ``vector`` and ``topic`` to examples with ``features``, ``label`` and ``topic``.

    The job fails if either input column is null or a topic is not in the catalog.
    """
    features = coalesce(col("vector").cast("array<float>"), _unpaired_key_error(key))
    label = catalog.index_of(coalesce("topic", _unpaired_key_error(key)), strict=True)
    return df.select(*key, features.alias("features"), label.alias("label"), "topic")


def attach_labels(
    vectors: DataFrame, labels: DataFrame, key: Sequence[str], catalog: Catalog
) -> DataFrame:
    """Join separately stored vectors and labels on ``key``, then apply ``as_examples``.

    A join key is needed because texts are not unique and row order is not preserved.
    """
    for df in (vectors, labels):
        require_unique(df, key)
    joined = vectors.select(*key, "vector").join(
        labels.select(*key, "topic"), list(key), "full"
    )
    return as_examples(joined, key, catalog)


def split_examples(
    examples: DataFrame,
    key: Sequence[str],
    test: float = 0.1,
    validation: float = 0.1,
    seed: int = 42,
) -> DataFrame:
    """Add a ``split`` column assigning each example to the train, validation or test set.

    ``test`` is a fraction of all examples, and ``validation`` a fraction of the remainder. The assignment
    depends only on the key and seed, so it is stable when other examples are added or removed.
    """
    draw = deterministic_uniform(seed, *key)
    split = (
        when(draw < test, "test")
        .when(draw < test + (1 - test) * validation, "validation")
        .otherwise("train")
    )
    return examples.withColumn("split", split)


def filter_by_split(examples: DataFrame, *splits: str) -> DataFrame:
    """Return the examples in the given splits."""
    return examples.filter(col("split").isin(*splits))
