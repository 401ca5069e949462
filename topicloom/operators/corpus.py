"""Combine news sources with different schemas into one corpus of articles."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_position, coalesce, col, lit

from topicloom.operators.ranking import paginate_rows
from topicloom.sources.files import create_local_dataframe
from topicloom.sources.news import NEWS_SOURCES, NewsSource


def project_article(
    source: NewsSource, records: DataFrame, extra_cols: Sequence[str] = ()
) -> DataFrame:
    """Project a source's records to ``source``, ``record_id``, a nullable ``article`` and ``extra_cols``."""
    available_cols = {column.lower() for column in records.columns}
    missing_cols = [
        column
        for column in ("record_id", *source.text_columns)
        if column.lower() not in available_cols
    ]
    if missing_cols:
        raise ValueError(f"the source {source.name} lacks the columns {missing_cols}")
    article = coalesce(*source.text_columns)
    return records.select(
        lit(source.name).alias("source"),
        "record_id",
        article.alias("article"),
        *extra_cols,
    )


def union_sources(sources: Iterable[DataFrame]) -> DataFrame:
    """Union all sources by column name, keeping duplicates."""
    return reduce(DataFrame.unionByName, sources)


def drop_null_text(df: DataFrame, text_col: str = "article") -> DataFrame:
    """Drop rows with null text. Empty and whitespace-only strings are kept."""
    return df.filter(col(text_col).isNotNull())


def combine_sources(
    sources: Mapping[NewsSource, DataFrame], extra_cols: Sequence[str] = ()
) -> DataFrame:
    """Build the corpus from all records with a non-null article, leaving the text unchanged."""
    return drop_null_text(
        union_sources(
            project_article(source, df, extra_cols) for source, df in sources.items()
        )
    )


def row_counts(sources: Mapping[NewsSource, DataFrame]) -> DataFrame:
    """Count records, articles and dropped records per source, plus a ``total`` row. Empty sources report zeros."""
    records = union_sources(
        project_article(source, df) for source, df in sources.items()
    )
    counts = records.select(
        "source",
        lit(1).alias("n_records"),
        col("article").isNotNull().cast("int").alias("n_articles"),
    )
    schema = "source string, n_records int, n_articles int"
    zero_counts = create_local_dataframe(
        records.sparkSession, [(source.name, 0, 0) for source in sources], schema
    )
    return (
        counts.unionByName(zero_counts)
        .rollup("source")
        .agg(
            F.sum("n_records").alias("n_records"),
            F.sum("n_articles").alias("n_articles"),
        )
        .fillna({"source": "total"})
        .withColumn("n_dropped", col("n_records") - col("n_articles"))
    )


def corpus_order(sources: Sequence[NewsSource] = NEWS_SOURCES) -> list[Column]:
    """Return the corpus sort keys: position in ``sources``, then ``record_id``."""
    return [
        array_position(lit([source.name for source in sources]), col("source")),
        col("record_id"),
    ]


def corpus_slice(articles: DataFrame, offset: int, n: int) -> DataFrame:
    """Return ``n`` articles starting at ``offset`` in corpus order, with their zero-based ``position``."""
    page = paginate_rows(articles, corpus_order(), offset, n)
    return page.withColumn("position", col("place").cast("bigint") - 1).drop("place")
