"""Top-n operators that limit rows within each partition before the shuffle."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    collect_list,
    count,
    lit,
    monotonically_increasing_id,
    posexplode,
    row_number,
    sort_array,
    spark_partition_id,
    struct,
)

from topicloom.sources.scratch import materialize

_MAX_TOP_N_ROWS = 10_000


def validate_count(n: object, name: str = "n") -> int:
    """Check that a row count is an integer and return it, clamping negative values to zero."""
    if isinstance(n, bool) or not isinstance(n, int):
        raise ValueError(f"{name} must be an integer, not {n!r}")
    return max(n, 0)


def with_row_numbers(df: DataFrame, sort_keys: Sequence[Column | str]) -> DataFrame:
    """Add a 1-based row number, ``place``, in ascending key order. The input must be small."""
    collected = df.select(
        collect_list(struct(struct(*sort_keys), struct("*").alias("row"))).alias(
            "entries"
        )
    )
    numbered = collected.select(
        posexplode(sort_array("entries")).alias("position", "entry")
    )
    return numbered.select("entry.row.*", (col("position") + 1).alias("place"))


def top_rows(df: DataFrame, sort_keys: Sequence[Column | str], n: int) -> DataFrame:
    """Return the first ``n`` rows in ascending key order, with a 1-based ``place``."""
    return with_row_numbers(df.orderBy(*sort_keys).limit(validate_count(n)), sort_keys)


def paginate_rows(
    df: DataFrame, sort_keys: Sequence[Column | str], offset: int, n: int
) -> DataFrame:
    """Skip ``offset`` rows in ascending key order and return the next ``n``, with a global 1-based ``place``.

    Small offsets use a top-n. Larger ones use a range-partitioned sort and derive row numbers from partition sizes.
    """
    offset = validate_count(offset, "offset")
    n = validate_count(n)
    if offset + n <= _MAX_TOP_N_ROWS:
        ranked = top_rows(df, sort_keys, offset + n)
    else:
        sorted_df = df.orderBy(*sort_keys).withColumn(
            "_row", monotonically_increasing_id()
        )
        partitioned = materialize(sorted_df.withColumn("_range", spark_partition_id()))
        partition_stats = partitioned.groupBy("_range").agg(
            count("*").alias("size"), F.max("_row").alias("last")
        )
        id_offset = F.sum("size").over(
            Window.partitionBy(lit(0)).orderBy("_range")
        ) - col("last")
        joined = partitioned.join(
            broadcast(partition_stats.select("_range", id_offset.alias("_shift"))),
            "_range",
        )
        ranked = joined.select(
            *df.columns, (col("_row") + col("_shift")).alias("place")
        )
    return ranked.filter(col("place").between(offset + 1, offset + n))


def filter_by_rank(
    df: DataFrame,
    rank: Column,
    group_cols: Sequence[str],
    sort_keys: Sequence[Column | str],
    n: int,
) -> DataFrame:
    """Keep the rows whose ``rank`` within their group is at most ``n``, adding the rank as ``place``.

    Each partition shuffles only its top-ranked rows per group, so groups can be of any size. Spark does
    this itself for ``n`` up to ``windowGroupLimitThreshold``; above that, each partition is ranked explicitly first.
    """

    def apply_rank_limit(input_df: DataFrame, *partition_cols: str) -> DataFrame:
        ranked = input_df.withColumn(
            "place", rank.over(Window.partitionBy(*partition_cols).orderBy(*sort_keys))
        )
        return ranked.filter(col("place") <= n)

    n = validate_count(n)
    if n > int(
        df.sparkSession.conf.get("spark.sql.optimizer.windowGroupLimitThreshold")
    ):
        df = apply_rank_limit(
            df.withColumn("_split", spark_partition_id()), *group_cols, "_split"
        ).drop("_split")
    return apply_rank_limit(df, *group_cols)


def top_per_group(
    df: DataFrame, group_cols: Sequence[str], sort_keys: Sequence[Column | str], n: int
) -> DataFrame:
    """Return the first ``n`` rows per group, with a 1-based ``place``. Groups can be of any size."""
    return filter_by_rank(df, row_number(), group_cols, sort_keys, n)
