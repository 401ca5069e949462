"""Per-key row numbering that handles skewed groups too large for a single task."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, row_number, spark_partition_id

from topicloom.llm.frames import look_up, get_shuffle_partitions, stored

MAX_ROWS_PER_TASK = 100_000


def add_row_number_by_key(
    df: DataFrame,
    key: str,
    order_cols: Sequence[str],
    task_rows: int = MAX_ROWS_PER_TASK,
) -> DataFrame:
    """Drop rows with a null ``key`` and add a 1-based ``number`` within each key, ascending by ``order_cols``.

    Groups larger than ``task_rows`` are range-partitioned into ranges of about that size. Each range is numbered
    separately, then offset by the row count of the preceding ranges. Nulls sort first, and ties break arbitrarily.
    """
    df = df.filter(col(key).isNotNull())

    def row_number_over(*partition_cols: str) -> Column:
        return (
            row_number()
            .over(Window.partitionBy(*partition_cols).orderBy(*order_cols))
            .cast("bigint")
        )

    skewed_keys = stored(
        df.groupBy(key).agg(count("*").alias("_size")).filter(col("_size") > task_rows)
    )
    n_skewed_rows = skewed_keys.agg(F.sum("_size")).first()[0]
    if not n_skewed_rows:
        return df.withColumn("number", row_number_over(key))

    with_sizes = look_up(df, skewed_keys, key)
    unskewed = with_sizes.filter(col("_size").isNull()).select(
        *df.columns, row_number_over(key).alias("number")
    )
    # Use the input partition id as a tiebreaker so that even identical rows can be split across ranges.
    skewed = with_sizes.filter(col("_size").isNotNull()).withColumn(
        "_split", spark_partition_id()
    )
    n_ranges = max(
        math.ceil(n_skewed_rows / task_rows), get_shuffle_partitions(df.sparkSession)
    )
    repartitioned = skewed.repartitionByRange(n_ranges, key, *order_cols, "_split")
    with_ranges = stored(repartitioned.withColumn("_range", spark_partition_id()))
    offset = F.sum("_size").over(Window.partitionBy(key).orderBy("_range")) - col(
        "_size"
    )
    counts = with_ranges.groupBy(key, "_range").agg(count("*").alias("_size"))
    with_offsets = with_ranges.join(
        counts.select(key, "_range", offset.alias("_before")), [key, "_range"]
    )
    return unskewed.union(
        with_offsets.select(
            *df.columns, col("_before") + row_number_over(key, "_range")
        )
    )
