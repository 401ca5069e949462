"""DataFrame helpers shared by the operators, using only built-in Spark functions."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    from_json,
    lit,
    octet_length,
    struct,
    to_json,
)

from topicloom.operators.distribution import join_salted, max_broadcast_bytes
from topicloom.sources.files import estimate_scan_bytes
from topicloom.sources.scratch import create_scratch_folder


class AliasedFrame:
    """A DataFrame whose columns are aliased to avoid name collisions with intermediate columns."""

    def __init__(self, df: DataFrame):
        self._names = df.columns
        self.columns = [f"_input{index}" for index in range(len(self._names))]
        self.rows = df.toDF(*self.columns)

    def __getitem__(self, name: str) -> Column:
        if name not in self._names:
            raise ValueError(f"there is no column {name} among {self._names}")
        return col(self.columns[self._names.index(name)])

    def restore(self, df: DataFrame, *result_cols: str) -> DataFrame:
        """Restore the original column names and append ``result_cols``, which replace input columns of the same name."""
        replaced = {name.lower() for name in result_cols}
        input_cols = [
            col(alias).alias(name)
            for alias, name in zip(self.columns, self._names)
            if name.lower() not in replaced
        ]
        return df.select(*input_cols, *result_cols)


def null_to_empty(text: Column | str) -> Column:
    """Replace nulls in a text column with the empty string."""
    return coalesce(text, lit(""))


def get_shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def stored(df: DataFrame) -> DataFrame:
    """Materialize a DataFrame to shared storage, which truncates its lineage and survives executor loss."""
    path = f"{create_scratch_folder(df.sparkSession)}/rows"
    df.write.parquet(path, compression="zstd")
    return df.sparkSession.read.schema(df.schema).parquet(path)


def ensure_min_parallelism(df: DataFrame) -> DataFrame:
    """Repartition an input that is too small to give every core a split. Larger inputs are not shuffled."""
    spark = df.sparkSession
    cores = spark.sparkContext.defaultParallelism
    split_bytes = spark._jsparkSession.sessionState().conf().filesMaxPartitionBytes()
    return (
        df.repartition(cores) if estimate_scan_bytes(df) < cores * split_bytes else df
    )


def look_up(df: DataFrame, lookup_df: DataFrame, key: str) -> DataFrame:
    """Left-join a materialized table on a skewed key. Broadcast it if its measured size allows, otherwise salt the join."""
    # A row's JSON size plus overhead is an upper bound on its size in a hash table.
    row_bytes = 64 + 4 * octet_length(to_json(struct("*")))
    if (lookup_df.agg(F.sum(row_bytes)).first()[0] or 0) <= max_broadcast_bytes(
        df.sparkSession
    ):
        return df.join(broadcast(lookup_df), key, "left")
    return join_salted(df, lookup_df, key, "left")


def long_array(values: list[int]) -> Column:
    """Build a constant ``array<bigint>`` column, sent to the JVM as one literal rather than one per element."""
    return from_json(lit(str(list(values))), "array<bigint>")
