"""Distributed execution helpers: repartitioning, broadcast size checks, skew handling and tree aggregation."""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager

import numpy as np
import pyarrow as pa
from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    broadcast,
    col,
    explode,
    lit,
    sequence,
    spark_partition_id,
    when,
)

# Session config key for the maximum size of a broadcast lookup table.
MAX_BROADCAST_BYTES_KEY = "spark.topicloom.maxBroadcastBytes"
_DEFAULT_BROADCAST_BYTES = 256 * 2**20

# Conservative size estimate for an ID or a pair of words in a hash table.
_NARROW_ROW_BYTES = 256

# A key is hot if it holds at least this fraction of the rows, so there are at most 1 / HOT_KEY_FRACTION hot keys.
HOT_KEY_FRACTION = 0.001

# Tracking this many keys keeps the sketch's count error below HOT_KEY_FRACTION of the rows.
_TRACKED_KEYS = 3_000

# Maximum number of partial results summed by one task or collected to the driver.
FAN_IN = 64

# Assumed maximum fraction of a stream's rows that share one key.
_STREAM_KEY_FRACTION = 1 / 3

# Tasks per core needed to even out differences in task size.
_MIN_TASK_WAVES = 3


def repartition_if_small(rows: DataFrame, scan: DataFrame | None = None) -> DataFrame:
    """Repartition rows evenly if their source scan has too few partitions to keep all cores busy.

    Spark sizes partitions by bytes, but text costs far more to process than its size suggests.
    An input with enough partitions is returned unchanged. For shuffled rows, pass the upstream ``scan``:
    counting their own partitions would trigger the shuffle.
    """
    parallelism = rows.sparkSession.sparkContext.defaultParallelism
    n_partitions = (rows if scan is None else scan).rdd.getNumPartitions()
    return (
        rows.repartition(parallelism)
        if n_partitions < _MIN_TASK_WAVES * parallelism
        else rows
    )


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist a DataFrame for the duration of a ``with`` block. Lost partitions are recomputed."""
    try:
        yield rows.persist()
    finally:
        rows.unpersist()


def run_concurrently(spark: SparkSession, *actions: Callable[[], object]) -> list:
    """Run independent actions as concurrent Spark jobs and return their results in order."""
    with ThreadPoolExecutor(len(actions)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
        return [future.result() for future in futures]


def max_broadcast_bytes(spark: SparkSession) -> int:
    """Return the broadcast threshold for lookup tables, in bytes."""
    return int(spark.conf.get(MAX_BROADCAST_BYTES_KEY, str(_DEFAULT_BROADCAST_BYTES)))


def max_broadcast_rows(spark: SparkSession) -> int:
    """Return the broadcast threshold for a table of IDs or words, in rows."""
    return max_broadcast_bytes(spark) // _NARROW_ROW_BYTES


def collect_if_small(rows: DataFrame, max_rows: int) -> pa.Table | None:
    """Collect all rows to the driver, or return ``None`` if there are more than ``max_rows``."""
    collected = rows.limit(max_rows + 1).toArrow()
    return collected if len(collected) <= max_rows else None


def is_broadcastable(lookup: DataFrame) -> bool:
    """Count a table of IDs or words and return whether it is small enough to broadcast."""
    return lookup.count() <= max_broadcast_rows(lookup.sparkSession)


def semi_join_skewed(
    rows: DataFrame, lookup: DataFrame, key: str, n_listed: int | None = None
) -> DataFrame:
    """Semi-join to ``lookup`` on a skewed key, using a broadcast join if it is small and a salted join otherwise.

    Pass the row count of ``lookup`` as ``n_listed``, if known, to avoid counting it again.
    """
    keys = lookup.select(key)
    if (keys.count() if n_listed is None else n_listed) <= max_broadcast_rows(
        rows.sparkSession
    ):
        return rows.join(broadcast(keys), key, "left_semi")
    return join_salted(rows, keys.distinct(), key, "left_semi")


def find_hot_keys(rows: DataFrame, key: str) -> list:
    """Find the non-null keys that hold roughly ``HOT_KEY_FRACTION`` or more of the rows, in a single pass."""
    sketch = f"approx_top_k(`{key}`, {round(1 / HOT_KEY_FRACTION)}, {_TRACKED_KEYS})"
    total, top_keys = rows.selectExpr("count(*)", sketch).first()
    return [
        value
        for value, count in top_keys
        if value is not None and count >= max(HOT_KEY_FRACTION * total, 2)
    ]


def join_salted(rows: DataFrame, lookup: DataFrame, key: str, how: str) -> DataFrame:
    """Perform a salted shuffle join that spreads each hot key of ``rows`` across many tasks.

    One pass over the join key finds the hot keys, and only their rows in ``lookup`` are replicated.
    The salt comes from the input partition ID, so large numbers of duplicate rows are spread out too.
    A stream cannot be profiled in advance, so every key is salted across a fraction of the cores.
    """
    parallelism = rows.sparkSession.sparkContext.defaultParallelism
    if rows.isStreaming:
        n_salts = lit(math.ceil(parallelism * _STREAM_KEY_FRACTION))
    else:
        n_salts = when(
            col(key).isNull() | col(key).isin(find_hot_keys(rows, key)), parallelism
        ).otherwise(1)
    salted = rows.withColumn("_salt", spark_partition_id() % n_salts)
    replicated = lookup.withColumn("_salt", explode(sequence(lit(0), n_salts - 1)))
    return salted.join(replicated, [key, "_salt"], how).drop("_salt")


def pack_partial(values: np.ndarray) -> pa.Array:
    """One task's partial result as the single value of a ``partial binary`` column."""
    return pa.array([values.astype(np.float64).tobytes()], pa.binary())


def emit_partial_sum(arrays: Iterable[np.ndarray]) -> Iterator[pa.RecordBatch]:
    """Yield the sum of ``arrays`` as one ``partial`` row for ``mapInArrow``, or nothing if the input is empty."""
    total = None
    for array in arrays:
        total = array if total is None else total + array
    if total is not None:
        yield pa.record_batch({"partial": pack_partial(total)})


def _unpack(batches: Iterable[pa.RecordBatch]) -> Iterator[np.ndarray]:
    return (
        np.frombuffer(value.as_py()) for batch in batches for value in batch["partial"]
    )


def sum_partials(
    partials: DataFrame, partitions: int, fan_in: int = FAN_IN, total_only: bool = False
) -> np.ndarray | None:
    """Sum the ``partial`` column by tree aggregation. Each of the ``partitions`` must hold at most one row.

    The driver sums the last level of up to ``fan_in`` partials. With ``total_only``, it collects only the total.
    """
    partials = partials.select("partial")
    while partitions > (1 if total_only else fan_in):
        partitions = math.ceil(partitions / fan_in)
        partials = partials.repartition(partitions).mapInArrow(
            lambda batches: emit_partial_sum(_unpack(batches)), "partial binary"
        )
    arrays = list(_unpack(partials.toArrow().to_batches()))
    return np.sum(arrays, axis=0) if arrays else None
