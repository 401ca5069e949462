"""Helpers for configuring and starting streaming jobs.

A job stores its checkpoint and tables in one directory. When restarted with that directory, it
resumes from the checkpoint.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

# Per-core batch size limit when processing a backlog.
_BATCH_BYTES_PER_CORE = 64 * 2**20

# By default, the file source ignores files with a timestamp more than a week older than the newest file's.
_UNLIMITED_FILE_AGE = "36500d"

_SHUFFLE_PARTITIONS_KEY = "spark.sql.shuffle.partitions"

# If unset, listing a batch's files launches one task per file.
_LISTING_PARALLELISM_KEY = "spark.sql.sources.parallelPartitionDiscovery.parallelism"


@dataclass(frozen=True)
class Pace:
    """Trigger interval and batch size for a streaming job.

    ``every`` is a processing-time interval such as ``"1 minute"``. If unset, the job processes the available input
    and stops. ``files_per_batch`` limits the files, or store commits, per batch. If unset, a byte limit scaled to
    the cluster applies.
    """

    every: str | None = None
    files_per_batch: int | None = None

    def source_options(self, spark: SparkSession) -> dict[str, str]:
        if self.files_per_batch:
            limit = {"maxFilesPerTrigger": str(self.files_per_batch)}
        else:
            limit = {
                "maxBytesPerTrigger": str(
                    _BATCH_BYTES_PER_CORE * spark.sparkContext.defaultParallelism
                )
            }
        return limit | {"maxFileAge": _UNLIMITED_FILE_AGE}


def start(
    spark: SparkSession, writer: DataStreamWriter, job_dir: str, trigger: Pace
) -> StreamingQuery:
    """Start a query checkpointed in ``job_dir``, with one shuffle partition per core unless set on the session.

    Only the listing parallelism stays set afterwards, because the file source reads it from the session on each batch.
    """
    num_cores = spark.sparkContext.defaultParallelism
    unset_keys = [
        key
        for key in (_LISTING_PARALLELISM_KEY, _SHUFFLE_PARTITIONS_KEY)
        if spark.conf.get(key, None) is None
    ]
    trigger_kwargs = (
        {"processingTime": trigger.every} if trigger.every else {"availableNow": True}
    )
    try:
        for key in unset_keys:
            spark.conf.set(key, num_cores)
        return (
            writer.trigger(**trigger_kwargs)
            .option("checkpointLocation", f"{job_dir}/checkpoint")
            .start()
        )
    finally:
        if _SHUFFLE_PARTITIONS_KEY in unset_keys:
            spark.conf.unset(_SHUFFLE_PARTITIONS_KEY)


@dataclass(frozen=True)
class RunningJob:
    """A started streaming query and a function that reads its current output."""

    query: StreamingQuery
    read: Callable[[], DataFrame]

    def result(self) -> DataFrame:
        """Wait for the query to terminate and return its output."""
        self.query.awaitTermination()
        return self.read()

    def finish(self) -> DataFrame:
        """Process all available input of a long-running query, then stop it and return its output."""
        try:
            self.query.processAllAvailable()
        finally:
            self.query.stop()
        return self.result()
