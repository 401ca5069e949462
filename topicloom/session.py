"""SparkSession setup for the CLI. Library functions use the session supplied by the caller."""

from __future__ import annotations

import os

from pyspark.sql import SparkSession


def build_session(local_cores: int | None = None) -> SparkSession:
    """Build a session on the ``spark-submit`` master, or in local mode with ``local_cores`` threads if given."""
    builder = (
        SparkSession.builder.appName("topicloom")
        .config("spark.sql.session.timeZone", "UTC")
        # Recording the Python call site of every expression makes plans slow to build.
        .config("spark.python.sql.dataFrameDebugging.enabled", "false")
        # A pipeline runs more distinct stages than fit in the default codegen cache.
        .config("spark.sql.codegen.cache.maxEntries", "2000")
        .config("spark.cleaner.referenceTracking.cleanCheckpoints", "true")
    )
    if local_cores is not None:
        builder = (
            builder.master(f"local[{local_cores}]")
            .config("spark.sql.shuffle.partitions", local_cores)
            .config("spark.python.unix.domain.socket.enabled", os.name == "posix")
            .config("spark.ui.enabled", "false")
            # Even with the UI disabled, Spark retains 1,000 query plans by default, a limit streaming jobs quickly reach.
            .config("spark.sql.ui.retainedExecutions", "20")
            .config("spark.ui.showConsoleProgress", "false")
        )
    return builder.getOrCreate()
