"""Scratch space on shared storage, so that intermediate results survive executor loss."""

from __future__ import annotations

import re
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

from topicloom.sources.filesystem import Location


def get_checkpoint_folder(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``. Only a single-machine session may leave it unset."""
    sc = spark.sparkContext
    folder = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if folder:
        return folder.rstrip("/")
    if not re.fullmatch(r"local(\[.*\])?", sc.master):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that all executors share"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="topicloom-"))
    return sc.getCheckpointDir()


def create_scratch_folder(spark: SparkSession) -> str:
    """Create an empty folder on shared storage that lasts for the lifetime of the application."""
    folder = f"{get_checkpoint_folder(spark)}/topicloom-{uuid.uuid4().hex}"
    Location(spark, folder).make_temporary_folder()
    return folder


def materialize(df: DataFrame) -> DataFrame:
    """Checkpoint a DataFrame to shared storage, so that plans can reuse it without recomputing it."""
    sc = df.sparkSession.sparkContext
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(get_checkpoint_folder(df.sparkSession))
    return df.checkpoint()


def materialize_bucketed(
    df: DataFrame, key: str, n_buckets: int, **writer_options: object
) -> DataFrame:
    """Write a DataFrame to shared storage bucketed by ``key``, so that later joins on that key do not shuffle it."""
    spark = df.sparkSession
    table_name = f"topicloom_{uuid.uuid4().hex}"
    writer = (
        df.repartition(n_buckets, key)
        .write.options(**writer_options)
        .bucketBy(n_buckets, key)
    )
    writer.saveAsTable(
        table_name, "parquet", path=f"{create_scratch_folder(spark)}/buckets"
    )
    # Bucketing requires a catalog table. Once resolved, the external table can be dropped; its files remain.
    table = spark.table(table_name)
    spark.sql(f"DROP TABLE {table_name}")
    return table
