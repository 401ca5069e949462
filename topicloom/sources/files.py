"""Readers and writers for the supported input and output file formats."""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_xor,
    col,
    count,
    left,
    length,
    lit,
    nullif,
    regexp_count,
    regexp_replace,
    to_json,
    when,
    xxhash64,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

# Quoted fields may contain line breaks and doubled quotes. An explicit line separator stops the reader
# from auto-detecting one per file and from normalizing line breaks inside quotes.
_CSV_OPTIONS = {"header": "true", "multiLine": "true", "escape": '"', "lineSep": "\n"}

# The fastest level already compresses numeric text severalfold. Gzip is not splittable, so cap the records per file.
_GZIP_OPTIONS = {
    "compression": "gzip",
    "zlib.compress.level": "BEST_SPEED",
    "maxRecordsPerFile": "100000",
}

# The size Spark reports for a source without statistics.
_UNKNOWN_SIZE = 2**63 - 1

QUOTED_FIELD = r'(?<![^,\n])"(?:[^"]++|"")*+"'


def string_schema(columns: Sequence[str]) -> str:
    """Build a DDL schema that declares every column as a string."""
    return ", ".join(f"`{name}` string" for name in columns)


def create_local_dataframe(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Create a small local DataFrame, such as a model summary, that can be read without a Python worker."""
    struct = StructType.fromDDL(schema)
    records = [dict(zip(struct.names, row, strict=True)) for row in rows]
    df = spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct)), struct
    )
    return df if records else df.limit(0)


def estimate_scan_bytes(rows: DataFrame, unknown: int = _UNKNOWN_SIZE) -> int:
    """Sum a DataFrame's source sizes from Spark's existing file listings, using ``unknown`` for each missing size."""
    sources = rows._jdf.queryExecution().analyzed().collectLeaves()
    sizes = (
        int(str(sources.apply(index).stats().sizeInBytes()))
        for index in range(sources.size())
    )
    return sum(unknown if size >= _UNKNOWN_SIZE else size for size in sizes)


def list_files(spark: SparkSession, *paths: str) -> DataFrame:
    """List the ``path``, ``length`` and ``modificationTime`` of non-empty files without reading their content."""
    return spark.read.load(list(paths), format="binaryFile", recursiveFileLookup=True)


def fingerprint(spark: SparkSession, *paths: str) -> str:
    """Return a short fingerprint that changes whenever a file under ``paths`` is added, removed or modified."""
    summary = list_files(spark, *paths).agg(
        count("*"), bit_xor(xxhash64("path", "length", "modificationTime"))
    )
    return "{}:{}".format(*summary.first())


def read_json_lines(
    spark: SparkSession, path: str, schema: str | None = None
) -> DataFrame:
    """Read a JSON Lines file or folder, failing on malformed lines. An omitted schema is inferred in an extra pass."""
    return spark.read.json(path, schema=schema, mode="FAILFAST")


def write_json_lines(rows: DataFrame, path: str, compressed: bool = False) -> None:
    """Overwrite ``path`` with the rows as JSON Lines, using ``.json.gz`` files if ``compressed`` is set."""
    rows.write.mode("overwrite").options(**(_GZIP_OPTIONS if compressed else {})).json(
        path
    )


def write_table(rows: DataFrame, path: str) -> DataFrame:
    """Overwrite ``path`` with the rows as Parquet and return a DataFrame that reads them back."""
    rows.write.mode("overwrite").parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def read_csv(
    spark: SparkSession,
    path: str,
    columns: Sequence[str],
    *metadata: Column,
    **options: str,
) -> DataFrame:
    """Read CSV with a header into the given string columns, accepting both LF and CRLF line endings.

    Empty and missing fields are null, and extra fields are ignored. ``metadata`` adds columns
    derived from the file metadata.
    """
    # The spare column makes every record mismatch the schema, so Spark also returns its raw text without the line
    # separator. That shows whether a field's trailing carriage return was quoted or is part of a CRLF line ending.
    schema = string_schema([*columns, "_spare", "_raw"])
    records = (
        spark.read.schema(schema)
        .options(**(_CSV_OPTIONS | options), columnNameOfCorruptRecord="_raw")
        .csv(path)
    )
    raw = col("_raw")
    last_position = regexp_count(regexp_replace(raw, QUOTED_FIELD, ""), lit(","))

    def strip_line_ending(position: int, field: Column) -> Column:
        has_line_ending = (
            field.endswith("\r") & ~raw.endswith('\r"') & (last_position == position)
        )
        return when(
            has_line_ending, nullif(left(field, length(field) - 1), lit(""))
        ).otherwise(field)

    trimmed = [
        strip_line_ending(position, records[f"`{name}`"]).alias(name)
        for position, name in enumerate(columns)
    ]
    return records.where(~raw.eqNullSafe("")).select(*trimmed, *metadata)


def read_dataset(spark: SparkSession, path: str, columns: Sequence[str]) -> DataFrame:
    """Read string columns from a dataset with no declared schema: CSV with a header for ``.csv``, else JSON Lines."""
    if not path.lower().endswith(".csv"):
        return read_json_lines(spark, path, string_schema(columns))
    header = [
        name.removesuffix("\r")
        for name in spark.read.options(**_CSV_OPTIONS).csv(path).columns
    ]
    return read_csv(spark, path, header).select(*columns)


def write_json_records(rows: DataFrame, path: str) -> None:
    """Overwrite ``path`` with files that each contain a single JSON array.

    Each array holds one Arrow batch, which Spark caps by row count and byte size, so no shuffle
    is needed and every file fits in a reader's memory.
    """

    def to_json_arrays(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        arrays = (
            "[" + ",".join(batch.column(0).to_pylist()) + "]" for batch in batches
        )
        yield pa.record_batch({"value": [next(arrays, "[]")]})
        for array in arrays:
            yield pa.record_batch({"value": [array]})

    records = (rows.coalesce(1) if rows.isEmpty() else rows).select(
        to_json(F.struct("*")).alias("record")
    )
    arrays = records.mapInArrow(to_json_arrays, "value string")
    arrays.write.mode("overwrite").option("maxRecordsPerFile", 1).text(path)
