"""Read folders of raw files, tagging each row with its source file path."""

from __future__ import annotations

import math
import os
import uuid
from collections.abc import Iterator, Sequence
from dataclasses import dataclass, replace
from functools import partial
from urllib.parse import quote

import pyarrow as pa
import pyarrow.compute as pc
from pyarrow.fs import FileSelector
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    count,
    left,
    length,
    lit,
    monotonically_increasing_id,
    regexp_replace,
    split,
    url_decode,
    when,
)

from topicloom.sources.files import (
    create_local_dataframe,
    read_csv,
    estimate_scan_bytes,
    string_schema,
)
from topicloom.sources.filesystem import Location, open_in_task
from topicloom.sources.scratch import materialize, create_scratch_folder

_BYTES_PER_TASK = 64 * 2**20

_ENTRY_SCHEMA = "name string, is_folder boolean"


def _is_non_blank(line: Column) -> Column:
    return line.rlike(r"[^ \t]")


def _line_without_trailing_cr() -> Column:
    value = col("value")
    return (
        when(value.endswith("\r"), left(value, length(value) - 1))
        .otherwise(value)
        .alias("line")
    )


def split_non_blank_lines(content: Column | str) -> Column:
    """Split file content on line endings, dropping lines that are empty or contain only spaces and tabs."""
    return F.filter(split(content, r"\r?\n"), _is_non_blank)


@dataclass(frozen=True)
class RawFolder:
    """A folder of raw files, read recursively. A missing folder is treated as empty.

    A row's ``path`` is ``prefix`` followed by the file's relative path. ``escaped`` marks a
    folder created by ``unpack_archive``, whose file names are percent-encoded.
    """

    spark: SparkSession
    location: str
    prefix: str = ""
    escaped: bool = False

    @classmethod
    def of(cls, spark: SparkSession, folder: RawFolderLike) -> RawFolder:
        """Wrap a path, which must exist, in a ``RawFolder``. An instance is returned unchanged."""
        if isinstance(folder, RawFolder):
            return folder
        if not Location(spark, os.fspath(folder)).exists():
            raise FileNotFoundError(f"there is no folder {folder}")
        return cls(spark, os.fspath(folder))

    def child(self, name: str) -> RawFolder:
        return replace(
            self, location=f"{self.location}/{name}", prefix=f"{self.prefix}{name}/"
        )

    def lines(self) -> DataFrame:
        """Return ``path`` and ``line`` for each non-blank line."""
        if not self._exists():
            return self._no_rows("path", "line")
        return self._packed(
            self._as_lines(
                self.spark.read.text(
                    self.location, lineSep="\n", recursiveFileLookup=True
                )
            )
        )

    def numbered_lines(self) -> DataFrame:
        """Return ``lines`` with a 1-based ``line_no`` that counts blank lines. Large files are still read in splits."""
        if not self._exists():
            return self.lines().withColumn("line_no", lit(0).cast("bigint"))
        text_df = self.spark.read.text(
            self.location, lineSep="\n", recursiveFileLookup=True
        )
        position_cols = [
            col("_metadata.file_block_start").alias("split"),
            monotonically_increasing_id().alias("row"),
        ]
        lines = materialize(
            self._packed(
                text_df.select(
                    self._path(), _line_without_trailing_cr(), *position_cols
                )
            )
        )
        splits = lines.groupBy("path", "split").agg(
            F.max("row").alias("last_row"), count("*").alias("n_lines")
        )
        offset = F.sum("n_lines").over(
            Window.partitionBy("path").orderBy("split")
        ) - col("last_row")
        numbered = lines.filter(_is_non_blank(col("line"))).join(
            splits.withColumn("shift", offset), ["path", "split"]
        )
        return numbered.select(
            "path", (col("row") + col("shift")).alias("line_no"), "line"
        )

    def line_stream(self, **options: str) -> DataFrame:
        """Stream ``lines`` as new files arrive."""
        return self._as_lines(self._text_stream(**options, lineSep="\n"))

    def file_stream(self, **options: str) -> DataFrame:
        """Stream ``whole_files`` as new files arrive, excluding empty files."""
        return self._text_stream(**options, wholetext="true").select(
            self._path(), col("value").alias("content")
        )

    def whole_files(self) -> DataFrame:
        """Return ``path`` and ``content`` for each file."""
        if not self._exists():
            return self._no_rows("path", "content")
        files = self.spark.read.text(
            self.location, wholetext=True, recursiveFileLookup=True
        )
        return self._packed(
            files.select(self._path(), col("value").alias("content"))
        ).union(self.empty_files())

    def empty_files(self) -> DataFrame:
        """Return ``path`` and ``content`` for zero-byte files, for which Spark's readers produce no rows.

        Listing runs on executors: one task lists the top level, then subfolders are listed in parallel.
        """
        uri = Location(self.spark, self.location).uri
        parallelism = self.spark.sparkContext.defaultParallelism
        root = create_local_dataframe(self.spark, [("", True)], _ENTRY_SCHEMA)
        top_level = root.mapInArrow(
            partial(_list_empty_files, uri, False), _ENTRY_SCHEMA
        )
        files = top_level.repartition(parallelism, "name").mapInArrow(
            partial(_list_empty_files, uri, True), _ENTRY_SCHEMA
        )
        return files.select(self._prefixed(col("name")), lit("").alias("content"))

    def csv_records(self, columns: Sequence[str]) -> DataFrame:
        """Read CSV files with a header row, returning the given string columns and ``path``."""
        if not self._exists():
            return self._no_rows(*columns, "path")
        return self._packed(
            read_csv(
                self.spark,
                self.location,
                columns,
                self._path(),
                recursiveFileLookup="true",
            )
        )

    def _packed(self, df: DataFrame) -> DataFrame:
        """Coalesce partitions by input size to avoid small output files.

        Spark assigns only a few dozen files to a task, however small they are, and each task writes a file.
        """
        n_partitions = math.ceil(estimate_scan_bytes(df) / _BYTES_PER_TASK)
        return df.coalesce(
            max(n_partitions, self.spark.sparkContext.defaultParallelism)
        )

    def _exists(self) -> bool:
        return Location(self.spark, self.location).exists()

    def _no_rows(self, *columns: str) -> DataFrame:
        return create_local_dataframe(self.spark, [], string_schema(columns))

    def _text_stream(self, **options: str) -> DataFrame:
        Location(self.spark, self.location).make_folder()
        return self.spark.readStream.load(
            self.location, format="text", recursiveFileLookup=True, **options
        )

    def _as_lines(self, text_df: DataFrame) -> DataFrame:
        return text_df.select(self._path(), _line_without_trailing_cr()).filter(
            _is_non_blank(col("line"))
        )

    def _path(self) -> Column:
        root_pattern = rf"^[^/]*(?://[^/]*)?(?:/[^/]+){{{Location(self.spark, self.location).depth}}}/"
        return self._prefixed(
            _percent_decode(regexp_replace("_metadata.file_path", root_pattern, ""))
        )

    def _prefixed(self, name: Column) -> Column:
        return concat(
            lit(self.prefix), _percent_decode(name) if self.escaped else name
        ).alias("path")


RawFolderLike = str | os.PathLike | RawFolder


def _is_hidden(name: str) -> bool:
    """Return whether Spark's readers skip a file or folder with this name."""
    return (
        name.startswith(".")
        or name.endswith("._COPYING_")
        or (name.startswith("_") and "=" not in name)
    )


def _list_empty_files(
    uri: str, recursive: bool, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Expand each folder entry into its empty files and, unless ``recursive``, its subfolders. Files pass through."""
    filesystem, root = open_in_task(uri)
    for batch in batches:
        yield batch.filter(pc.invert(batch["is_folder"]))
        for folder in batch["name"].filter(batch["is_folder"]).to_pylist():
            listing = filesystem.get_file_info(
                FileSelector(f"{root}/{folder}".removesuffix("/"), recursive=recursive)
            )
            entries = [
                {
                    "name": entry.path.removeprefix(f"{root}/"),
                    "is_folder": not entry.is_file,
                }
                for entry in listing
                if (entry.size == 0 if entry.is_file else not recursive)
            ]
            visible = [
                entry
                for entry in entries
                if not any(map(_is_hidden, entry["name"].split("/")))
            ]
            yield pa.RecordBatch.from_pylist(visible, batch.schema)


def _percent_decode(text: Column) -> Column:
    return url_decode(F.replace(text, lit("+"), lit("%2B")))


def is_in_folders(path: Column, folders: Sequence[str]) -> Column:
    """Return a predicate that matches relative paths under any of the given top-level folders."""
    condition = lit(False)
    for folder in folders:
        condition |= path.startswith(f"{folder}/")
    return condition


def unpack_archive(
    archive: DataFrame, folders: Sequence[str], root: str | None = None
) -> RawFolder:
    """Extract the given top-level folders from a landing archive, a table of ``path`` and ``content``.

    Tasks write under ``root``, which defaults to a new scratch folder. Slashes, dots and underscores in
    file names are percent-encoded to prevent path traversal and to stop Spark from skipping or decompressing
    files. Each file is written to a temporary path and renamed, and existing files are skipped, so retries
    are idempotent.
    """
    spark = archive.sparkSession
    root = root or create_scratch_folder(spark)
    for folder in folders:
        Location(spark, f"{root}/{folder}").make_folder()
    uri = Location(spark, root).uri

    def write_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        filesystem, base = open_in_task(uri)
        for batch in batches:
            for path, content in zip(batch["path"].to_pylist(), batch["content"]):
                folder, _, name = path.partition("/")
                name = quote(name, safe="").replace(".", "%2E").replace("_", "%5F")
                target_path = f"{base}/{folder}/{name}"
                temp_path = f"{base}/{folder}/.{uuid.uuid4().hex}"
                if not filesystem.get_file_info(target_path).is_file:
                    with filesystem.open_output_stream(
                        temp_path, compression=None
                    ) as file:
                        file.write(content.as_buffer())
                    filesystem.move(temp_path, target_path)
            yield batch.select(["path"])

    files = archive.filter(
        is_in_folders(col("path"), folders) & ~col("path").endswith("/")
    )
    files.mapInArrow(write_files, "path string").write.format("noop").mode(
        "append"
    ).save()
    return RawFolder(spark, root, escaped=True)
