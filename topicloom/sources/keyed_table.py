"""Atomic upserts on plain Parquet, with change tracking for downstream jobs.

A commit writes its rows, sorted by key, to a new folder, then publishes a marker in ``commits`` to make them visible.
The marker lists the base commits, which supply the rows for all other keys, and each file's key bounds, so the cost
of an upsert or lookup is roughly proportional to the data it touches. Each row records the version that wrote it and
keeps it through compaction, so changes since any version can be read however far a consumer lags. Only a full
overwrite deletes keys without leaving tombstones, so markers also record the version of the last overwrite.
"""

from __future__ import annotations

import json
import math
import time
import uuid
from collections.abc import Callable, Sequence
from dataclasses import asdict, dataclass, field, replace
from datetime import timedelta
from functools import cached_property
from itertools import chain
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit
from pyspark.sql.types import StructType

from topicloom.operators.distribution import cached, semi_join_skewed
from topicloom.sources.files import create_local_dataframe
from topicloom.sources.filesystem import Location
from topicloom.sources.key_ranges import HIGHEST, LOWEST, KeyRanges, key_position

# JSON-serializable checkpoint of how far the table's writer has consumed its own sources.
Progress = dict[str, object]

_COMMITS = "commits"
_COMMIT_MARKER_GLOB = "[0-9]*.json"

# Name suffix for a compaction commit, so its marker sorts after the original marker of the same version.
_MERGED = "_merged"

# Target number of files per commit, subject to the minimum and maximum rows per file.
_FILES = 32
_MIN_FILE_ROWS, _MAX_FILE_ROWS = 2_000, 1_000_000
_MIN_TASK_ROWS = 100_000

# Compact a commit with newer ones once they reach this fraction of its row count, to limit write amplification.
_COMPACTION_RATIO = 0.25


class DataFile(NamedTuple):
    """A Parquet file with its min/max key positions, row count and highest row version."""

    file: str
    low: int
    high: int
    n_rows: int
    version: int


class Lineage(NamedTuple):
    """An id that distinguishes a table from one recreated at its path, and the version of its last full overwrite."""

    table_id: str = ""
    origin: int = 0


@dataclass(frozen=True)
class Commit:
    """The metadata stored in a commit marker."""

    name: str
    version: int
    layout: dict
    progress: Progress
    beneath: list[str]
    folder: str
    parts: list[DataFile]
    lineage: Lineage = Lineage()

    @property
    def n_rows(self) -> int:
        return sum(part.n_rows for part in self.parts)


@dataclass(frozen=True)
class KeyedTable:
    """A table that supports upserts by key. A row with a null ``present`` column is a tombstone that deletes its key.

    Only one writer is supported at a time. It compacts when more than ``compact_after`` commits are active, and
    deletes its own superseded commits after the ``keep_for`` retention period. It never deletes those of earlier runs.
    """

    spark: SparkSession
    path: str
    schema: str
    key: Sequence[str]
    present: str | None = None
    compact_after: int = 16
    keep_for: timedelta = timedelta(hours=6)
    # Whether the table stays small enough to fit in a single file.
    small: bool = False
    # Commits written by this instance: name -> (data folder, time last considered active).
    _written: dict[str, tuple[str, float]] = field(
        default_factory=dict, init=False, repr=False
    )

    @staticmethod
    def is_at(spark: SparkSession, path: str) -> bool:
        """Check whether ``path`` has the layout of a keyed table, without verifying that it is readable."""
        return Location(spark, path).count_like(_COMMITS) > 0

    @classmethod
    def open(cls, spark: SparkSession, path: str) -> KeyedTable:
        """Open the table at ``path`` using the schema and key it was written with."""
        commits = cls(spark, path, "", []).at().commits
        if not commits:
            raise OSError(f"the store {path} has no committed version")
        return cls(spark, path, **commits[-1].layout)

    @staticmethod
    def commit_stream(spark: SparkSession, path: str, **options: str) -> DataFrame:
        """Stream the ``version`` of each new marker. Deleted markers are skipped, as a later commit supersedes them."""
        reader = spark.readStream.schema("version bigint").options(
            **options, ignoreMissingFiles=True
        )
        return reader.json(f"{path}/{_COMMITS}", mode="FAILFAST")

    def at(self, number: float = math.inf) -> TableVersion:
        """Return the snapshot at version ``number`` (default: latest), or the next available if it was compacted."""
        last_marker = Location(self.spark, f"{self.path}/{_COMMITS}").last_like(
            _COMMIT_MARKER_GLOB
        )
        if last_marker is None:
            if not self.is_at(self.spark, self.path) and Location(
                self.spark, self.path
            ).count_like("[!._]*"):
                raise OSError(f"{self.path} holds something other than a store")
            return TableVersion(self, [])
        latest = self._read_marker(last_marker.removesuffix(".json"))
        commits = [*map(self._read_marker, latest.beneath), latest]
        return TableVersion(
            self, commits[: sum(commit.version < number for commit in commits) + 1]
        )

    @property
    def version(self) -> int:
        """The latest committed version number, or -1 if there are no commits."""
        return self.at().number

    def read(self) -> DataFrame:
        """Read the latest version of the table."""
        return self.at().read()

    def rows_of(self, keys: DataFrame) -> DataFrame:
        """Look up ``keys`` in the latest version. See ``TableVersion.rows_of``."""
        return self.at().rows_of(keys)

    def upsert(
        self,
        df: DataFrame,
        version: int | None = None,
        progress: Progress | None = None,
    ) -> None:
        """Upsert ``df``, replacing all stored rows that have a matching key.

        Streams pass their batch id as ``version``, so already committed batches are skipped. ``progress`` is
        committed atomically with the rows. Without either, an empty upsert adds no version to an existing table.
        """
        current = self.at()
        new_version = current.number + 1 if version is None else version
        if new_version <= current.number:
            return
        with cached(self._stamped(df, new_version)) as changes:
            n_rows = changes.count()
            if n_rows or progress or version is not None or not current.commits:
                self._commit(
                    changes,
                    n_rows,
                    new_version,
                    progress or current.progress,
                    current.commits,
                    current.lineage,
                )
        if len(current.commits) >= self.compact_after:
            self.compact()

    def replace(
        self,
        df: DataFrame,
        version: int | None = None,
        progress: Progress | None = None,
    ) -> None:
        """Atomically overwrite the table with ``df``. Readers see the old rows until the commit completes."""
        current = self.at()
        new_version = current.number + 1 if version is None else version
        lineage = Lineage(current.lineage.table_id, origin=new_version)
        if self.small:
            self._commit(
                self._stamped(df, new_version),
                1,
                new_version,
                progress or {},
                [],
                lineage,
            )
        else:
            with cached(self._stamped(df, new_version)) as versioned_df:
                self._commit(
                    versioned_df,
                    versioned_df.count(),
                    new_version,
                    progress or {},
                    [],
                    lineage,
                )

    def compact(self) -> None:
        """Merge the newest commits into one, stopping at the first much larger commit. Table contents are unchanged."""
        latest = self.at()
        base_commits = latest.commits[:-2]
        to_merge = latest.commits[-2:]
        if len(to_merge) < 2 or to_merge[-1].name.endswith(_MERGED):
            return
        while base_commits and _COMPACTION_RATIO * base_commits[-1].n_rows <= sum(
            commit.n_rows for commit in to_merge
        ):
            to_merge.insert(0, base_commits.pop())
        df = TableVersion(self, to_merge).stored_rows()
        n_rows = sum(commit.n_rows for commit in to_merge)
        self._commit(
            df,
            n_rows,
            latest.number,
            latest.progress,
            base_commits,
            latest.lineage,
            suffix=_MERGED,
        )

    @cached_property
    def position(self) -> Column:
        """The integer position of the first key column, used for per-file min/max bounds."""
        return key_position(StructType.fromDDL(self.schema)[self.key[0]])

    @property
    def stored_schema(self) -> str:
        return f"{self.schema}, _version bigint"

    def _stamped(self, df: DataFrame, version: int) -> DataFrame:
        return df.withColumn("_version", lit(version)).to(
            StructType.fromDDL(self.stored_schema)
        )

    def _marker(self, name: str) -> Location:
        return Location(self.spark, f"{self.path}/{_COMMITS}/{name}.json")

    def _read_marker(self, name: str) -> Commit:
        if not self._marker(name).exists():
            raise OSError(f"the store {self.path} has lost its commit {name}")
        commit = Commit(**json.loads(self._marker(name).read_text()))
        return replace(
            commit,
            parts=[DataFile(*part) for part in commit.parts],
            lineage=Lineage(*commit.lineage),
        )

    def _commit(
        self,
        df: DataFrame,
        n_rows: int,
        version: int,
        progress: Progress,
        base_commits: list[Commit],
        lineage: Lineage,
        suffix: str = "",
    ) -> None:
        """Write and publish a commit. Attempts use unique folders, so a failed one is never read or blocks a retry."""
        name = f"{version:010d}{suffix}"
        folder = f"{name}-{uuid.uuid4().hex[:8]}"
        base_names = [commit.name for commit in base_commits if commit.parts]
        Location(self.spark, f"{self.path}/{_COMMITS}").make_folder()
        parts = (
            self._write_parts(df, n_rows, version, f"{self.path}/{folder}")
            if n_rows
            else []
        )
        layout = {"schema": self.schema, "key": list(self.key), "present": self.present}
        lineage = Lineage(lineage.table_id or uuid.uuid4().hex, lineage.origin)
        commit = Commit(
            name, version, layout, progress, base_names, folder, parts, lineage
        )
        self._marker(name).publish_text(json.dumps(asdict(commit)))
        self._written[name] = (folder, math.inf)
        self._clear_away({*base_names, name})

    def _write_parts(
        self, df: DataFrame, n_rows: int, version: int, folder: str
    ) -> list[DataFile]:
        if self.small:
            df.repartition(1).write.parquet(folder)
            return [
                DataFile(
                    Location(self.spark, folder).last_like("part-*"),
                    LOWEST,
                    HIGHEST,
                    n_rows,
                    version,
                )
            ]
        rows_per_file = min(max(n_rows // _FILES, _MIN_FILE_ROWS), _MAX_FILE_ROWS)
        n_partitions = math.ceil(n_rows / max(rows_per_file, _MIN_TASK_ROWS))
        sorted_df = df.repartitionByRange(n_partitions, *self.key).sortWithinPartitions(
            *self.key
        )
        sorted_df.write.option("maxRecordsPerFile", rows_per_file).parquet(folder)
        by_file = (
            self.spark.read.schema(self.stored_schema)
            .parquet(folder)
            .groupBy("_metadata.file_name")
        )
        file_stats = by_file.agg(
            F.min(self.position), F.max(self.position), count("*"), F.max("_version")
        )
        return sorted(DataFile(*row) for row in file_stats.collect())

    def _clear_away(self, active_names: set[str]) -> None:
        """Delete superseded commits after the retention period, which gives in-flight readers time to finish."""
        now = time.monotonic()
        for name in self._written.keys() - active_names:
            folder, superseded_at = self._written.pop(name)
            if now - superseded_at < self.keep_for.total_seconds():
                self._written[name] = (folder, min(superseded_at, now))
            else:
                self._marker(name).remove()
                Location(self.spark, f"{self.path}/{folder}").remove()


@dataclass(frozen=True)
class TableVersion:
    """A table snapshot as of the last of ``commits`` (ordered oldest first). Later writes do not affect it."""

    table: KeyedTable
    commits: list[Commit]

    @property
    def number(self) -> int:
        return self.commits[-1].version if self.commits else -1

    @property
    def progress(self) -> Progress:
        return self.commits[-1].progress if self.commits else {}

    @property
    def lineage(self) -> Lineage:
        return self.commits[-1].lineage if self.commits else Lineage()

    @property
    def ranges(self) -> KeyRanges:
        """Key ranges covering roughly one file each. They are stable until the oldest commit is compacted."""
        lower_bounds = sorted(
            {part.low for commit in self.commits[:1] for part in commit.parts}
        )
        return KeyRanges(self.table.position, lower_bounds[1:])

    def read(self) -> DataFrame:
        """Read all rows in the snapshot, excluding tombstones."""
        return self._visible(self.stored_rows())

    def rows_of(self, keys: DataFrame) -> DataFrame:
        """Look up rows by the first key column, with file pruning. ``keys`` should be cached or materialized."""
        file_bounds = [
            (part.low, part.high) for commit in self.commits for part in commit.parts
        ]
        ranges = KeyRanges.between(self.table.position, file_bounds)
        key_counts = ranges.sizes(keys) if file_bounds else {}
        range_indices = list(key_counts)
        matched = self._newest(
            self.commits,
            lambda part: ranges.overlap(range_indices, part.low, part.high),
            lambda df: semi_join_skewed(
                df, keys, self.table.key[0], n_listed=sum(key_counts.values())
            ),
        )
        return self._visible(matched)

    def rows_in(self, range_indices: Sequence[int]) -> DataFrame:
        """Read the rows in the selected ``ranges``. ``range_indices`` must be ascending."""
        ranges = self.ranges
        matched = self._newest(
            self.commits,
            lambda part: ranges.overlap(range_indices, part.low, part.high),
            lambda df: df.filter(ranges.number.isin(*range_indices)),
        )
        return self._visible(matched)

    def changed_since(self, number: int) -> DataFrame:
        """Return the latest rows for keys written after version ``number``, including tombstones."""
        changed = self._newest(
            self.commits,
            lambda part: part.version > number,
            lambda df: df.filter(col("_version") > number),
        )
        return changed.drop("_version")

    def replaced_since(self, number: int) -> bool:
        """Check for a full overwrite after version ``number``. ``changed_since`` omits keys an overwrite dropped."""
        return self.lineage.origin > number

    def come_or_gone_since(self, number: int) -> DataFrame:
        """Return possible inserts and deletes: ``changed_since`` minus the keys known to exist in both versions."""
        changed = self.changed_since(number)
        if self.table.present:
            # A key found in an old commit may have been deleted by a commit that has since been compacted.
            return changed
        previous = TableVersion(
            self.table, [commit for commit in self.commits if commit.version <= number]
        )
        return changed.join(
            previous.rows_of(changed), list(self.table.key), "left_anti"
        )

    def stored_rows(self) -> DataFrame:
        """Return all rows with ``_version``, including tombstones. The oldest commit is anti-joined, not windowed."""
        oldest = self._newest(self.commits[:1])
        changed = self._newest(self.commits[1:])
        if len(self.commits) < 2:
            return oldest
        return changed.unionByName(
            oldest.join(changed, list(self.table.key), "left_anti")
        )

    def _visible(self, df: DataFrame) -> DataFrame:
        df = df.dropna(subset=self.table.present) if self.table.present else df
        return df.select(*StructType.fromDDL(self.table.schema).names)

    def _newest(
        self,
        commits: list[Commit],
        file_filter: Callable[[DataFile], bool] = lambda part: True,
        row_filter: Callable[[DataFrame], DataFrame] = lambda df: df,
    ) -> DataFrame:
        """Return the highest-version rows for each key after applying ``file_filter`` and ``row_filter``."""
        spark = self.table.spark
        schema = self.table.stored_schema
        paths = [
            group
            for commit in commits
            if (group := self._paths(commit, list(filter(file_filter, commit.parts))))
        ]
        if not paths:
            return create_local_dataframe(spark, [], schema)
        df = row_filter(
            spark.read.schema(schema).parquet(*chain(*paths), recursiveFileLookup=True)
        )
        if len(paths) == 1:
            return df
        max_version = F.max("_version").over(Window.partitionBy(*self.table.key))
        return (
            df.withColumn("_newest", max_version)
            .filter(col("_version") == col("_newest"))
            .drop("_newest")
        )

    def _paths(self, commit: Commit, parts: list[DataFile]) -> list[str]:
        folder = f"{self.table.path}/{commit.folder}"
        if parts and Location(self.table.spark, folder).count_like("part-*") != len(
            commit.parts
        ):
            raise OSError(f"{folder} does not hold the files that were committed there")
        return (
            [folder]
            if parts and parts == commit.parts
            else [f"{folder}/{part.file}" for part in parts]
        )
