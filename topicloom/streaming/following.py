"""Consume posts incrementally, from arriving files or from the commits of a store written by another job.

For a store, the stream reads only commit markers, each written after all of its commit's rows. Slow commits are
therefore never missed, and incomplete ones are never read. A consumer commits its progress together with its output,
and each micro-batch advances it from there to the latest version in the markers. Duplicate, out-of-order and
compaction markers therefore produce no changes.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import cached_property
from typing import Protocol

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, lit
from pyspark.sql.streaming import StreamingQuery

from topicloom.inputs import Inputs
from topicloom.operators.distribution import cached
from topicloom.operators.posts import followed_accounts
from topicloom.sources.filesystem import Location
from topicloom.sources.keyed_table import KeyedTable, Progress, TableVersion
from topicloom.sources.tables import SCHEMAS, Tables, conform_to_table_schema
from topicloom.streaming.runner import Pace, start

Transform = Callable[[DataFrame], DataFrame]


@dataclass(frozen=True)
class ChangeSet:
    """The changes between a consumer's committed progress and target versions of the post ``store`` and ``accounts``.

    ``posts`` contains the current row of each inserted or updated post. ``afresh`` marks a full refresh, needed when
    the consumer is new or either source table was overwritten. ``posts`` is then a full snapshot that replaces the
    consumer's existing posts.
    """

    store: TableVersion
    accounts: TableVersion
    posts: DataFrame
    afresh: bool
    taken: Progress
    progress: Progress

    @cached_property
    def relisted(self) -> DataFrame | None:
        """The ids of added, removed or renamed accounts, or None on a full refresh or if the list is unchanged."""
        return self._account_ids(self.accounts.changed_since)

    @cached_property
    def come_or_gone(self) -> DataFrame | None:
        """The subset of ``relisted`` ids that may have been added or removed."""
        return self._account_ids(self.accounts.come_or_gone_since)

    def _account_ids(
        self, read_changes_since: Callable[[int], DataFrame]
    ) -> DataFrame | None:
        if self.afresh or self.accounts.number <= self.taken["accounts"]:
            return None
        return read_changes_since(self.taken["accounts"]).select("account_id")


class ChangeConsumer(Protocol):
    """Keeps tables in sync with the posts. Every method must be idempotent, as it may be replayed after a restart."""

    @property
    def progress(self) -> Progress:
        """The progress of the last committed ``ChangeSet``."""

    def add(self, batch_df: DataFrame, accounts: DataFrame) -> None:
        """Ingest immutable posts, which may be delivered more than once."""

    def relist(self, accounts: DataFrame) -> None:
        """Delete the posts of accounts missing from the new list, and apply its order to the remaining accounts."""

    def revise(self, changes: ChangeSet) -> None:
        """Apply a store's changes and commit their progress."""

    def publish(self) -> None:
        """Refresh any stale outputs derived from the posts."""


def start_post_consumer(
    inputs: Inputs, consumer: ChangeConsumer, folder: str, trigger: Pace
) -> StreamingQuery:
    """Start a streaming query that keeps a consumer in sync with the ``posts`` table."""
    if inputs.tables.is_store("posts"):
        return _start_store_consumer(inputs.tables, consumer, folder, trigger)

    def process_batch(batch_df: DataFrame, _: int) -> None:
        consumer.add(batch_df, inputs.accounts)
        consumer.publish()

    _reconcile_account_list(
        inputs, consumer, Location(inputs.spark, f"{folder}/account_list")
    )
    return start(
        inputs.spark,
        _read_post_stream(inputs.tables, trigger).writeStream.foreachBatch(
            process_batch
        ),
        folder,
        trigger,
    )


def catch_up(
    consumer: ChangeConsumer, store: TableVersion, accounts: TableVersion
) -> None:
    """Advance a consumer to the given post and account versions. Raise if a source store's table id has changed."""
    committed = consumer.progress
    account_fingerprint = accounts.progress.get("files")
    # The consumer's own copy of a plain account list skips the id check, so it can replace or be replaced by a store.
    table_ids = [
        store.lineage.table_id,
        "" if account_fingerprint else accounts.lineage.table_id,
    ]
    for version, current_id, previous_id in zip(
        (store, accounts), table_ids, committed.get("table_ids", ())
    ):
        if current_id and previous_id and current_id != previous_id:
            # The new store reuses marker names the stream has already seen, so its commits would not trigger a batch.
            raise OSError(
                f"{version.table.path} is not the store that was followed so far; use a new output folder"
            )
    progress = {
        "posts": store.number,
        "accounts": accounts.number,
        "account_files": account_fingerprint,
        "table_ids": table_ids,
    }
    consumer.publish()
    if progress == committed:
        return
    full_refresh = (
        not committed
        or committed["account_files"] != account_fingerprint
        or store.replaced_since(committed["posts"])
        or accounts.replaced_since(committed["accounts"])
    )
    with cached(
        conform_to_table_schema(
            "posts",
            store.read() if full_refresh else store.changed_since(committed["posts"]),
        )
    ) as changed:
        consumer.revise(
            ChangeSet(store, accounts, changed, full_refresh, committed, progress)
        )
    consumer.publish()


def label_new_texts(
    posts: DataFrame, existing: DataFrame, labels: Sequence[str], add_labels: Transform
) -> DataFrame:
    """Reuse existing ``labels`` for posts with an unchanged ``text_hash``, and run ``add_labels`` only on the rest."""
    join_keys = ["post_id", "text_hash"]
    unchanged = posts.drop(*labels).join(
        existing.select(*join_keys, *labels), join_keys
    )
    return unchanged.unionByName(
        add_labels(posts.join(existing, join_keys, "left_anti")).select(
            *unchanged.columns
        )
    )


def _reconcile_account_list(
    inputs: Inputs, consumer: ChangeConsumer, fingerprint_file: Location
) -> None:
    """Reprocess the existing post files if the account list's fingerprint has changed since the last run.

    The stream will not redeliver those files. Stored posts are retained as long as their account is listed, even if
    their source files were deleted.
    """
    account_fingerprint = inputs.tables.fingerprint("accounts")
    if (
        fingerprint_file.exists()
        and fingerprint_file.read_text() != account_fingerprint
    ):
        # An empty fingerprint never matches, so an interrupted run is retried whichever list is in place on restart.
        fingerprint_file.write_text("")
        consumer.publish()
        consumer.relist(inputs.accounts)
        consumer.publish()
        consumer.add(inputs.posts, inputs.accounts)
        consumer.publish()
    fingerprint_file.write_text(account_fingerprint)


def _read_post_stream(tables: Tables, trigger: Pace) -> DataFrame:
    spark = tables.spark
    location = tables.location("posts")
    reader = spark.readStream.options(**trigger.source_options(spark))
    if location.endswith((".json", ".jsonl")):
        reader = reader.format("json").options(
            mode="FAILFAST", multiLine=location.endswith(".json")
        )
    else:
        reader = reader.format("parquet")
    if Location(spark, location).is_file():
        # The file source accepts only folders and globs, so match a single file with a glob.
        location = f"{location[:-1]}[{location[-1]}]"
    return reader.schema(SCHEMAS["posts"]).load(location)


def _start_store_consumer(
    tables: Tables, consumer: ChangeConsumer, folder: str, trigger: Pace
) -> StreamingQuery:
    spark = tables.spark
    options = trigger.source_options(tables.spark)
    commits = KeyedTable.commit_stream(spark, tables.location("posts"), **options)
    if accounts := tables.store("accounts"):
        # Account commits also trigger a batch, but carry no post store version.
        commits = commits.union(
            KeyedTable.commit_stream(spark, accounts.path, **options).select(lit(-1))
        )
    else:
        accounts = _get_or_build_account_store(tables, f"{folder}/accounts")

    def advance_to(marker_version: int) -> None:
        target_version = max(marker_version, consumer.progress.get("posts", -1))
        if target_version >= 0:
            store = tables.store("posts").at(target_version)
            if store.number < target_version:
                raise OSError(
                    f"{store.table.path} is behind the store that {folder} has followed so far"
                )
            catch_up(consumer, store, accounts.at())

    def process_batch(markers: DataFrame, _: int) -> None:
        advance_to(markers.select(coalesce(F.max("version"), lit(-1))).first()[0])

    # Catch up at startup, because replacing the account list between runs writes no commit marker.
    advance_to(-1)
    return start(
        spark, commits.writeStream.foreachBatch(process_batch), folder, trigger
    )


def _get_or_build_account_store(tables: Tables, path: str) -> KeyedTable:
    """Return a keyed copy of a plain accounts table for per-batch lookups, rebuilding it if the source files change."""
    store = KeyedTable(tables.spark, path, SCHEMAS["accounts"], ["account_id"])
    progress = {"files": tables.fingerprint("accounts")}
    if store.at().progress != progress:
        store.replace(followed_accounts(tables.read("accounts")), progress=progress)
    return store
