"""Ingestion jobs that archive landed files and upsert poll responses and account lists into their stores."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, when

from topicloom.operators import merging
from topicloom.operators.distribution import cached
from topicloom.sources import deliveries
from topicloom.sources.files import write_json_lines, write_table
from topicloom.sources.keyed_table import KeyedTable
from topicloom.sources.raw_folder import RawFolderLike, RawFolder
from topicloom.sources.tables import SCHEMAS, TablesLike, Tables

_POST_STORE_SCHEMA = f"{SCHEMAS['posts']}, outcome string, revision bigint"
_ACCOUNT_STORE_SCHEMA = (
    "account_id bigint, handle string, list_pos bigint, handle_path string"
)


def archive_deliveries(
    spark: SparkSession, landing: RawFolderLike, output: str
) -> None:
    """Archive a landing folder as a ``landed_files`` table. Spark skips hidden files."""
    write_table(RawFolder.of(spark, landing).whole_files(), output)


def open_post_store(spark: SparkSession, data: TablesLike, store: str) -> KeyedTable:
    """Open the post store, initializing it from the ``posts`` table on first use."""
    table = KeyedTable(spark, store, _POST_STORE_SCHEMA, ["post_id"])
    if table.version < 0:
        posts = Tables.of(spark, data).read("posts").distinct()
        table.replace(
            posts.withColumns({"outcome": lit("inserted"), "revision": lit(0)})
        )
    return table


def merge_posts(
    spark: SparkSession,
    data: TablesLike,
    pages: RawFolderLike,
    store: str,
    quarantine: str,
) -> DataFrame:
    """Upsert a folder of poll responses into the post store, which is initialized from the ``posts`` table.

    Only new posts and newer versions are written. Returns the full store with this merge's ``outcome`` per post.
    """
    table = open_post_store(spark, data, store)
    revision = table.version + 1
    with cached(
        deliveries.parse_poll_responses(RawFolder.of(spark, pages).lines())
    ) as responses:
        write_json_lines(deliveries.unreadable(responses), quarantine)
        with cached(
            merging.latest_post_versions(deliveries.explode_polled_posts(responses))
        ) as updates:
            table.upsert(
                merging.detect_post_changes(table.rows_of(updates), updates).withColumn(
                    "revision", lit(revision)
                )
            )

    outcome = when(col("revision") == revision, col("outcome")).otherwise("kept")
    return table.read().withColumn("outcome", outcome).drop("revision")


def open_account_store(spark: SparkSession, data: TablesLike, store: str) -> KeyedTable:
    """Open the store of followed accounts, initializing it from the ``accounts`` table on first use."""
    table = KeyedTable(spark, store, _ACCOUNT_STORE_SCHEMA, ["account_id"])
    if table.version < 0:
        table.replace(
            merging.deduplicate_accounts(Tables.of(spark, data).read("accounts"))
        )
    return table


def upsert_account_lists(table: KeyedTable, files: DataFrame, quarantine: str) -> None:
    """Upsert account list files into the account store, writing any that are not valid JSON arrays to ``quarantine``."""
    with cached(deliveries.parse_array_files(files)) as lists:
        write_json_lines(deliveries.filter_malformed_files(lists), quarantine)
        entries = deliveries.parse_account_entries(lists)
        table.upsert(merging.detect_account_changes(table.rows_of(entries), entries))


def merge_accounts(
    spark: SparkSession,
    data: TablesLike,
    lists: RawFolderLike,
    store: str,
    quarantine: str,
) -> DataFrame:
    """Upsert a folder of JSON account lists into the account store and return all stored accounts.

    Accounts from earlier merges are retained. Malformed files are written to ``quarantine`` in full.
    """
    table = open_account_store(spark, data, store)
    upsert_account_lists(table, RawFolder.of(spark, lists).whole_files(), quarantine)
    return table.read().select(
        "account_id", "handle", "list_pos", col("list_pos").isNull().alias("is_new")
    )
