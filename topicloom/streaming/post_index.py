"""Secondary indexes for post-to-account and account-to-post lookups on a store sorted only by post ID."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from topicloom.operators.distribution import run_concurrently
from topicloom.operators.posts import latest_per_group, filter_rankable_posts
from topicloom.sources.keyed_table import KeyedTable

_POST_ACCOUNT_KEY = ["post_id", "account_id"]


class PostIndex:
    """Two narrow index tables over all rankable posts, whether or not their account is followed.

    ``accounts_by_post`` records every account a post has ever belonged to. It is append-only and written first, so
    a batch replayed after a restart still finds all the accounts it may have affected.
    ``posts_by_account`` records each account's current posts with their timestamps.
    """

    def __init__(self, spark: SparkSession, job_dir: str):
        self._spark = spark
        key_schema = "post_id bigint, account_id bigint"
        self._accounts = KeyedTable(
            spark, f"{job_dir}/accounts_by_post", key_schema, _POST_ACCOUNT_KEY
        )
        self._posts = KeyedTable(
            spark,
            f"{job_dir}/posts_by_account",
            f"{key_schema}, created_at timestamp",
            _POST_ACCOUNT_KEY[::-1],
            present="created_at",
        )

    def rebuild(self, posts: DataFrame) -> None:
        """Rebuild both index tables from all posts in a store."""
        entries = filter_rankable_posts(posts)
        run_concurrently(
            self._spark,
            lambda: self._accounts.replace(entries),
            lambda: self._posts.replace(entries),
        )

    def entries_of(self, changed_posts: DataFrame) -> DataFrame:
        """Return an entry per changed post and current or former account; a null ``created_at`` marks a deletion."""
        existing_entries = self._accounts.rows_of(changed_posts).withColumn(
            "known", lit(True)
        )
        return (
            filter_rankable_posts(changed_posts)
            .drop("text")
            .join(existing_entries, _POST_ACCOUNT_KEY, "full")
        )

    def update(self, entries: DataFrame) -> None:
        """Upsert the entries returned by ``entries_of``."""
        self._accounts.upsert(entries.filter(col("known").isNull()))
        self._posts.upsert(entries)

    def newest_of(self, accounts: DataFrame) -> DataFrame:
        """Return the ``post_id`` of the latest posts for each given account."""
        return latest_per_group(self._posts.rows_of(accounts), ["account_id"]).select(
            "post_id"
        )
