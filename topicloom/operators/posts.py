"""Deduplicate posts, filter them to followed accounts and select the latest per account."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    count_if,
    dense_rank,
    desc,
    least,
    lit,
    min_by,
    unix_micros,
)

from topicloom.operators.distribution import (
    run_concurrently,
    is_broadcastable,
    semi_join_skewed,
)
from topicloom.operators.ranking import filter_by_rank

POSTS_PER_ACCOUNT = 10
LATE_ARRIVAL_THRESHOLD = timedelta(hours=1)

POST_COLUMNS = ("post_id", "account_id", "created_at", "text")

# A post is a hot key if it appears at least _HOT_POST_MIN_HITS times in the sample. Beyond the top few
# hundred, hot keys make up too small a share of the rows to cause straggler tasks.
_HOT_POST_SAMPLE_FRACTION = 0.001
_HOT_POST_MIN_HITS = 10
_MAX_HOT_POSTS = 500


def newest_first() -> list[Column]:
    """Return the sort expressions that order posts from newest to oldest."""
    return [desc("created_at"), desc("post_id")]


def deduplicate_posts(posts: DataFrame, *columns: str) -> DataFrame:
    """Return one row per post, with ``post_id`` and the given columns.

    Duplicates of a post match on all columns, so partial aggregation removes them before the shuffle.
    """
    return posts.select("post_id", *columns).distinct()


def followed_accounts(accounts: DataFrame) -> DataFrame:
    """Return one row per followed account, with the nullable ``list_pos`` and the ``handle`` of its first entry."""
    first_handle = min_by("handle", coalesce("list_pos", lit(2**63 - 1)))
    return accounts.groupBy("account_id").agg(
        F.min("list_pos").alias("list_pos"), first_handle.alias("handle")
    )


def filter_followed_posts(posts: DataFrame, accounts: DataFrame) -> DataFrame:
    """Filter a batch or streaming DataFrame to posts with non-null text from followed accounts."""
    return semi_join_skewed(
        posts.filter(col("text").isNotNull()), accounts, "account_id"
    )


def followed_posts(posts: DataFrame, accounts: DataFrame) -> DataFrame:
    """Return the full, deduplicated post history of the followed accounts."""
    return deduplicate_posts(
        filter_followed_posts(posts, accounts), "account_id", "created_at", "text"
    )


def dated(posts: DataFrame) -> DataFrame:
    """Return the posts with a non-null ``created_at``."""
    return posts.filter(col("created_at").isNotNull())


def filter_rankable_posts(posts: DataFrame) -> DataFrame:
    """Return the rows eligible for recency ranking: those with non-null ``text`` and ``created_at``."""
    return posts.select(*POST_COLUMNS).filter(
        col("text").isNotNull() & col("created_at").isNotNull()
    )


def latest_per_group(
    posts: DataFrame, group_cols: Sequence[str], n: int = POSTS_PER_ACCOUNT
) -> DataFrame:
    """Return the ``n`` latest distinct posts per group, with a 1-based ``recency_rank``.

    Each partition shuffles only its ``n`` latest posts per group, but that includes all their duplicates.
    """
    ranked = filter_by_rank(posts, dense_rank(), group_cols, newest_first(), n)
    return ranked.withColumn("recency_rank", col("place")).drop("place").distinct()


def _find_hot_post_ids(posts: DataFrame) -> list[int]:
    """Sample the posts to find IDs with enough duplicates to skew a task."""
    counts = (
        posts.select("post_id")
        .sample(_HOT_POST_SAMPLE_FRACTION, seed=0)
        .groupBy("post_id")
        .count()
    )
    hot_posts = (
        counts.filter(col("count") >= _HOT_POST_MIN_HITS)
        .orderBy(desc("count"))
        .limit(_MAX_HOT_POSTS)
    )
    return [row.post_id for row in hot_posts.collect()]


def _deduplicate_hot_posts(posts: DataFrame, hot_ids: list[int]) -> DataFrame:
    """Deduplicate only the hot posts. Each partition drops its own duplicates before the shuffle."""
    if not hot_ids:
        return posts
    is_hot = col("post_id").isin(hot_ids)
    return posts.filter(~is_hot).union(posts.filter(is_hot).distinct())


def latest_per_group_skewed(
    posts: DataFrame, group_cols: Sequence[str], n: int = POSTS_PER_ACCOUNT
) -> DataFrame:
    """Apply ``latest_per_group`` to input that may be skewed by heavily duplicated posts."""
    return latest_per_group(
        _deduplicate_hot_posts(posts, _find_hot_post_ids(posts)), group_cols, n
    )


def latest_posts(
    posts: DataFrame, accounts: DataFrame, n: int = POSTS_PER_ACCOUNT
) -> DataFrame:
    """Build the snapshot used by all live queries: the ``n`` latest posts of each followed account.

    Posts are shuffled once, by account, after each partition is reduced to its latest posts. A small
    account list is broadcast to filter them first. Positions and handles are joined last, when each account
    has at most ``n`` rows, so that join has no hot key and scales to an account list of any size.
    """
    ids = accounts.select("account_id")
    hot_ids, can_broadcast = run_concurrently(
        posts.sparkSession,
        lambda: _find_hot_post_ids(posts),
        lambda: is_broadcastable(ids),
    )
    candidates = (
        filter_rankable_posts(posts).join(broadcast(ids), "account_id", "left_semi")
        if can_broadcast
        else filter_rankable_posts(posts)
    )
    latest = latest_per_group(
        _deduplicate_hot_posts(candidates, hot_ids), ["account_id"], n
    )
    snapshot = latest.join(followed_accounts(accounts), "account_id")
    return snapshot.select(
        "post_id",
        "account_id",
        "list_pos",
        "recency_rank",
        "created_at",
        "text",
        "handle",
    )


def feed_health(
    posts: DataFrame, accounts: DataFrame, n: int = POSTS_PER_ACCOUNT
) -> DataFrame:
    """Return each followed account's delivery, post, snapshot and late-arrival counts and latest post time."""
    delivery_counts = posts.groupBy(
        "post_id",
        "account_id",
        "created_at",
        "landed_at",
        col("text").isNotNull().alias("has_text"),
    ).count()
    n_rankable = count_if(col("has_text") & col("created_at").isNotNull())
    delay_micros = unix_micros("landed_at") - unix_micros("created_at")
    account_stats = delivery_counts.groupBy("account_id").agg(
        F.sum("count").alias("n_deliveries"),
        count("*").alias("n_posts"),
        least(n_rankable, lit(n)).cast("int").alias("n_in_snapshot"),
        count_if(
            delay_micros > LATE_ARRIVAL_THRESHOLD // timedelta(microseconds=1)
        ).alias("n_late"),
        F.max("created_at").alias("newest_at"),
    )
    return (
        accounts.select("account_id")
        .distinct()
        .join(account_stats, "account_id", "left")
        .fillna(0)
    )
