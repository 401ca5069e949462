"""Current, daily and per-account topic popularity metrics."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bitwise_not,
    broadcast,
    coalesce,
    col,
    collect_set,
    count,
    count_distinct,
    desc,
    explode,
    hll_sketch_estimate,
    hll_union_agg,
    lag,
    lit,
    max_by,
    struct,
    try_divide,
    unix_date,
    unix_micros,
)

from topicloom.functions.dates import utc_date
from topicloom.functions.numbers import (
    distinct_sketch,
    percent,
    percent_of_group,
    deterministic_uniform,
)
from topicloom.operators.classification import TextClassifier
from topicloom.operators.posts import (
    POSTS_PER_ACCOUNT,
    deduplicate_posts,
    followed_accounts,
    newest_first,
    latest_per_group_skewed,
    filter_rankable_posts,
)
from topicloom.operators.ranking import top_per_group, top_rows
from topicloom.sources.scratch import materialize


def topic_counts(posts: DataFrame) -> DataFrame:
    """Count posts per topic as ``n_posts``. Topics with no posts are omitted."""
    return posts.groupBy("topic").agg(count("*").alias("n_posts"))


def _account_order() -> list[Column]:
    """Return sort keys ordering accounts by list position. Accounts merged in without one sort last, by ID."""
    return [
        col("list_pos").isNull().alias("unlisted"),
        col("list_pos"),
        col("account_id"),
    ]


def tally(snapshot: DataFrame, *group_cols: str) -> DataFrame:
    """Return each group's ``n_posts`` and ``first_seen``, its first snapshot position by account and recency."""
    first_seen = F.min(struct(*_account_order(), "recency_rank"))
    return snapshot.groupBy(*group_cols).agg(
        count("*").alias("n_posts"), first_seen.alias("first_seen")
    )


def rank_topics(partials: DataFrame, n: int) -> DataFrame:
    """Compute ``top_topics`` by merging partial ``tally`` results from any parts of a snapshot."""
    counts = partials.groupBy("topic").agg(
        F.sum("n_posts").alias("n_posts"), F.min("first_seen").alias("first_seen")
    )
    return top_rows(counts, [-col("n_posts"), "first_seen"], n).select(
        "place", "topic", "n_posts"
    )


def top_topics(snapshot: DataFrame, n: int) -> DataFrame:
    """Return the ``n`` most frequent topics in a classified snapshot.

    Ties go to the topic that appears first when posts are ordered by account list position, then newest first.
    """
    return rank_topics(tally(snapshot, "topic"), n)


def posts_of_top_topics(snapshot: DataFrame, n: int) -> DataFrame:
    """Return the snapshot's posts in the top ``n`` topics, with their topic's ``place`` and ``n_posts``."""
    snapshot = materialize(snapshot)
    return snapshot.join(broadcast(top_topics(snapshot, n)), "topic")


def snapshot_intervals(
    posts: DataFrame, accounts: DataFrame, per_account: int = POSTS_PER_ACCOUNT
) -> DataFrame:
    """Return every post in any end-of-day snapshot, with its validity interval ``[first_day, gone_day)``.

    A post expires on the day its account reaches ``per_account`` newer posts. Only that many posts
    per account and day can qualify, so an account's row count is bounded in proportion to the number of days.
    """
    by_day = filter_rankable_posts(posts).withColumn(
        "first_day", utc_date("created_at")
    )
    candidates = latest_per_group_skewed(
        by_day, ["account_id", "first_day"], per_account
    ).drop("recency_rank")
    end_day = lag("first_day", per_account).over(
        Window.partitionBy("account_id").orderBy(*newest_first())
    )
    return candidates.withColumn("gone_day", end_day).join(
        followed_accounts(accounts).drop("handle"), "account_id"
    )


def top_topics_by_day(intervals: DataFrame, n: int) -> DataFrame:
    """Compute ``top_topics`` as of the end of each day with a new post, from classified ``snapshot_intervals``.

    Posts are pre-aggregated by topic and interval, so the rows exploded by day do not grow with post volume.
    """
    sort_key = struct(
        *_account_order(), -unix_micros("created_at"), bitwise_not("post_id")
    )
    counts = materialize(
        intervals.groupBy("topic", "first_day", "gone_day").agg(
            count("*").alias("n_posts"), F.min(sort_key).alias("seen")
        )
    )
    active_days = F.filter(
        "days",
        lambda day: (day >= col("first_day"))
        & (col("gone_day").isNull() | (day < col("gone_day"))),
    )
    daily = (
        counts.withColumn("days", counts.select(collect_set("first_day")).scalar())
        .withColumn("as_of_day", explode(active_days))
        .groupBy("as_of_day", "topic")
        .agg(F.sum("n_posts").alias("n_posts"), F.min("seen").alias("first_seen"))
    )
    ranked = top_per_group(daily, ["as_of_day"], [desc("n_posts"), "first_seen"], n)
    return ranked.select("as_of_day", "place", "topic", "n_posts")


def _daily_counts(posts: DataFrame, *aggs: Column) -> DataFrame:
    return posts.groupBy(utc_date("created_at").alias("post_day"), "topic").agg(
        count("*").alias("n_posts"), *aggs
    )


def daily_shares(posts: DataFrame) -> DataFrame:
    """Return the post count, account count and percentage of the day's posts per UTC day and topic.

    Posts must have a non-null ``created_at``.
    """
    counts = _daily_counts(posts, count_distinct("account_id").alias("n_accounts"))
    return counts.withColumn("percent", percent_of_group("n_posts", "post_day"))


def daily_gainers(posts: DataFrame, n: int) -> DataFrame:
    """Return the ``n`` topics with the largest day-over-day gain in posts, for each day after the first."""
    counts = materialize(_daily_counts(posts))
    previous_day = (
        Window.partitionBy("topic").orderBy(unix_date("post_day")).rangeBetween(-1, -1)
    )
    gains = (
        counts.withColumn(
            "n_before", coalesce(F.sum("n_posts").over(previous_day), lit(0))
        )
        .withColumn("gain", col("n_posts") - col("n_before"))
        .filter(
            (col("gain") > 0)
            & (col("post_day") > counts.select(F.min("post_day")).scalar())
        )
    )
    ranked = top_per_group(gains, ["post_day"], [desc("gain"), "topic"], n)
    return ranked.select("post_day", "place", "topic", "n_posts", "n_before", "gain")


def rolling_reach(posts: DataFrame, window_days: int) -> DataFrame:
    """Return exact post counts and approximate account counts per day and topic over the last ``window_days`` days.

    Distinct accounts are estimated by merging the daily HyperLogLog sketches in each window.
    """
    daily = _daily_counts(posts, distinct_sketch("account_id").alias("accounts"))
    window = (
        Window.partitionBy("topic")
        .orderBy(unix_date("post_day"))
        .rangeBetween(1 - window_days, 0)
    )
    return daily.select(
        "post_day",
        "topic",
        F.sum("n_posts").over(window).alias("n_posts"),
        hll_sketch_estimate(hll_union_agg("accounts").over(window)).alias("n_accounts"),
    )


def account_profiles(posts: DataFrame) -> DataFrame:
    """Return each account's post count, topic count and top topic. Ties go to the lowest topic index."""
    counts = posts.groupBy("account_id", "topic_idx", "topic").count()
    return counts.groupBy("account_id").agg(
        F.sum("count").alias("n_posts"),
        count("*").cast("int").alias("n_topics"),
        max_by("topic", struct("count", -col("topic_idx"))).alias("top_topic"),
        percent(F.max("count"), F.sum("count")).alias("top_percent"),
    )


def sample_posts(raw_posts: DataFrame, fraction: float, seed: int) -> DataFrame:
    """Sample each distinct post with probability ``fraction``, regardless of how many duplicates it has."""
    if not 0 <= fraction <= 1:
        raise ValueError(f"fraction must lie between 0 and 1, not {fraction}")
    return deduplicate_posts(
        raw_posts.filter(deterministic_uniform(seed, "post_id") < fraction), "text"
    )


def estimated_shares(
    sample: DataFrame, raw_posts: DataFrame, classifier: TextClassifier
) -> DataFrame:
    """Return every topic's share of the sampled posts, along with the exact population size."""
    counts = materialize(topic_counts(classifier.classify_posts(sample)))
    all_topics = (
        classifier.catalog.table(sample.sparkSession)
        .join(counts, "topic", "left")
        .fillna(0)
    )
    return all_topics.select(
        "topic",
        deduplicate_posts(raw_posts).select(count("*")).scalar().alias("n_population"),
        col("n_posts").alias("n_sampled"),
        try_divide("n_posts", counts.select(F.sum("n_posts")).scalar()).alias("share"),
    )
