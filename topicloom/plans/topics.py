"""Topic analytics for posts from followed accounts, using the deployed classifier."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from topicloom.functions.dates import on_utc_date
from topicloom.functions.text import strip_links
from topicloom.inputs import Inputs
from topicloom.operators import trends
from topicloom.operators.catalog import normalize_topic
from topicloom.operators.classification import filter_by_topic
from topicloom.operators.cleaning import post_lemmas
from topicloom.operators.distribution import repartition_if_small
from topicloom.operators.posts import filter_followed_posts
from topicloom.operators.ranking import validate_count
from topicloom.operators.vocabulary import top_lemmas_by_document_frequency
from topicloom.sources.files import write_table
from topicloom.sources.scratch import create_scratch_folder
from topicloom.sources.tables import TablesLike


def _classified_dated_posts(inputs: Inputs, day: date | None = None) -> DataFrame:
    created_at = col("created_at")
    return inputs.classified_posts(
        created_at.isNotNull() if day is None else on_utc_date(created_at, day)
    )


def trending_topics(spark: SparkSession, data: TablesLike, n: int = 5) -> DataFrame:
    """Rank the top topics among the ten latest posts per followed account."""
    n = validate_count(n)
    return trends.top_topics(Inputs(spark, data).classified_snapshot(), n)


def topic_counts(spark: SparkSession, data: TablesLike) -> DataFrame:
    """Return the snapshot post counts used for ranking, for every topic with at least one post."""
    return trends.topic_counts(Inputs(spark, data).classified_snapshot())


def posts_about_topic(
    spark: SparkSession, data: TablesLike, topic: str = "orventul"
) -> DataFrame:
    """Return the original text of followed accounts' latest posts about ``topic`` (case-insensitive)."""
    topic = normalize_topic(topic)
    posts = filter_by_topic(Inputs(spark, data).classified_snapshot(), topic)
    return posts.select("post_id", "list_pos", "recency_rank", "text")


def top_topics_with_posts(
    spark: SparkSession, data: TablesLike, n: int = 5
) -> DataFrame:
    """Return the current top topics with their posts in a single result for dashboards."""
    posts = trends.posts_of_top_topics(Inputs(spark, data).classified_snapshot(), n)
    return posts.select(
        "place", "topic", "n_posts", "post_id", "handle", "created_at", "text"
    )


def topic_top_lemmas(
    spark: SparkSession, data: TablesLike, n: int = 5, lemmas: int = 10
) -> DataFrame:
    """For each top topic, return the lemmas with the highest document frequency in its latest posts."""
    inputs = Inputs(spark, data)
    posts = post_lemmas(
        trends.posts_of_top_topics(inputs.classified_snapshot(), n), inputs.lexicon
    )
    top_lemmas = top_lemmas_by_document_frequency(posts, "topic", lemmas)
    return top_lemmas.select(
        "topic", "place", "lemma", col("n_documents").alias("n_posts")
    )


def trending_topics_zero_shot(
    spark: SparkSession, data: TablesLike, n: int = 5
) -> DataFrame:
    """Rank the top topics without a trained classifier, by matching the latest posts to topic names."""
    inputs = Inputs(spark, data)
    return trends.top_topics(
        inputs.matcher.label(inputs.snapshot(), strip_links("text")), n
    )


def trending_topics_history(
    spark: SparkSession, data: TablesLike, n: int = 5
) -> DataFrame:
    """Compute the top topics as of the end of each day. Each post is classified at most once."""
    inputs = Inputs(spark, data)
    intervals = repartition_if_small(
        trends.snapshot_intervals(inputs.posts, inputs.accounts), inputs.posts
    )
    return trends.top_topics_by_day(inputs.classifier.classify_posts(intervals), n)


def classify_posts(
    spark: SparkSession, data: TablesLike, output: str | None = None
) -> DataFrame:
    """Classify the full post history of followed accounts and write the ``classified_posts`` table."""
    posts = Inputs(spark, data).classified_posts().drop("text")
    return write_table(
        posts, f"{output or create_scratch_folder(spark)}/classified_posts"
    )


def daily_topic_shares(
    spark: SparkSession,
    data: TablesLike,
    day: date | None = None,
    output: str | None = None,
) -> DataFrame:
    """Write the ``daily_topic_shares`` table, partitioned by day, and read it back.

    If ``day`` is given, only that day's posts are classified and only its partition is overwritten.
    """
    table_path = f"{output or create_scratch_folder(spark)}/daily_topic_shares"
    shares = trends.daily_shares(_classified_dated_posts(Inputs(spark, data), day))
    if day is None:
        shares.write.mode("overwrite").partitionBy("post_day").parquet(table_path)
    else:
        write_table(shares.drop("post_day"), f"{table_path}/post_day={day}")
    return spark.read.schema(shares.schema).parquet(table_path).select(*shares.columns)


def rising_topics(spark: SparkSession, data: TablesLike, n: int = 5) -> DataFrame:
    """Find the topics with the largest day-over-day increase in post count."""
    return trends.daily_gainers(_classified_dated_posts(Inputs(spark, data)), n)


def approx_topic_reach(
    spark: SparkSession, data: TablesLike, days: int = 7
) -> DataFrame:
    """Estimate distinct accounts per topic over a rolling window, so one high-volume account cannot inflate a trend."""
    return trends.rolling_reach(_classified_dated_posts(Inputs(spark, data)), days)


def account_topic_profile(spark: SparkSession, data: TablesLike) -> DataFrame:
    """Summarize what each followed account mostly posts about across its full history."""
    return trends.account_profiles(Inputs(spark, data).classified_posts())


def sampled_topic_shares(
    spark: SparkSession, data: TablesLike, fraction: float = 0.1, seed: int = 42
) -> DataFrame:
    """Estimate topic shares across the full post history by classifying a random sample."""
    inputs = Inputs(spark, data)
    followed_posts = filter_followed_posts(inputs.posts, inputs.accounts)
    sample = repartition_if_small(
        trends.sample_posts(followed_posts, fraction, seed), inputs.posts
    )
    return trends.estimated_shares(sample, followed_posts, inputs.classifier)
