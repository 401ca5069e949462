"""Streaming jobs that deduplicate and classify followed posts. With a keyed store source, they also apply updates."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, col, concat_ws, unix_date, when

from topicloom.functions.dates import utc_date
from topicloom.inputs import Inputs
from topicloom.operators.catalog import normalize_topic
from topicloom.operators.distribution import is_broadcastable, join_salted
from topicloom.operators.posts import POST_COLUMNS
from topicloom.streaming.following import start_post_consumer
from topicloom.streaming.history import PostHistory, TopicCounts
from topicloom.streaming.runner import Pace, RunningJob


def classify_posts(inputs: Inputs, folder: str, trigger: Pace = Pace()) -> RunningJob:
    """Start a job that maintains a ``posts`` table of every followed post with its topic."""
    history = PostHistory(inputs, f"{folder}/posts")
    return RunningJob(
        start_post_consumer(inputs, history, folder, trigger), history.read
    )


def filter_posts_by_topic(
    inputs: Inputs, topic: str, folder: str, trigger: Pace = Pace()
) -> RunningJob:
    """Start a job that maintains a ``posts`` table of the followed posts on one topic, with their original text."""
    history = PostHistory(
        inputs, f"{folder}/posts", topic=normalize_topic(topic), with_text=True
    )
    return RunningJob(
        start_post_consumer(inputs, history, folder, trigger),
        lambda: history.read().select(*POST_COLUMNS),
    )


def classify_and_count_daily(
    inputs: Inputs, folder: str, trigger: Pace = Pace()
) -> RunningJob:
    """Start a job that maintains the tables ``posts`` (with text and topic) and ``daily_counts`` (by UTC date and topic).

    Reading the job returns each post with the ``n_posts`` for its date and topic, which is null for undated posts.
    """

    def with_day(posts: DataFrame) -> DataFrame:
        return posts.withColumn("day", utc_date("created_at"))

    counts = TopicCounts(inputs.spark, f"{folder}/daily_counts", "day date", with_day)
    history = PostHistory(inputs, f"{folder}/posts", with_text=True, counts=counts)

    def read_posts_with_counts() -> DataFrame:
        join_key = concat_ws(" ", unix_date("day"), "topic").alias("group")
        posts = with_day(history.read()).select("*", join_key)
        daily_counts = counts.read().select(join_key, "n_posts")
        if is_broadcastable(daily_counts):
            joined = posts.join(broadcast(daily_counts), "group", "left")
        else:
            joined = join_salted(posts, daily_counts, "group", "left")
        n_posts = when(col("day").isNotNull(), col("n_posts"))
        return joined.select(*POST_COLUMNS, "topic", n_posts.alias("n_posts"))

    return RunningJob(
        start_post_consumer(inputs, history, folder, trigger), read_posts_with_counts
    )
