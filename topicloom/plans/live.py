"""Streaming jobs that run until all available input has been processed.

Rerunning a job with the same ``output`` processes only new data. If ``pace`` specifies a trigger
interval, the job keeps running.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from topicloom.inputs import Inputs
from topicloom.sources.deliveries import ACCOUNTS_FOLDER, POSTS_FOLDER
from topicloom.sources.news import WEB_STORIES
from topicloom.sources.raw_folder import RawFolder
from topicloom.sources.scratch import create_scratch_folder
from topicloom.sources.tables import TablesLike, Tables
from topicloom.streaming import feeds, ingest, snapshots, windows
from topicloom.streaming.runner import Pace


def stream_classify_posts(
    spark: SparkSession,
    data: TablesLike,
    output: str | None = None,
    pace: Pace = Pace(),
) -> DataFrame:
    """Classify each incoming post from a followed account by topic, exactly once."""
    return feeds.classify_posts(
        Inputs(spark, data), output or create_scratch_folder(spark), pace
    ).result()


def stream_posts_about_topic(
    spark: SparkSession,
    data: TablesLike,
    topic: str = "Belvrano & Tiskol",
    output: str | None = None,
    pace: Pace = Pace(),
) -> DataFrame:
    """Stream followed accounts' posts about ``topic`` to a feed as they arrive."""
    return feeds.filter_posts_by_topic(
        Inputs(spark, data), topic, output or create_scratch_folder(spark), pace
    ).result()


def stream_latest_posts(
    spark: SparkSession,
    data: TablesLike,
    output: str | None = None,
    pace: Pace = Pace(),
) -> DataFrame:
    """Maintain a snapshot of the ten latest posts per followed account."""
    job = snapshots.maintain_latest_posts(
        Inputs(spark, data), output or create_scratch_folder(spark), pace
    )
    return job.result().drop("list_pos")


def stream_trending_topics(
    spark: SparkSession,
    data: TablesLike,
    n: int = 5,
    output: str | None = None,
    pace: Pace = Pace(),
) -> DataFrame:
    """Maintain the top topics, with counts that decrease as posts are evicted from the snapshot."""
    return snapshots.maintain_top_topics(
        Inputs(spark, data), n, output or create_scratch_folder(spark), pace
    ).result()


def stream_cluster_histogram(
    spark: SparkSession,
    data: TablesLike,
    output: str | None = None,
    pace: Pace = Pace(),
) -> DataFrame:
    """Maintain a histogram of the latest posts by cluster name."""
    return snapshots.maintain_cluster_histogram(
        Inputs(spark, data), output or create_scratch_folder(spark), pace
    ).result()


def stream_topic_windows(
    spark: SparkSession,
    data: TablesLike,
    output: str | None = None,
    pace: Pace = Pace(),
) -> DataFrame:
    """Count followed accounts' posts per topic in hourly tumbling windows.

    Posts that arrive more than six hours after their window are dropped.
    """
    return windows.count_per_window(
        Inputs(spark, data), output or create_scratch_folder(spark), pace
    ).result()


def stream_sliding_top_topics(
    spark: SparkSession,
    data: TablesLike,
    n: int = 5,
    output: str | None = None,
    pace: Pace = Pace(),
) -> DataFrame:
    """Maintain the top topics per six-hour window, sliding hourly, and update them when late posts arrive."""
    return windows.rank_per_window(
        Inputs(spark, data), n, output or create_scratch_folder(spark), pace
    ).result()


def _delivery_folder(
    tables: Tables, name: str, inbox: str | None, output: str
) -> RawFolder:
    """Return the ``inbox`` folder if given, otherwise a folder of files restored from the archive.

    Restored files get the same names on every run so that none is processed twice.
    """
    return (
        RawFolder(tables.spark, inbox)
        if inbox
        else tables.landed_folder(name, f"{output}/landing")
    )


def stream_ingest_post_pages(
    spark: SparkSession,
    data: TablesLike,
    inbox: str | None = None,
    output: str | None = None,
    pace: Pace = Pace(),
) -> DataFrame:
    """Stream poll responses from ``inbox`` (default: the archived files) into a post store."""
    output = output or create_scratch_folder(spark)
    posts_folder = _delivery_folder(Tables.of(spark, data), POSTS_FOLDER, inbox, output)
    return ingest.ingest_posts(posts_folder, output, pace).result()


def stream_polls_to_topics(
    spark: SparkSession,
    data: TablesLike,
    landing: str | None = None,
    output: str | None = None,
    pace: Pace = Pace(),
) -> DataFrame:
    """Maintain the ranking of all topics as poll responses and account lists arrive and posts are updated.

    Reads the ``posts`` and ``accounts`` subfolders of ``landing``, or the archived files if it is not set.
    The stores of the same names under ``output`` can be used as input tables for any query.
    """
    inputs, output = Inputs(spark, data), output or create_scratch_folder(spark)
    posts_folder, accounts_folder = (
        (
            RawFolder.of(spark, landing).child(name)
            if landing
            else _delivery_folder(inputs.tables, name, None, output)
        )
        for name in (POSTS_FOLDER, ACCOUNTS_FOLDER)
    )
    return ingest.rank_polled_topics(
        inputs, posts_folder, accounts_folder, output, pace
    ).result()


def stream_label_articles(
    spark: SparkSession,
    data: TablesLike,
    inbox: str | None = None,
    output: str | None = None,
    pace: Pace = Pace(),
) -> DataFrame:
    """Label news stories from ``inbox`` (default: the archived files) as their files arrive."""
    inputs = Inputs(spark, data)
    output = output or create_scratch_folder(spark)
    stories_folder = _delivery_folder(inputs.tables, WEB_STORIES.name, inbox, output)
    return ingest.label_stories(stories_folder, inputs.matcher, output, pace).result()
