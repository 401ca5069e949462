"""Each stream processes several micro-batches, stops with the last one uncommitted, then restarts with new input."""

import os
import time
from collections import Counter
from datetime import timedelta
from urllib.parse import quote

import pytest

from tests.by_hand import best, group_by, top_n_by_count
from tests.comparing import assert_rows
from tests.odd_tables import write_table
from topicloom.inputs import Inputs
from topicloom.operators.distribution import MAX_BROADCAST_BYTES_KEY
from topicloom.plans import live
from topicloom.sources.tables import Tables
from topicloom.streaming import feeds
from topicloom.streaming.runner import Pace

ONE_FILE_PER_BATCH = Pace(files_per_batch=1)
HOUR = timedelta(hours=1)
WINDOW_SCHEMA = "window_start timestamp, window_end timestamp"


class StreamHarness:
    """Manage a streaming job's input and output directories, splitting the posts across three input files."""

    def __init__(self, spark, world, folder):
        self.world = world
        self.inbox = folder / "inbox"
        self.output = folder / "job"
        self.inbox.mkdir()
        self.tables = Tables(spark, world.folder, {"posts": str(self.inbox)})
        self.rows = world.table("posts")

    def land(self, *file_indices):
        for index in file_indices:
            rows = self.rows[
                len(self.rows) * index // 3 : len(self.rows) * (index + 1) // 3
            ]
            write_table(
                self.inbox,
                "posts",
                [tuple(vars(row).values()) for row in rows],
                f"{index}.parquet",
            )
            os.utime(self.inbox / f"{index}.parquet", (time.time() + index,) * 2)

    def keep_order(self):
        """Sort the posts by arrival time and append a duplicate of every fifth post."""
        sorted_rows = sorted(self.rows, key=lambda row: row.landed_at)
        self.rows = sorted_rows + sorted_rows[::5]

    def landed_first(self):
        """Return the timestamped posts from followed accounts in the first two files."""
        post_ids = {row.post_id for row in self.rows[: len(self.rows) * 2 // 3]}
        return [post for post in self.world.dated if post.post_id in post_ids]

    def run(self, query, **options):
        """Return the query output after the first two files and after a restart with the third."""
        options = {"output": str(self.output), "pace": ONE_FILE_PER_BATCH} | options
        self.land(0, 1)
        first_run_df = query(self.tables.spark, self.tables, **options)
        delete_last_commit(self.output)
        self.land(2)
        return first_run_df, query(self.tables.spark, self.tables, **options)


def delete_last_commit(output):
    """Simulate a failure after the last batch was written but before Spark committed it to the checkpoint."""
    last_commit = max(
        (output / "checkpoint/commits").glob("[0-9]*"),
        key=lambda commit: int(commit.name),
    )
    last_commit.unlink()
    last_commit.with_name(f".{last_commit.name}.crc").unlink(missing_ok=True)


@pytest.fixture
def feed(spark, world, tmp_path):
    return StreamHarness(spark, world, tmp_path)


@pytest.fixture
def large_vectors(settings, world):
    """Set the broadcast limit to half the size of the word vectors."""
    settings({MAX_BROADCAST_BYTES_KEY: 4 * 300 * len(world.lexicon.vectors) // 2})


def test_posts_are_classified_exactly_once_without_broadcast(world, feed, nothing_fits):
    _, posts_df = feed.run(live.stream_classify_posts)
    expected = [
        (post.post_id, post.account_id, post.created_at, post.topic_idx, post.topic)
        for post in world.followed
    ]
    assert_rows(
        posts_df,
        expected,
        "post_id bigint, account_id bigint, created_at timestamp, topic_idx int, topic string",
    )


def test_deduplicates_posts_without_stateful_operators(spark, world, feed):
    feed.keep_order()
    feed.land(0, 1, 2)
    job = feeds.classify_posts(
        Inputs(spark, feed.tables), str(feed.output), ONE_FILE_PER_BATCH
    )
    assert_rows(
        job.result().select("post_id"), [(post.post_id,) for post in world.followed]
    )
    assert [progress.stateOperators for progress in job.query.recentProgress] == [
        []
    ] * 3


def test_filters_posts_by_topic(spark, world, feed, large_vectors):
    topic = world.followed[0].topic
    assert_rows(
        feed.run(live.stream_posts_about_topic, topic=topic.lower())[1],
        [
            (post.post_id, post.account_id, post.created_at, post.text)
            for post in world.followed
            if post.topic == topic
        ],
        "post_id bigint, account_id bigint, created_at timestamp, text string",
    )
    with pytest.raises(ValueError, match="required"):
        live.stream_posts_about_topic(spark, world.folder, None)


def test_snapshot_is_current_after_each_run(world, feed):
    schema = "post_id bigint, account_id bigint, recency_rank int, created_at timestamp, text string"
    for snapshot_df, posts in zip(
        feed.run(live.stream_latest_posts), (feed.landed_first(), world.dated)
    ):
        expected = [
            (p.post_id, p.account_id, p.rank, p.created_at, p.text)
            for p in world.snapshot(posts)
        ]
        assert_rows(snapshot_df, expected, schema)


def test_top_topics_are_current_after_each_run(world, feed):
    for result_df, posts in zip(
        feed.run(live.stream_trending_topics), (feed.landed_first(), world.dated)
    ):
        expected = world.top_topics(post.topic for post in world.snapshot(posts))
        assert_rows(result_df, expected, "place int, topic string, n_posts bigint")


def test_histogram_is_current_after_each_run(world, feed):
    for result_df, posts in zip(
        feed.run(live.stream_cluster_histogram), (feed.landed_first(), world.dated)
    ):
        assert_rows(
            result_df,
            world.histogram(world.snapshot(posts)),
            "cluster_name string, n_posts bigint, place int",
        )


def get_post_hour(post):
    return post.created_at.replace(minute=0, second=0, microsecond=0)


def hourly_counts(world):
    counts = Counter(
        (get_post_hour(post), post.topic)
        for post in world.dated
        if post.landed_at <= get_post_hour(post) + 7 * HOUR
    )
    return [(start, start + HOUR, topic, n) for (start, topic), n in counts.items()]


def test_hourly_counts_include_out_of_order_files(world, feed, large_vectors):
    _, counts_df = feed.run(live.stream_topic_windows)
    assert_rows(
        counts_df,
        hourly_counts(world),
        f"{WINDOW_SCHEMA}, topic string, n_posts bigint",
    )


def test_hourly_counts_are_unchanged_when_newest_file_arrives_first(spark, world, feed):
    feed.keep_order()
    feed.rows.reverse()
    feed.land(0, 1, 2)
    assert_rows(
        live.stream_topic_windows(spark, feed.tables, pace=ONE_FILE_PER_BATCH),
        hourly_counts(world),
    )


def sliding_rankings(world):
    window_topics = [
        (get_post_hour(post) - offset * HOUR, post.topic)
        for post in world.dated
        for offset in range(6)
    ]
    return [
        (start, start + 6 * HOUR, *row)
        for start, pairs in group_by(window_topics, lambda pair: pair[0]).items()
        for row in top_n_by_count(Counter(topic for _, topic in pairs), 5)
    ]


def test_late_posts_update_sliding_window_rankings(world, feed):
    _, rankings_df = feed.run(live.stream_sliding_top_topics)
    assert_rows(
        rankings_df,
        sliding_rankings(world),
        f"{WINDOW_SCHEMA}, place int, topic string, n_posts bigint",
    )


def run_over_files(spark, world, folder, query, pattern):
    """Return the query output after ingesting the matching files in reverse order, restarting before the last."""
    input_dir = folder / "inbox"
    output = folder / "job"
    input_dir.mkdir()
    first, *rest = sorted(world.files(pattern), key=lambda file: file.path)
    for new_files in (rest[::-1], [first]):
        for file in new_files:
            (input_dir / quote(file.path, safe="").replace(".", "-")).write_bytes(
                file.content.encode()
            )
        result_df = query(
            spark,
            world.folder,
            str(input_dir),
            str(output),
            Pace(files_per_batch=1 + len(rest) // 3),
        )
        delete_last_commit(output)
    quarantine_df = spark.read.json(f"{output}/quarantine", "raw_line string").select(
        "raw_line"
    )
    assert_rows(
        quarantine_df,
        [(line.line,) for line in world.json_lines(pattern) if line.record is None],
    )
    return result_df


def test_post_store_counts_each_polled_record_exactly_once(spark, world, tmp_path):
    schema = "post_id bigint, account_id bigint, created_at timestamp, fetched_at timestamp, text string, n_seen bigint"
    assert_rows(
        live.stream_ingest_post_pages(spark, world.folder),
        world.latest_polled(),
        schema,
    )
    ingested_df = run_over_files(
        spark, world, tmp_path, live.stream_ingest_post_pages, "posts/.*"
    )
    assert_rows(ingested_df, world.latest_polled())


def test_each_story_file_is_labelled_exactly_once(spark, world, tmp_path):
    expected = [
        (
            path,
            text,
            world.weak_topic(text),
            (scores := world.scores(text))[best(scores)],
        )
        for path, text in world.story_articles
    ]
    for _ in range(2):
        archived_df = live.stream_label_articles(
            spark, world.folder, output=f"{tmp_path}/archived"
        )
        assert_rows(
            archived_df,
            expected,
            "path string, article string, topic string, score double",
        )
    ingested_df = run_over_files(
        spark, world, tmp_path, live.stream_label_articles, "web_stories/.*"
    )
    assert_rows(ingested_df.drop("path"), [row[1:] for row in expected])
