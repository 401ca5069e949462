"""Tests for streams that consume a post store while another job writes to it. Posts and revisions are synthetic."""

import random
from collections import Counter
from datetime import UTC, datetime, timedelta
from functools import partial
from pathlib import Path
from types import SimpleNamespace as Row

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit, pmod, timestamp_seconds

from tests.by_hand import World
from tests.comparing import assert_rows, collect_rows
from tests.odd_tables import WORDS, write_table
from tests.plans.test_live import (
    ONE_FILE_PER_BATCH,
    hourly_counts,
    delete_last_commit,
    sliding_rankings,
)
from topicloom.inputs import Inputs
from topicloom.jobs.ingest import open_account_store
from topicloom.jobs.serving import follow_post_store
from topicloom.operators.classification import TextClassifier
from topicloom.operators.distribution import run_concurrently
from topicloom.plans import live, topics
from topicloom.sources.files import create_local_dataframe
from topicloom.sources.keyed_table import KeyedTable, TableVersion
from topicloom.sources.tables import SCHEMAS, Tables
from topicloom.streaming import feeds
from topicloom.streaming.runner import Pace

TOPIC = "WEATHER"
COUNTED_POSTS_SCHEMA = "post_id bigint, account_id bigint, created_at timestamp, text string, topic string, n_posts bigint"


class PostStoreWriter:
    """Writes to a post store and tracks the committed posts in memory."""

    def __init__(self, spark, odd, folder):
        self.odd = odd
        self.folder = folder
        self.posts = {}
        self._rng = random.Random(1)
        self.store = KeyedTable(
            spark,
            f"{folder}/posts",
            SCHEMAS["posts"],
            ["post_id"],
            keep_for=timedelta(0),
        )
        self.tables = Tables(spark, odd.folder, {"posts": self.store.path})

    def commit(self, posts):
        self.store.upsert(
            create_local_dataframe(
                self.store.spark, [as_tuple(post) for post in posts], SCHEMAS["posts"]
            )
        )
        self.posts = self.posts | {post.post_id: post for post in posts}

    def begin(self, posts):
        """Write the posts without a commit marker and return a callback that completes the commit."""
        posts_before = self.posts
        self.commit(posts)
        marker = max(self.folder.glob("posts/commits/*.json"))
        posts_after, marker_content, self.posts = (
            self.posts,
            marker.read_text(),
            posts_before,
        )
        marker.unlink()

        def complete_commit():
            marker.write_text(marker_content)
            self.posts = posts_after

        return complete_commit

    def revisions(self):
        """Return revisions of sampled posts, including some from the latest-posts snapshot.

        Each revision changes or nulls the text or timestamp, changes the account, or is a no-op.
        """
        latest_posts = [self.posts[post.post_id] for post in self.world().snapshot()]
        sampled = self._rng.sample(latest_posts, 21) + self._rng.sample(
            list(self.posts.values()), 21
        )
        edits = [
            lambda post: {"text": " ".join(self._rng.sample(WORDS, 2))},
            lambda post: {"text": None},
            lambda post: {
                "created_at": post.landed_at + timedelta(days=self._rng.randint(-9, 9))
            },
            lambda post: {"created_at": None},
            lambda post: {"account_id": self._rng.choice([1, 2, 5])},
            lambda post: {"account_id": 99},
            lambda post: {},
        ]
        revised = {
            post.post_id: Row(**vars(post) | edits[i % 7](post))
            for i, post in enumerate(sampled)
        }
        return list(revised.values())

    def world(self, accounts=None):
        """Build a reference dataset from the committed posts."""
        folder = self.folder / f"tables{len(list(self.folder.glob('tables*')))}"
        folder.mkdir()
        write_table(folder, "posts", [as_tuple(post) for post in self.posts.values()])
        write_table(
            folder,
            "accounts",
            accounts or [as_tuple(account) for account in self.odd.table("accounts")],
        )
        for name in ("lexicon", "model_weights", "topics"):
            (folder / f"{name}.parquet").symlink_to(
                Path(self.odd.folder, f"{name}.parquet")
            )
        return World(folder)

    def follow(self, job_name="job", **options):
        return follow_post_store(
            self.store.spark,
            self.tables,
            self.store.path,
            f"{self.folder}/{job_name}",
            **options,
        )


def as_tuple(row):
    return tuple(vars(row).values())


@pytest.fixture
def writer(spark, odd, tmp_path):
    return PostStoreWriter(spark, odd, tmp_path)


@pytest.fixture
def thirds(odd):
    posts = list({post.post_id: post for post in odd.table("posts")}.values())
    return posts[0::3], posts[1::3], posts[2::3]


@pytest.fixture
def classified(monkeypatch):
    """Record the IDs of the posts passed to the classifier."""
    post_ids = []
    original_classify = TextClassifier.classify_posts

    def classify_spy(classifier, posts_df):
        post_ids.extend(row.post_id for row in posts_df.select("post_id").collect())
        return original_classify(classifier, posts_df)

    monkeypatch.setattr(TextClassifier, "classify_posts", classify_spy)
    return post_ids


def daily_counts(dataset):
    return Counter((post.created_at.date(), post.topic) for post in dataset.dated)


def posts_with_daily_counts(dataset):
    counts = daily_counts(dataset)
    return [
        (
            p.post_id,
            p.account_id,
            p.created_at,
            p.text,
            p.topic,
            p.created_at and counts[p.created_at.date(), p.topic],
        )
        for p in dataset.followed
    ]


EXPECTED_BATCH_RESULTS = {
    live.stream_classify_posts: lambda dataset: [
        (post.post_id, post.account_id, post.created_at, post.topic_idx, post.topic)
        for post in dataset.followed
    ],
    partial(live.stream_posts_about_topic, topic=TOPIC): lambda dataset: [
        (post.post_id, post.account_id, post.created_at, post.text)
        for post in dataset.followed
        if post.topic == TOPIC
    ],
    live.stream_latest_posts: lambda dataset: [
        (post.post_id, post.account_id, post.rank, post.created_at, post.text)
        for post in dataset.snapshot()
    ],
    live.stream_trending_topics: lambda dataset: dataset.top_topics(
        post.topic for post in dataset.snapshot()
    ),
    live.stream_cluster_histogram: lambda dataset: dataset.histogram(
        dataset.snapshot()
    ),
    live.stream_topic_windows: hourly_counts,
    live.stream_sliding_top_topics: sliding_rankings,
}


def test_streams_match_batch_results_after_delayed_commit_aborted_write_and_compaction(
    spark, writer, thirds, tmp_path
):
    def assert_streams_match_batch():
        runs = [
            partial(query, spark, writer.tables, output=f"{tmp_path}/{n}")
            for n, query in enumerate(EXPECTED_BATCH_RESULTS)
        ]
        dataset = writer.world()
        for actual_df, get_expected in zip(
            run_concurrently(spark, *runs), EXPECTED_BATCH_RESULTS.values()
        ):
            assert get_expected(dataset)
            assert_rows(actual_df, get_expected(dataset))

    writer.commit(thirds[0])
    complete_commit = writer.begin(thirds[1] + writer.revisions())
    assert_streams_match_batch()

    complete_commit()
    writer.begin(
        [
            Row(**vars(post) | {"text": "never committed"})
            for post in thirds[0] + thirds[2]
        ]
    )
    assert_streams_match_batch()

    writer.commit(thirds[2] + writer.revisions())
    writer.commit(writer.revisions())
    writer.store.compact()
    writer.commit(writer.revisions())
    assert not (tmp_path / "posts/commits/0000000002.json").exists()
    assert_streams_match_batch()


def test_daily_counts_reflect_revisions_and_only_new_texts_are_classified(
    spark, writer, thirds, classified
):
    writer.commit(thirds[0] + thirds[1])
    assert_rows(
        writer.follow(), posts_with_daily_counts(writer.world()), COUNTED_POSTS_SCHEMA
    )

    seen = {(post.post_id, post.text) for post in writer.world().followed}
    old_post = Row(
        **vars(thirds[2][0])
        | {
            "account_id": 1,
            "created_at": datetime(2001, 1, 1, tzinfo=UTC),
            "text": "go",
        }
    )
    writer.commit([old_post, *thirds[2][1:], *writer.revisions()])
    classified.clear()
    assert_rows(writer.follow(), posts_with_daily_counts(writer.world()))
    assert sorted(classified) == sorted(
        p.post_id for p in writer.world().followed if (p.post_id, p.text) not in seen
    )

    writer.commit(writer.revisions())
    writer.commit([Row(**vars(old_post) | {"text": None})])
    assert_rows(
        writer.follow(pace=ONE_FILE_PER_BATCH), posts_with_daily_counts(writer.world())
    )
    counts_table = KeyedTable.open(spark, f"{writer.folder}/job/daily_counts")
    assert_rows(
        counts_table.read().drop("place"),
        [(*group, n) for group, n in daily_counts(writer.world()).items()],
    )
    assert counts_table.version == 3

    writer.store.compact()
    classified.clear()
    assert_rows(writer.follow(), posts_with_daily_counts(writer.world()))
    assert (classified, counts_table.version) == ([], 3)


def test_recovers_from_crash_between_post_and_count_commits(
    writer, thirds, tmp_path, nothing_fits
):
    for batch in thirds[:2]:
        writer.commit(batch + (writer.revisions() if writer.posts else []))
        writer.follow()
    max(tmp_path.glob("job/daily_counts/commits/*.json")).unlink()
    delete_last_commit(tmp_path / "job")
    writer.commit(thirds[2] + writer.revisions())
    writer.store.compact()
    assert_rows(writer.follow(), posts_with_daily_counts(writer.world()))


def test_recovers_from_crash_between_index_and_snapshot_commits(
    spark, writer, thirds, tmp_path
):
    run_stream = partial(
        live.stream_latest_posts, spark, writer.tables, f"{tmp_path}/job"
    )
    writer.commit([post for batch in thirds for post in batch])
    run_stream()
    writer.commit(revised := writer.revisions())
    run_stream()
    max(tmp_path.glob("job/snapshot/commits/*.json")).unlink()
    delete_last_commit(tmp_path / "job")
    writer.commit([Row(**vars(post) | {"account_id": 3}) for post in revised[::2]])
    writer.store.compact()
    assert_rows(
        run_stream(), EXPECTED_BATCH_RESULTS[live.stream_latest_posts](writer.world())
    )


def test_consumer_started_before_first_commit_handles_concurrent_writes(
    spark, writer, thirds
):
    writer.begin(thirds[2])
    job = feeds.classify_and_count_daily(
        Inputs(spark, writer.tables), f"{writer.folder}/job", Pace("100 milliseconds")
    )
    try:
        writer.commit(thirds[0])
        writer.commit(thirds[1] + writer.revisions())
    finally:
        actual_df = job.finish()
    assert_rows(actual_df, posts_with_daily_counts(writer.world()))


def test_history_reflects_account_list_changes(spark, writer, thirds, tmp_path):
    writer.commit(thirds[0])
    for account_rows in (
        [(0, 1, "one"), (1, 2, "two")],
        [(0, 2, "two"), (1, 99, "new")],
    ):
        dataset = writer.world(account_rows)
        writer.tables = writer.tables.relocated(
            accounts=f"{dataset.folder}/accounts.parquet"
        )
        assert_rows(writer.follow(), posts_with_daily_counts(dataset))

    account_store = open_account_store(spark, writer.tables, f"{tmp_path}/accounts")
    writer.tables = writer.tables.relocated(accounts=account_store.path)
    writer.follow("second job")
    account_store.upsert(create_local_dataframe(spark, [(3,)], "account_id bigint"))
    assert_rows(
        writer.follow("second job"),
        posts_with_daily_counts(writer.world([*account_rows, (2, 3, None)])),
    )


def test_store_overwrite_removes_deleted_posts_from_history_counts_and_ranking(
    spark, writer, thirds
):
    run_ranking = partial(
        live.stream_trending_topics,
        spark,
        writer.tables,
        output=f"{writer.folder}/ranking",
    )
    for posts in (thirds[0] + thirds[1], thirds[1] + thirds[2], []):
        writer.store.replace(
            create_local_dataframe(spark, map(as_tuple, posts), SCHEMAS["posts"])
        )
        writer.posts = {post.post_id: post for post in posts}
        (history_df, ranking_df), dataset = (
            run_concurrently(spark, writer.follow, run_ranking),
            writer.world(),
        )
        assert_rows(history_df, posts_with_daily_counts(dataset) if posts else [])
        assert_rows(
            ranking_df,
            (
                EXPECTED_BATCH_RESULTS[live.stream_trending_topics](dataset)
                if posts
                else []
            ),
        )
    assert KeyedTable.open(spark, f"{writer.folder}/job/daily_counts").read().isEmpty()


def test_account_rename_reads_no_posts_and_account_overwrite_is_applied(
    spark, writer, thirds, monkeypatch
):
    writer.commit(thirds[0])
    account_store = open_account_store(
        spark, writer.tables, f"{writer.folder}/accounts"
    )
    writer.tables = writer.tables.relocated(accounts=account_store.path)
    writer.follow()
    tables_read = set()
    original_paths = TableVersion._paths

    def paths_spy(version, commit, parts):
        tables_read.update(version.table.path for _ in parts)
        return original_paths(version, commit, parts)

    account_store.upsert(
        account_store.read()
        .filter("account_id = 1")
        .withColumn("handle", lit("renamed"))
    )
    monkeypatch.setattr(TableVersion, "_paths", paths_spy)
    assert_rows(writer.follow(), posts_with_daily_counts(writer.world()))
    assert account_store.path in tables_read and writer.store.path not in tables_read

    account_store.replace(
        create_local_dataframe(spark, [(0, 2, "two")], SCHEMAS["accounts"])
    )
    assert_rows(writer.follow(), posts_with_daily_counts(writer.world([(0, 2, "two")])))


def test_rejects_invalid_rolled_back_or_recreated_store(
    spark, writer, thirds, tmp_path
):
    with pytest.raises(ValueError, match="no store"):
        follow_post_store(
            spark,
            writer.tables,
            f"{writer.odd.folder}/posts.parquet",
            f"{tmp_path}/job",
        )
    writer.commit(thirds[0][:1])
    writer.commit(thirds[1][:1])
    writer.follow()
    (tmp_path / "posts/commits/0000000001.json").unlink()
    with pytest.raises(OSError, match="is behind"):
        writer.follow()

    (tmp_path / "posts/commits/0000000000.json").unlink()
    for post in thirds[2][:2]:
        writer.commit([post])
    with pytest.raises(OSError, match="not the store that was followed"):
        writer.follow()


def test_single_post_revision_reads_one_file_per_large_table(
    spark, odd, writer, tmp_path, monkeypatch
):
    """Each account has 12 consecutive posts. The revision nulls the text of one account's latest post."""
    account_id = expr("id div 12")
    timestamp = timestamp_seconds("id")
    text = lit(WORDS)[pmod(F.hash("id"), lit(len(WORDS)))]
    posts_df = spark.range(30_000).select(
        col("id").alias("post_id"), account_id, timestamp, timestamp, text
    )
    posts_df = posts_df.toDF("post_id", "account_id", "created_at", "landed_at", "text")
    writer.store.upsert(posts_df)
    write_table(tmp_path, "accounts", [(i, i, None) for i in range(2_500)])
    tables = writer.tables.relocated(accounts=f"{tmp_path}/accounts.parquet")
    run_stream = partial(
        live.stream_trending_topics, spark, tables, 99, f"{tmp_path}/job"
    )
    run_stream()

    parts_read = set()
    original_paths = TableVersion._paths

    def paths_spy(version, commit, parts):
        parts_read.update(
            (version.table.path, part) for part in parts if len(commit.parts) > 1
        )
        return original_paths(version, commit, parts)

    writer.store.upsert(posts_df.filter("post_id = 14999").drop("text"))
    with monkeypatch.context() as patch:
        patch.setattr(TableVersion, "_paths", paths_spy)
        ranking_df = run_stream()
    parts_per_table = Counter(Path(path).name for path, _ in parts_read)
    assert parts_per_table == dict.fromkeys(
        ["posts", "accounts", "snapshot", "accounts_by_post", "posts_by_account"], 1
    )
    assert_rows(
        ranking_df,
        map(as_tuple, collect_rows(topics.trending_topics(spark, tables, 99))),
    )
