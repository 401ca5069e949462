"""End-to-end serving tests, from synthetic poll responses and account lists to query results."""

import json
from collections import Counter
from datetime import UTC, datetime, timedelta
from types import SimpleNamespace as Row

import pytest

from tests.by_hand import LINK, group_by, nulls_first_key
from tests.comparing import assert_rows
from tests.odd_tables import WORDS, write_table
from tests.plans.test_live import delete_last_commit
from topicloom.plans import landing, live, topics
from topicloom.sources.tables import Tables

START = datetime(2024, 4, 1, tzinfo=UTC)


def make_post_version(post_id, account_id, fetch_hour, text, created=None):
    created_at = START + timedelta(minutes=post_id if created is None else created)
    return Row(
        post_id=post_id,
        account_id=account_id,
        created_at=created_at,
        fetched=fetch_hour,
        text=text,
    )


# The second delivery follows an account whose posts are already stored. It also nulls one recent post's text, edits
# another, backdates a third, reassigns an account's only post, and ties with an earlier poll on fetch time.
DELIVERIES = [
    (
        [
            *(make_post_version(i, 1, 1, WORDS[i]) for i in range(14)),
            *(
                make_post_version(20 + i, account, 1, WORDS[i])
                for i, account in enumerate([111, 222, 222, 3])
            ),
        ],
        111,
    ),
    (
        [
            make_post_version(13, 1, 2, None),
            make_post_version(12, 1, 2, "weather money"),
            make_post_version(11, 1, 2, WORDS[11], created=-5),
            make_post_version(23, 2, 2, "moved cats"),
            make_post_version(10, 1, 1, "zzz sport"),
            make_post_version(9, 1, 0, "an older form"),
        ],
        222,
    ),
]


def deliver(folder, number):
    def format_timestamp(timestamp):
        return timestamp.strftime("%Y-%m-%dT%H:%M:%SZ")

    post_versions, account = DELIVERIES[number]
    responses = [
        {
            "account_id": post.account_id,
            "fetched_at": format_timestamp(START + timedelta(hours=post.fetched)),
            "data": [
                {
                    "id": str(post.post_id),
                    "created_at": format_timestamp(post.created_at),
                    "text": post.text,
                }
            ],
        }
        for post in post_versions
    ]
    for name in ("posts", "accounts"):
        (folder / name).mkdir(parents=True, exist_ok=True)
    (folder / f"posts/{number}.jsonl").write_text(
        "\n".join([*map(json.dumps, responses), "timed out"])
    )
    (folder / f"accounts/{number}.json").write_text(
        json.dumps([{"id": account, "handle": f"new{account}"}])
    )
    (folder / f"accounts/cut{number}.json").write_text("[" * number)


def expected_stored_posts(n_deliveries):
    versions_by_id = group_by(
        (post for posts, _ in DELIVERIES[:n_deliveries] for post in posts),
        lambda post: post.post_id,
    )
    return [
        max(versions, key=lambda post: nulls_first_key(post.fetched, post.text))
        for versions in versions_by_id.values()
    ]


def reference_snapshot(world, n_deliveries):
    """Return (post, rank, topic) tuples after the first `n_deliveries` deliveries, in tie-breaking order."""
    feeds = group_by(
        (post for post in expected_stored_posts(n_deliveries) if post.text is not None),
        lambda post: post.account_id,
    )
    account_ids = sorted(
        world.accounts, key=lambda account: world.accounts[account].list_pos
    )
    return [
        (post, rank, world.topics[world.predict(LINK.sub("", post.text))])
        for account in [
            *account_ids,
            *(account for _, account in DELIVERIES[:n_deliveries]),
        ]
        for rank, post in enumerate(
            sorted(feeds[account], key=lambda post: post.created_at)[:-11:-1], start=1
        )
    ]


def reference_ranking(world, n_deliveries, n=None):
    return world.top_topics(
        (topic for _, _, topic in reference_snapshot(world, n_deliveries)), n
    )


def read_quarantined_paths(spark, output):
    return spark.read.json(
        f"{output}/quarantine", "path string", recursiveFileLookup=True
    )


QUARANTINED = [
    ("accounts/cut0.json",),
    ("accounts/cut1.json",),
    ("posts/0.jsonl",),
    ("posts/1.jsonl",),
]


def test_incrementally_updated_stores_serve_batch_and_streaming_queries(
    spark, odd, tmp_path
):
    write_table(tmp_path, "posts", [])
    tables = Tables(spark, odd.folder, {"posts": f"{tmp_path}/posts.parquet"})
    output = f"{tmp_path}/work"
    stores = tables.relocated(
        posts=f"{output}/posts.store", accounts=f"{output}/accounts.store"
    )
    for n_deliveries in (1, 2):
        deliver(tmp_path / "landing", n_deliveries - 1)
        batch_df = landing.run_serving_track(
            spark, tables, 2, output, f"{tmp_path}/landing"
        )
        streamed_df = live.stream_trending_topics(
            spark, stores, n=99, output=f"{tmp_path}/live"
        )
        assert_rows(streamed_df, reference_ranking(odd, n_deliveries))

    handles = {1: "One", 2: "two", 111: "new111", 222: "new222"}
    topic_stats = {
        topic: (n_posts, topic_rank)
        for topic_rank, topic, n_posts in reference_ranking(odd, 2)
    }
    expected = [
        (
            post.post_id,
            post.account_id,
            handles[post.account_id],
            rank,
            post.text,
            topic,
            *topic_stats[topic],
        )
        for post, rank, topic in reference_snapshot(odd, 2)
    ]
    schema = "post_id bigint, account_id bigint, handle string, recency_rank int, text string, topic string"
    assert_rows(batch_df, expected, f"{schema}, n_posts bigint, place int")
    assert_rows(
        spark.read.parquet(f"{output}/top_topics"), reference_ranking(odd, 2, n=2)
    )
    assert_rows(read_quarantined_paths(spark, output), QUARANTINED)

    posts_with_text = [
        post for post in expected_stored_posts(2) if post.text is not None
    ]
    topic_counts_df = (
        live.stream_classify_posts(spark, stores).groupBy("topic_idx").count()
    )
    assert_rows(
        topic_counts_df,
        Counter(odd.predict(post.text) for post in posts_with_text).items(),
    )


def test_streaming_ranking_reflects_post_updates_and_new_accounts_after_restart(
    spark, odd, tmp_path
):
    output = tmp_path / "work"
    for n_deliveries in (1, 2):
        deliver(tmp_path / "landing", n_deliveries - 1)
        ranking_df = live.stream_polls_to_topics(
            spark, odd.folder, f"{tmp_path}/landing", str(output)
        )
        assert_rows(
            ranking_df,
            reference_ranking(odd, n_deliveries),
            "place int, topic string, n_posts bigint",
        )
        delete_last_commit(output)

    # Simulate a failure after committing the snapshot but before committing its aggregates.
    for table in ("tallies", "top_topics"):
        max(output.glob(f"{table}/commits/*.json")).unlink()
    replayed_df = live.stream_polls_to_topics(
        spark, odd.folder, f"{tmp_path}/landing", str(output)
    )
    assert_rows(replayed_df, reference_ranking(odd, 2))

    stores = Tables(
        spark,
        odd.folder,
        {"posts": f"{output}/posts", "accounts": f"{output}/accounts"},
    )
    assert_rows(topics.trending_topics(spark, stores, n=99), reference_ranking(odd, 2))
    assert_rows(read_quarantined_paths(spark, output), QUARANTINED)
    with pytest.raises(ValueError, match="no store of posts"):
        stores.relocated(posts=f"{output}/accounts").read("posts")


def test_rejects_invalid_store_path(spark, odd, tmp_path):
    with pytest.raises(OSError, match="no committed version"):
        Tables(spark, odd.folder, {"posts": f"{tmp_path}/misspelt.store"}).read("posts")
    with pytest.raises(OSError, match="other than a store"):
        landing.run_serving_track(
            spark, odd.folder, landing=str(tmp_path), post_store=odd.folder
        )
