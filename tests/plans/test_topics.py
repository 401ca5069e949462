import math
from collections import Counter
from datetime import timedelta

import pytest

from tests.by_hand import LINK, group_by, percent, top_n_by_count
from tests.comparing import assert_rows, collect_rows
from tests.odd_tables import write_table
from topicloom.plans import topics
from topicloom.sources.tables import Tables

TOP_TOPICS_SCHEMA = "place int, topic string, n_posts bigint"


def group_by_day_and_topic(dataset):
    return group_by(dataset.dated, lambda post: (post.created_at.date(), post.topic))


def daily_shares(dataset):
    daily_totals = Counter(post.created_at.date() for post in dataset.dated)
    return [
        (
            day,
            topic,
            len(posts),
            len({post.account_id for post in posts}),
            percent(len(posts), daily_totals[day]),
        )
        for (day, topic), posts in group_by_day_and_topic(dataset).items()
    ]


@pytest.mark.parametrize("n", [5, 100, -1])
def test_trending_topics(spark, world, n):
    expected = world.top_topics((post.topic for post in world.snapshot()), n)
    assert_rows(
        topics.trending_topics(spark, world.folder, n), expected, TOP_TOPICS_SCHEMA
    )


def test_topic_counts(spark, world):
    expected = Counter(post.topic for post in world.snapshot()).items()
    assert_rows(
        topics.topic_counts(spark, world.folder),
        expected,
        "topic string, n_posts bigint",
    )


@pytest.mark.parametrize("n", [None, "5", 2.5, True])
def test_n_must_be_an_integer(spark, n):
    with pytest.raises(ValueError, match="integer"):
        topics.trending_topics(spark, "never read", n)


def test_posts_about_topic_is_case_insensitive(spark, world):
    topic = world.snapshot()[0].topic
    assert_rows(
        topics.posts_about_topic(spark, world.folder, topic.title()),
        [
            (post.post_id, post.list_pos, post.rank, post.text)
            for post in world.snapshot()
            if post.topic == topic
        ],
        "post_id bigint, list_pos bigint, recency_rank int, text string",
    )


def test_unknown_topic_returns_no_posts_and_missing_topic_raises(spark, odd):
    assert topics.posts_about_topic(
        spark, odd.folder, f" {odd.snapshot()[0].topic}"
    ).isEmpty()
    with pytest.raises(ValueError, match="required"):
        topics.posts_about_topic(spark, odd.folder, None)


def test_top_topics_with_posts(spark, world):
    snapshot = world.snapshot()
    expected = [
        (
            rank,
            topic,
            count,
            post.post_id,
            world.accounts[post.account_id].handle,
            post.created_at,
            post.text,
        )
        for rank, topic, count in world.top_topics(post.topic for post in snapshot)
        for post in snapshot
        if post.topic == topic
    ]
    schema = f"{TOP_TOPICS_SCHEMA}, post_id bigint, handle string, created_at timestamp, text string"
    assert_rows(topics.top_topics_with_posts(spark, world.folder), expected, schema)


def test_top_lemmas_of_top_topics(spark, world):
    snapshot, expected = world.snapshot(), []
    for _, topic, _ in world.top_topics(post.topic for post in snapshot):
        doc_freq = Counter(
            lemma
            for p in snapshot
            if p.topic == topic
            for lemma in set(world.post_lemmas(p.text))
        )
        expected += [(topic, *row) for row in top_n_by_count(doc_freq, 10)]
    schema = "topic string, place int, lemma string, n_posts bigint"
    assert_rows(topics.topic_top_lemmas(spark, world.folder), expected, schema)


def test_zero_shot_topics(spark, world):
    expected = world.top_topics(
        world.weak_topic(LINK.sub("", post.text)) for post in world.snapshot()
    )
    assert_rows(
        topics.trending_topics_zero_shot(spark, world.folder),
        expected,
        TOP_TOPICS_SCHEMA,
    )


def test_history_ranks_topics_as_of_each_day(spark, world):
    expected = []
    for day in {post.created_at.date() for post in world.dated}:
        snapshot = world.snapshot(
            [post for post in world.dated if post.created_at.date() <= day]
        )
        expected += [
            (day, *row) for row in world.top_topics(post.topic for post in snapshot)
        ]
    assert_rows(
        topics.trending_topics_history(spark, world.folder),
        expected,
        f"as_of_day date, {TOP_TOPICS_SCHEMA}",
    )


def test_backfill(spark, world):
    assert_rows(
        topics.classify_posts(spark, world.folder),
        [
            (post.post_id, post.account_id, post.created_at, post.topic_idx, post.topic)
            for post in world.followed
        ],
        "post_id bigint, account_id bigint, created_at timestamp, topic_idx int, topic string",
    )


def test_daily_shares_and_single_day_rerun(spark, world, tmp_path):
    expected = daily_shares(world)
    output_path = f"{tmp_path}/out"
    schema = (
        "post_day date, topic string, n_posts bigint, n_accounts bigint, percent double"
    )
    assert_rows(
        topics.daily_topic_shares(spark, world.folder, output=output_path),
        expected,
        schema,
    )

    day = expected[0][0]
    write_table(tmp_path, "posts", [])
    tables_without_posts = Tables(
        spark, world.folder, {"posts": f"{tmp_path}/posts.parquet"}
    )
    other_days = [row for row in expected if row[0] != day]
    assert_rows(
        topics.daily_topic_shares(spark, tables_without_posts, day, output_path),
        other_days,
    )
    assert_rows(
        topics.daily_topic_shares(spark, world.folder, day, output_path),
        expected,
        schema,
    )


def test_rising_topics(spark, world):
    counts = Counter((post.created_at.date(), post.topic) for post in world.dated)
    expected = []
    for day in sorted({day for day, _ in counts})[1:]:
        gains = Counter(
            {
                topic: counts[day, topic] - counts[day - timedelta(1), topic]
                for topic in world.topics
            }
        )
        for rank, topic, gain in top_n_by_count(+gains, 5):
            expected.append(
                (day, rank, topic, counts[day, topic], counts[day, topic] - gain, gain)
            )
    schema = "post_day date, place int, topic string, n_posts bigint, n_before bigint, gain bigint"
    assert_rows(topics.rising_topics(spark, world.folder), expected, schema)


def test_account_profiles(spark, world):
    expected = []
    for account_id, posts in group_by(
        world.followed, lambda post: post.account_id
    ).items():
        counts = Counter(post.topic_idx for post in posts)
        _, top_topic_idx, count = top_n_by_count(counts)[0]
        expected.append(
            (
                account_id,
                len(posts),
                len(counts),
                world.topics[top_topic_idx],
                percent(count, len(posts)),
            )
        )
    schema = "account_id bigint, n_posts bigint, n_topics int, top_topic string, top_percent double"
    assert_rows(topics.account_topic_profile(spark, world.folder), expected, schema)


def test_approx_reach_over_trailing_week(spark, world):
    daily_posts = group_by_day_and_topic(world)
    schema = "post_day date, topic string, n_posts bigint, n_accounts bigint"
    rows = collect_rows(topics.approx_topic_reach(spark, world.folder), schema)
    assert sorted((row.post_day, row.topic) for row in rows) == sorted(daily_posts)
    for row in rows:
        window_posts = [
            post
            for lag in range(7)
            for post in daily_posts[row.post_day - timedelta(lag), row.topic]
        ]
        assert row.n_posts == len(window_posts)
        assert row.n_accounts == pytest.approx(
            len({post.account_id for post in window_posts}), rel=0.05, abs=2
        )


def test_sample_estimates_shares_and_is_deterministic(spark, world):
    schema = "topic string, n_population bigint, n_sampled bigint, share double"
    rows = collect_rows(topics.sampled_topic_shares(spark, world.folder), schema)
    true_counts = Counter(post.topic for post in world.followed)
    sample_size = sum(row.n_sampled for row in rows)
    assert sorted(row.topic for row in rows) == sorted(world.topics)
    assert (
        abs(sample_size - 0.1 * true_counts.total())
        <= 1.5 * math.sqrt(true_counts.total()) + 1
    )
    for row in rows:
        true_share = true_counts[row.topic] / true_counts.total()
        assert (row.n_population, row.share) == (
            true_counts.total(),
            row.n_sampled / sample_size,
        )
        assert (
            abs(row.share - true_share)
            <= 5 * math.sqrt(true_share * (1 - true_share) / sample_size)
            + 3 / sample_size
        )
    assert_rows(
        topics.sampled_topic_shares(spark, world.folder),
        [tuple(vars(row).values()) for row in rows],
    )


def test_full_sample_returns_exact_shares(spark, odd):
    counts = Counter(post.topic for post in odd.followed)
    expected = [
        (topic, counts.total(), counts[topic], counts[topic] / counts.total())
        for topic in odd.topics
    ]
    assert_rows(topics.sampled_topic_shares(spark, odd.folder, fraction=1.0), expected)
