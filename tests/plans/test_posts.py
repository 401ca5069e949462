import re
from collections import Counter
from datetime import timedelta

from tests.by_hand import LINK, group_by
from tests.comparing import assert_rows
from topicloom.plans import posts


def test_latest_posts(spark, world):
    assert_rows(
        posts.latest_posts(spark, world.folder),
        [
            (p.post_id, p.account_id, p.list_pos, p.rank, p.created_at, p.text)
            for p in world.snapshot()
        ],
        "post_id bigint, account_id bigint, list_pos bigint, recency_rank int, created_at timestamp, text string",
    )


def test_strip_post_links(spark, world):
    expected = [
        (post.post_id, None, None, None) for post in world.posts if post.text is None
    ]
    for post in world.posts:
        if post.text is not None:
            text, n_links = LINK.subn("", post.text)
            expected.append(
                (post.post_id, n_links, text, re.sub("[^a-zA-Z ]", "", text))
            )
    schema = "post_id bigint, n_links int, without_links string, letters_only string"
    assert_rows(posts.strip_post_links(spark, world.folder), expected, schema)


def test_post_lemmas(spark, world):
    expected = [
        (post.post_id, world.post_lemmas(post.text))
        for post in world.posts
        if post.text is not None
    ]
    assert_rows(
        posts.post_lemmas(spark, world.folder),
        expected,
        "post_id bigint, lemmas array<string>",
    )


def test_post_vectors(spark, world):
    expected = [
        (
            post.post_id,
            *world.mean_vector(world.content_tokens(LINK.sub("", post.text))),
        )
        for post in world.posts
        if post.text is not None
    ]
    schema = "post_id bigint, n_tokens int, n_known int, vector array<double>"
    assert_rows(posts.post_vectors(spark, world.folder), expected, schema)


def test_account_feed_health(spark, world):
    delivery_counts = Counter(post.account_id for post in world.table("posts"))
    snapshot_counts = Counter(post.account_id for post in world.snapshot())
    feeds = group_by(world.posts, lambda post: post.account_id)
    expected = []
    for account in world.accounts:
        dated_posts = [post for post in feeds[account] if post.created_at]
        n_late = sum(
            post.landed_at - post.created_at > timedelta(hours=1)
            for post in dated_posts
        )
        newest_at = max((post.created_at for post in dated_posts), default=None)
        expected.append(
            (
                account,
                delivery_counts[account],
                len(feeds[account]),
                snapshot_counts[account],
                n_late,
                newest_at,
            )
        )
    assert_rows(
        posts.account_feed_health(spark, world.folder),
        expected,
        "account_id bigint, n_deliveries bigint, n_posts bigint, n_in_snapshot int, n_late bigint, newest_at timestamp",
    )
