"""Reference SQL for the trending-topic queries."""

from topicloom.plans.sql.fragments import (
    best,
    content_tokens,
    mean_vectors,
    predictions,
    similarities,
)
from topicloom.plans.sql.posts import LATEST_POSTS, STRIP_POST_LINKS

_SNAPSHOT_TEXTS = f"""(
    SELECT row_number() OVER (ORDER BY list_pos, recency_rank) AS id, without_links AS text
    FROM ({LATEST_POSTS}) JOIN ({STRIP_POST_LINKS}) USING (post_id)
)"""


def _top_five(posts: str, topic: str) -> str:
    return f"""
        SELECT row_number() OVER (ORDER BY count(*) DESC, min(id))::INT AS place, {topic} AS topic, count(*) AS n_posts
        FROM {posts}
        GROUP BY {topic}
        QUALIFY place <= 5
    """


TRENDING_TOPICS = _top_five(
    predictions(mean_vectors(content_tokens(_SNAPSHOT_TEXTS))), "predicted_topic"
)

TRENDING_TOPICS_ZERO_SHOT = _top_five(best(similarities(_SNAPSHOT_TEXTS)), "topic")
