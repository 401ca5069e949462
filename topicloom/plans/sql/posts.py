"""The post queries."""

from topicloom.functions.text import LINK_PATTERN
from topicloom.plans.sql.fragments import content_tokens, lemmas, mean_vectors

LATEST_POSTS = """
    SELECT post_id, account_id, list_pos,
        row_number() OVER (PARTITION BY account_id ORDER BY created_at DESC, post_id DESC)::INT AS recency_rank,
        created_at, text
    FROM (SELECT DISTINCT * FROM posts)
    JOIN (SELECT account_id, min(list_pos) AS list_pos FROM accounts GROUP BY ALL) USING (account_id)
    WHERE text IS NOT NULL AND created_at IS NOT NULL
    QUALIFY recency_rank <= 10
"""

# DuckDB's word boundary knows ASCII only, so this differs where another letter directly follows a host name.
STRIP_POST_LINKS = f"""
    SELECT post_id, len(regexp_extract_all(text, '{LINK_PATTERN}'))::INT AS n_links,
        regexp_replace(text, '{LINK_PATTERN}', '', 'g') AS without_links,
        regexp_replace(without_links, '[^a-zA-Z ]', '', 'g') AS letters_only
    FROM (SELECT DISTINCT post_id, text FROM posts)
"""


def _texts(column: str) -> str:
    return f"(SELECT post_id AS id, {column} AS text FROM ({STRIP_POST_LINKS}) WHERE {column} IS NOT NULL)"


POST_LEMMAS = (
    f"SELECT id AS post_id, tokens AS lemmas FROM {lemmas(_texts('letters_only'))}"
)

POST_VECTORS = f"""
    SELECT id AS post_id, n_tokens, n_known, vector FROM {mean_vectors(content_tokens(_texts("without_links")))}
"""

ACCOUNT_FEED_HEALTH = f"""
    SELECT account_id, count(post_id) AS n_deliveries, count(DISTINCT post_id) AS n_posts,
        count(DISTINCT post_id) FILTER (post_id IN (SELECT post_id FROM ({LATEST_POSTS})))::INT AS n_in_snapshot,
        count(DISTINCT post_id) FILTER (epoch_us(landed_at) - epoch_us(created_at) > 3600e6) AS n_late,
        max(created_at) AS newest_at
    FROM (SELECT DISTINCT account_id FROM accounts) LEFT JOIN posts USING (account_id)
    GROUP BY account_id
"""
