"""Reference SQL for the vocabulary queries."""

from topicloom.plans.sql.corpus import ARTICLE_LEMMAS, ARTICLE_TEXTS
from topicloom.plans.sql.fragments import content_tokens
from topicloom.plans.sql.posts import POST_LEMMAS

_KNOWN_WORDS = "(SELECT word FROM lexicon WHERE word_vector IS NOT NULL)"

LEMMA_VOCABULARY = f"""
    SELECT lemma, count(*) AS occurrences, count(DISTINCT id) AS n_articles,
        count(DISTINCT id.source)::INT AS n_sources, lemma IN {_KNOWN_WORDS} AS has_vector
    FROM (SELECT id, unnest(tokens) AS lemma FROM {ARTICLE_LEMMAS})
    GROUP BY lemma
"""

VECTOR_COVERAGE = f"""
    SELECT id.source, count(DISTINCT id) AS n_articles, count(token) AS n_tokens, count(word) AS n_known,
        100 * n_known / nullif(n_tokens, 0) AS known_percent,
        n_articles - count(DISTINCT id) FILTER (word IS NOT NULL) AS n_blind,
        count(DISTINCT token) FILTER (word IS NULL) AS n_unknown_words
    FROM (SELECT id, unnest(list_append(tokens, NULL)) AS token FROM {content_tokens(ARTICLE_TEXTS)})
    LEFT JOIN {_KNOWN_WORDS} ON word = token
    GROUP BY id.source
"""

UNKNOWN_POST_WORDS = f"""
    SELECT row_number() OVER (ORDER BY count(*) DESC, lemma)::INT AS place, lemma,
        count(*) AS occurrences, count(DISTINCT post_id) AS n_posts
    FROM (SELECT post_id, unnest(lemmas) AS lemma FROM ({POST_LEMMAS}))
    WHERE post_id IN (SELECT post_id FROM posts JOIN accounts USING (account_id))
        AND lemma NOT IN (SELECT unnest(tokens) FROM {ARTICLE_LEMMAS})
    GROUP BY lemma
    QUALIFY place <= 100
"""
