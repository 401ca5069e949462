"""Reference SQL for the corpus queries."""

from topicloom.plans.sql.fragments import (
    CORPUS_ORDER,
    TOKEN,
    content_tokens,
    lemmas,
    mean_vectors,
)

_RECORDS = """(
    SELECT 'web_stories' AS source, record_id, coalesce(summary, title) AS article FROM web_stories
    UNION ALL SELECT 'feed_titles', record_id, title FROM feed_titles
    UNION ALL SELECT 'radio_headlines', record_id, headline_text FROM radio_headlines
    UNION ALL SELECT 'press_articles', record_id, title FROM press_articles
    UNION ALL SELECT 'city_headlines', record_id, headline_text FROM city_headlines
)"""

BUILD_CORPUS = f"SELECT * FROM {_RECORDS} WHERE article IS NOT NULL"

ARTICLE_TEXTS = f"(SELECT {{source: source, record_id: record_id}} AS id, article AS text FROM ({BUILD_CORPUS}))"
ARTICLE_LEMMAS = lemmas(ARTICLE_TEXTS)

CORPUS_ROW_COUNTS = f"""
    SELECT coalesce(source, 'total') AS source, count(record_id) AS n_records, count(article) AS n_articles,
        n_records - n_articles AS n_dropped
    FROM (VALUES ('web_stories'), ('feed_titles'), ('radio_headlines'), ('press_articles'), ('city_headlines'))
        AS sources(source)
    LEFT JOIN {_RECORDS} USING (source)
    GROUP BY ROLLUP (source)
"""

TOKENIZE_ARTICLES = f"""
    SELECT source, record_id, regexp_extract_all(article, {TOKEN}) AS tokens, len(tokens)::INT AS n_tokens
    FROM ({BUILD_CORPUS})
"""

LEMMATIZE_CORPUS = f"""
    SELECT id.*, tokens AS lemmas, coalesce(array_to_string(tokens, ','), '') AS lemma_text FROM {ARTICLE_LEMMAS}
"""

RELOAD_LEMMA_FOLDER = f"""
    SELECT source, record_id, string_split(lemma_text, ',') AS tokens, tokens = lemmas AS intact
    FROM ({LEMMATIZE_CORPUS})
"""

PREVIEW_CLEANING = f"""
    SELECT row_number() OVER (ORDER BY {CORPUS_ORDER}) - 1 AS position, source, record_id, article, lemma_text
    FROM ({BUILD_CORPUS}) JOIN ({LEMMATIZE_CORPUS}) USING (source, record_id)
    QUALIFY position BETWEEN 1000 AND 1004
"""

EMBED_CORPUS = f"SELECT id.*, n_tokens, n_known, vector FROM {mean_vectors(content_tokens(ARTICLE_TEXTS))}"
