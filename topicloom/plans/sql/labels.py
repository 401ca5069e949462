"""Reference SQL for the weak-label queries."""

from topicloom.plans.sql.corpus import ARTICLE_TEXTS
from topicloom.plans.sql.fragments import best, sentence_vectors, similarities

_SCORES = similarities(ARTICLE_TEXTS)
_REVISED_CATALOG = """(
    SELECT unnest(names) AS topic, (generate_subscripts(names, 1) - 1)::INT AS topic_idx
    FROM (SELECT content::JSON::VARCHAR[] AS names FROM landed_files WHERE path = 'catalog/topics.json')
)"""

ENCODE_SENTENCES = (
    f"SELECT id.*, n_known, vector FROM {sentence_vectors(ARTICLE_TEXTS)}"
)

TOPIC_SIMILARITY = f"SELECT id.*, topic_idx, score FROM {_SCORES}"

LABEL_ARTICLES = f"SELECT id.*, topic_idx, topic, score FROM {best(_SCORES)}"

TOPIC_TOP_ARTICLES = f"""
    SELECT topic, row_number() OVER (PARTITION BY topic ORDER BY round(score, 9) DESC, id)::INT AS place,
        id.source, id.record_id, score, text AS article
    FROM {_SCORES} JOIN {ARTICLE_TEXTS} USING (id)
    QUALIFY place <= 10
"""

WEAK_LABEL_DISTRIBUTION = f"""
    SELECT id.source, topic, count(*) AS n_articles,
        100 * count(*) / sum(count(*)) OVER (PARTITION BY id.source) AS "percent",
        avg(score) AS mean_score, count(*) FILTER (n_known = 0) AS n_blind
    FROM {best(_SCORES)}
    GROUP BY id.source, topic
"""

AMBIGUOUS_TOPIC_PAIRS = f"""
    WITH scores AS {_SCORES}, winners AS {best("scores")}
    SELECT topic, runner_up, count(*) AS n_articles, avg(margin) AS mean_margin, count(*) FILTER (margin = 0) AS n_tied
    FROM (
        SELECT winners.topic, seconds.topic AS runner_up, round(abs(winners.score - seconds.score), 9) AS margin
        FROM winners JOIN {best("(FROM scores ANTI JOIN winners USING (id, topic_idx))")} AS seconds USING (id)
        WHERE NOT winners.is_zero
    )
    GROUP BY ALL
"""

RELABEL_FOR_NEW_CATALOG = f"""
    SELECT old.topic AS old_topic, new.topic_idx AS new_topic_idx, new.topic AS new_topic, count(*) AS n_articles
    FROM {best(_SCORES)} AS old JOIN {best(similarities(ARTICLE_TEXTS, _REVISED_CATALOG))} AS new USING (id)
    GROUP BY ALL
"""
