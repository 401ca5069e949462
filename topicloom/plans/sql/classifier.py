"""Reference SQL for queries on the training data and the deployed classifier."""

from topicloom.plans.sql.corpus import EMBED_CORPUS
from topicloom.plans.sql.fragments import predictions
from topicloom.plans.sql.labels import LABEL_ARTICLES

BUILD_TRAINING_SET = f"""
    SELECT source, record_id, vector::FLOAT[] AS features, topic_idx AS label, topic
    FROM ({EMBED_CORPUS}) JOIN ({LABEL_ARTICLES}) USING (source, record_id)
"""

PARSE_TRAINING_VECTORS = r"""
    WITH cut AS (SELECT *, regexp_extract_all(article_embedding, '[^\s\v,\[\]]+') AS pieces FROM training_rows),
    read AS (
        SELECT *, [
            try_cast(piece AS FLOAT) FOR piece IN pieces
            IF regexp_full_match(piece, '[-+]?(\d+\.?\d*|\.\d+)([eE][-+]?\d+)?') AND isfinite(try_cast(piece AS FLOAT))
        ] AS numbers
        FROM cut
    )
    SELECT example_id, CASE WHEN len(pieces) = 300 AND len(numbers) = 300 THEN numbers END AS features,
        topic_idx AS label,
        CASE WHEN features IS NULL THEN 'bad_vector' WHEN label IS NULL THEN 'unknown_topic' ELSE 'ok' END AS status
    FROM read LEFT JOIN topics USING (topic)
"""

_VECTORS = f"(SELECT example_id AS id, features AS vector FROM ({PARSE_TRAINING_VECTORS}) WHERE features IS NOT NULL)"

CLASSIFIER_LOGITS = (
    f"SELECT id AS example_id, logits, predicted_topic FROM {predictions(_VECTORS)}"
)

_SCORED = f"(FROM ({CLASSIFIER_LOGITS}) JOIN training_rows USING (example_id) JOIN topics USING (topic))"

CLASSIFIER_ACCURACY = f"""
    SELECT count(*) AS n_examples, (SELECT count(*) FROM training_rows) - count(*) AS n_skipped,
        count(*) FILTER (topic = predicted_topic) AS n_correct, 100 * n_correct / nullif(n_examples, 0) AS accuracy,
        avg(ln(list_sum([exp(logit) FOR logit IN logits])) - logits[topic_idx + 1]) AS loss
    FROM {_SCORED}
"""

CONFUSION_MATRIX = f"""
    SELECT topic, predicted_topic, count(*) AS n_examples,
        100 * count(*) / sum(count(*)) OVER (PARTITION BY topic) AS "percent"
    FROM {_SCORED}
    GROUP BY topic, predicted_topic
"""

TOPIC_PRECISION_RECALL = f"""
    SELECT topics.topic,
        count(*) FILTER (scored.topic = topics.topic) AS n_labelled,
        count(*) FILTER (predicted_topic = topics.topic) AS n_predicted,
        count(*) FILTER (predicted_topic = scored.topic) AS n_correct,
        100 * n_correct / nullif(n_predicted, 0) AS "precision",
        100 * n_correct / nullif(n_labelled, 0) AS recall,
        200 * n_correct / nullif(n_labelled + n_predicted, 0) AS f1
    FROM topics LEFT JOIN {_SCORED} AS scored ON topics.topic IN (scored.topic, predicted_topic)
    GROUP BY topics.topic
"""
