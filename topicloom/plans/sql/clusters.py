"""Reference SQL for queries on the deployed clustering model."""

from topicloom.operators.clustering import CLUSTER_NAMES
from topicloom.plans.sql.corpus import ARTICLE_LEMMAS, BUILD_CORPUS
from topicloom.plans.sql.fragments import CORPUS_ORDER, nearest_centers
from topicloom.plans.sql.labels import LABEL_ARTICLES
from topicloom.plans.sql.posts import LATEST_POSTS, POST_LEMMAS

CLUSTER_LATEST_POSTS = f"""
    WITH snapshot AS (
        SELECT post_id AS id, account_id, lemmas AS tokens FROM ({LATEST_POSTS}) JOIN ({POST_LEMMAS}) USING (post_id)
    )
    SELECT id AS post_id, account_id, tokens AS lemmas, cluster, {list(CLUSTER_NAMES)}[cluster + 1] AS cluster_name
    FROM snapshot JOIN {nearest_centers("snapshot")} USING (id)
"""

CLUSTER_HISTOGRAM = f"""
    SELECT cluster_name, count(*) AS n_posts, row_number() OVER (ORDER BY count(*) DESC, cluster_name)::INT AS place
    FROM ({CLUSTER_LATEST_POSTS})
    GROUP BY cluster_name
"""

ASSIGN_ARTICLE_CLUSTERS = (
    f"SELECT id.*, cluster, squared_distance FROM {nearest_centers(ARTICLE_LEMMAS)}"
)

CLUSTER_SAMPLES = f"""
    SELECT cluster, row_number() OVER (PARTITION BY cluster ORDER BY {CORPUS_ORDER})::INT AS place,
        source, record_id, article
    FROM ({ASSIGN_ARTICLE_CLUSTERS}) JOIN ({BUILD_CORPUS}) USING (source, record_id)
    QUALIFY place <= 10
"""

CLUSTER_TOP_LEMMAS = f"""
    WITH articles AS {ARTICLE_LEMMAS},
    members AS (
        SELECT cluster, tokens, count(*) OVER (PARTITION BY cluster) AS in_cluster, count(*) OVER () AS in_corpus
        FROM articles JOIN {nearest_centers("articles")} USING (id)
    )
    SELECT cluster, row_number() OVER (PARTITION BY cluster ORDER BY count(*) DESC, lemma)::INT AS place,
        lemma, count(*) AS n_articles,
        (count(*) / in_cluster) / (sum(count(*)) OVER (PARTITION BY lemma) / in_corpus) AS lift
    FROM (SELECT *, unnest(list_distinct(tokens)) AS lemma FROM members)
    GROUP BY cluster, lemma, in_cluster, in_corpus
    QUALIFY place <= 20
"""

CLUSTER_TOPIC_MIX = f"""
    SELECT cluster, topic, count(*) AS n_articles,
        100 * count(*) / sum(count(*)) OVER (PARTITION BY cluster) AS "percent",
        row_number() OVER (PARTITION BY cluster ORDER BY count(*) DESC, topic_idx) = 1 AS is_leading
    FROM ({ASSIGN_ARTICLE_CLUSTERS}) JOIN ({LABEL_ARTICLES}) USING (source, record_id)
    GROUP BY cluster, topic, topic_idx
"""
