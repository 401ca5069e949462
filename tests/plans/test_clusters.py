from collections import Counter

import numpy as np
import pytest

from tests.by_hand import (
    CLUSTER_NAMES,
    group_by,
    nearest_center,
    percent,
    top_n_by_count,
    silhouette_scores,
)
from tests.comparing import assert_rows, collect_rows
from topicloom.plans import clusters
from topicloom.sources.tables import Tables

KEY_SCHEMA = "source string, record_id bigint"


def members(world):
    return group_by(world.articles, lambda article: article.cluster)


def get_article_points(world):
    return np.array([article.point for article in world.articles])


def assign(points, centers):
    labels, distances = zip(*(nearest_center(point, centers) for point in points))
    return np.array(labels), np.array(distances)


def test_latest_posts_are_assigned_to_named_clusters(spark, world):
    expected = [
        (
            post.post_id,
            post.account_id,
            world.post_lemmas(post.text),
            post.cluster,
            CLUSTER_NAMES[post.cluster],
        )
        for post in world.snapshot()
    ]
    schema = "post_id bigint, account_id bigint, lemmas array<string>, cluster int, cluster_name string"
    assert_rows(clusters.cluster_latest_posts(spark, world.folder), expected, schema)


def test_cluster_histogram(spark, world):
    schema = "cluster_name string, n_posts bigint, place int"
    assert_rows(
        clusters.cluster_histogram(spark, world.folder),
        world.histogram(world.snapshot()),
        schema,
    )


def test_assign_article_clusters(spark, world):
    assert_rows(
        clusters.assign_article_clusters(spark, world.folder),
        [
            (*article.key, article.cluster, article.distance)
            for article in world.articles
        ],
        f"{KEY_SCHEMA}, cluster int, squared_distance double",
    )


@pytest.mark.parametrize("only", [None, 1])
def test_cluster_samples(spark, world, only):
    expected = [
        (cluster, rank, *article.key, article.text)
        for cluster, articles in members(world).items()
        for rank, article in enumerate(articles[:10], start=1)
        if only in (None, cluster)
    ]
    schema = f"cluster int, place int, {KEY_SCHEMA}, article string"
    assert_rows(
        clusters.cluster_samples(spark, world.folder, cluster=only), expected, schema
    )


def test_cluster_top_lemmas(spark, world):
    doc_freq = Counter(
        lemma for article in world.articles for lemma in set(article.lemmas)
    )
    expected = [
        (
            cluster,
            rank,
            lemma,
            count,
            count / len(articles) / (doc_freq[lemma] / len(world.articles)),
        )
        for cluster, articles in members(world).items()
        for rank, lemma, count in top_n_by_count(
            Counter(lemma for article in articles for lemma in set(article.lemmas)), 20
        )
    ]
    schema = "cluster int, place int, lemma string, n_articles bigint, lift double"
    assert_rows(clusters.cluster_top_lemmas(spark, world.folder), expected, schema)


def test_cluster_topic_mix(spark, world):
    expected = [
        (cluster, world.topics[topic], count, percent(count, len(articles)), rank == 1)
        for cluster, articles in members(world).items()
        for rank, topic, count in top_n_by_count(
            Counter(article.topic_idx for article in articles)
        )
    ]
    schema = "cluster int, topic string, n_articles bigint, percent double, is_leading boolean"
    assert_rows(clusters.cluster_topic_mix(spark, world.folder), expected, schema)


def test_cluster_quality_matches_pairwise_reference(spark, world):
    labels, distances = assign(
        get_article_points(world), world.tensors["kmeans.centers"]
    )
    scores = silhouette_scores(get_article_points(world), labels)
    cluster_masks = {label: labels == label for label in set(labels)}
    expected = [
        (n, mask.sum(), distances[mask].sum(), scores[mask].mean())
        for n, mask in cluster_masks.items()
    ]
    schema = "cluster int, n_articles bigint, cost double, silhouette double"
    assert_rows(clusters.cluster_quality(spark, world.folder), expected, schema)


def test_refined_centers_can_be_reused_for_assignment(spark, world, tmp_path):
    points = get_article_points(world)
    centers = world.tensors["kmeans.centers"].copy()
    for _ in range(10):
        labels, _ = assign(points, centers)
        for label in set(labels):
            centers[label] = points[labels == label].mean(axis=0)
    labels, distances = assign(points, centers)

    assert_rows(
        clusters.refine_clusters(spark, world.folder, output=str(tmp_path)),
        [
            (n, center, sum(labels == n), distances[labels == n].sum())
            for n, center in enumerate(centers)
        ],
        "cluster int, center array<double>, n_articles bigint, cost double",
    )
    refined_tables = Tables(
        spark, world.folder, {"model_weights": f"{tmp_path}/centers"}
    )
    assert_rows(
        clusters.assign_article_clusters(spark, refined_tables).drop(
            "squared_distance"
        ),
        [(*article.key, label) for article, label in zip(world.articles, labels)],
    )


def test_k_sweep_metrics_match_returned_centers(spark, world):
    points = get_article_points(world)
    schema = "k int, n_articles bigint, centers array<array<double>>, cost double, silhouette double, is_best boolean"
    rows = sorted(
        collect_rows(clusters.cluster_k_sweep(spark, world.folder), schema),
        key=lambda row: row.k,
    )
    assert [(row.k, len(row.centers), row.n_articles) for row in rows] == [
        (k, k, len(points)) for k in range(2, 11)
    ]
    for row in rows:
        labels, distances = assign(points, np.array(row.centers))
        assert row.cost == pytest.approx(distances.sum())
        assert row.cost < points.var(axis=0).sum() * len(points)
        assert row.silhouette == pytest.approx(silhouette_scores(points, labels).mean())
    assert rows[-1].cost < rows[0].cost
    assert [row for row in rows if row.is_best] == [
        max(rows, key=lambda row: row.silhouette)
    ]
