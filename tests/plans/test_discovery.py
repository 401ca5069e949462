from collections import Counter

import numpy as np
import pytest
from pyspark.ml.clustering import KMeansModel

from tests.by_hand import CLUSTER_NAMES, group_by, nearest_center, top_n_by_count
from tests.comparing import assert_rows, collect_rows, physical_plan
from tests.odd_tables import write_table
from topicloom.operators import word2vec
from topicloom.operators.distribution import MAX_BROADCAST_BYTES_KEY
from topicloom.operators.word2vec import nearest_words
from topicloom.plans import discovery
from topicloom.sources.tables import Tables

KEY_SCHEMA = "source string, record_id bigint"


def load_word_vectors(spark, folder):
    return {
        row.lemma: np.array(row.vector)
        for row in collect_rows(spark.read.parquet(f"{folder}/word_model"))
    }


def load_cluster_centers(folder):
    return np.array(KMeansModel.load(f"{folder}/cluster_model").clusterCenters())


def mean_word_vector(lemmas, embeddings, vector_size=1):
    return sum(
        (embeddings.get(lemma, 0) for lemma in lemmas), np.zeros(vector_size)
    ) / max(len(lemmas), 1)


def occurrences(world):
    return Counter(lemma for article in world.articles for lemma in article.lemmas)


@pytest.fixture
def step_plans(monkeypatch):
    """Capture the physical plan of each Word2Vec training step during a test."""
    plans, original_step = [], word2vec._step_together

    def capture_plan(trained_df, *args, **kwargs):
        plans.append(physical_plan(trained_df))
        return original_step(trained_df, *args, **kwargs)

    monkeypatch.setattr(word2vec, "_step_together", capture_plan)
    return plans


def test_every_lemma_gets_a_vector(spark, world):
    schema = "lemma string, occurrences bigint, vector array<double>"
    rows = collect_rows(discovery.train_word_vectors(spark, world.folder), schema)
    assert sorted((row.lemma, row.occurrences) for row in rows) == sorted(
        occurrences(world).items()
    )
    vectors = np.array([row.vector for row in rows])
    assert (
        vectors.shape == (len(rows), 1)
        and np.isfinite(vectors).all()
        and vectors.std() > 0
    )


def test_article_vectors_are_means_of_saved_word_vectors(spark, world, tmp_path):
    vectors_df = discovery.generate_article_vectors(spark, world.folder, str(tmp_path))
    embeddings = load_word_vectors(spark, tmp_path)
    expected = [
        (
            *article.key,
            len(article.lemmas),
            mean_word_vector(article.lemmas, embeddings),
        )
        for article in world.articles
    ]
    assert_rows(
        vectors_df, expected, f"{KEY_SCHEMA}, n_lemmas int, vector array<double>"
    )


def test_clusters_are_compact_and_match_saved_centers(spark, world, tmp_path):
    assignments_df = discovery.train_clusters(spark, world.folder, output=str(tmp_path))
    embeddings = load_word_vectors(spark, tmp_path)
    centers = load_cluster_centers(tmp_path)
    vectors = np.array(
        [mean_word_vector(article.lemmas, embeddings) for article in world.articles]
    )
    labels, distances = zip(*(nearest_center(vector, centers) for vector in vectors))
    expected = [
        (*article.key, vector, n, centers[n])
        for article, vector, n in zip(world.articles, vectors, labels)
    ]
    assert_rows(
        assignments_df,
        expected,
        f"{KEY_SCHEMA}, vector array<double>, cluster int, center array<double>",
    )
    assert len(centers) == 5
    assert np.mean(distances) <= 0.3 * vectors.var()


def test_pipeline_clusters_posts_and_resumes_from_incomplete_stage(
    spark, world, tmp_path
):
    def verify_and_read_markers(posts_df):
        embeddings = load_word_vectors(spark, tmp_path)
        centers = load_cluster_centers(tmp_path)
        expected = []
        for post in world.snapshot():
            vector = mean_word_vector(
                lemmas := world.post_lemmas(post.text), embeddings
            )
            cluster, _ = nearest_center(vector, centers)
            expected.append(
                (post.post_id, lemmas, vector, cluster, CLUSTER_NAMES[cluster])
            )
        schema = "post_id bigint, lemmas array<string>, vector array<double>, cluster int, cluster_name string"
        assert_rows(posts_df, expected, schema)
        histogram_df = spark.read.parquet(f"{tmp_path}/histogram").select(
            "place", "cluster_name", "n_posts"
        )
        assert_rows(histogram_df, top_n_by_count(Counter(row[-1] for row in expected)))
        return {
            marker.parent.name: marker.read_text()
            for marker in tmp_path.glob("*/_FINISHED")
        }

    before = verify_and_read_markers(
        discovery.run_clustering_track(spark, world.folder, output=str(tmp_path))
    )
    # Simulate a stage that was interrupted mid-write.
    (tmp_path / "vectors/_FINISHED").unlink()
    (tmp_path / "vectors/part-cut.json").write_text('{"source": "web_st')
    after = verify_and_read_markers(
        discovery.run_clustering_track(spark, world.folder, output=str(tmp_path))
    )
    assert {stage for stage in before if before[stage] != after[stage]} == {
        "vectors",
        "cluster_model",
    }


def test_pipeline_detects_new_news_file(spark, odd, tmp_path):
    (tmp_path / "radio").mkdir()
    tables = Tables(spark, odd.folder, {"radio_headlines": f"{tmp_path}/radio"})
    for file_id in (1, 2):
        write_table(
            tmp_path / "radio",
            "radio_headlines",
            [(file_id, None, f"novelty{file_id}")],
            f"{file_id}.parquet",
        )
        discovery.run_clustering_track(spark, tables, output=f"{tmp_path}/work")
    assert {"novelty1", "novelty2"} <= set(load_word_vectors(spark, tmp_path / "work"))


def test_neighbours_are_ranked_by_cosine_similarity(spark, world, tmp_path):
    neighbours_df = discovery.learned_word_neighbours(
        spark, world.folder, output=str(tmp_path)
    )
    embeddings = load_word_vectors(spark, tmp_path)
    counts = occurrences(world)
    assert set(embeddings) == {lemma for lemma, count in counts.items() if count >= 5}

    unit_vectors = np.array(
        [vector / np.linalg.norm(vector) for vector in embeddings.values()]
    )
    expected = []
    for _, lemma, _ in top_n_by_count(
        Counter({lemma: counts[lemma] for lemma in embeddings}), 200
    ):
        cosines = Counter(
            dict(
                zip(
                    embeddings,
                    unit_vectors
                    @ embeddings[lemma]
                    / np.linalg.norm(embeddings[lemma]),
                )
            )
        )
        del cosines[lemma]
        expected += [(lemma, *row) for row in top_n_by_count(cosines, 5)]
    assert_rows(
        neighbours_df,
        expected,
        "lemma string, place int, neighbour string, similarity double",
    )


def test_word_vectors_are_not_broadcast_between_training_rounds(
    spark, small, step_plans
):
    train_options = {
        "passes": 1,
        "shards": 2,
        "round_lemmas": occurrences(small).total() // 6 + 1,
    }
    assert collect_rows(
        discovery.learned_word_neighbours(spark, small.folder, **train_options)
    )
    assert len(step_plans) == 3 and not any("Broadcast" in plan for plan in step_plans)


@pytest.mark.parametrize(("shards", "rounds"), [(4, 1), (64, 1), (4, 3)])
def test_neighbour_and_topic_quality_across_shard_and_round_counts(
    spark, learnable, tmp_path, shards, rounds
):
    train_options = {
        "shards": shards,
        "round_lemmas": occurrences(learnable).total() // (shards * rounds) + 1,
    }
    rows = collect_rows(
        discovery.discover_topics(
            spark, learnable.folder, output=str(tmp_path), **train_options
        )
    )
    assert_themes_align_with_topics(rows, learnable)
    neighbours_df = nearest_words(spark.read.parquet(f"{tmp_path}/word_model"), 200, 5)
    reference = {
        word: vector / np.linalg.norm(vector)
        for word, vector in learnable.lexicon.vectors.items()
    }
    pairs = [(row.lemma, row.neighbour) for row in collect_rows(neighbours_df)]
    assert (
        np.mean(
            [
                reference[a] @ reference[b]
                for a, b in pairs
                if a in reference and b in reference
            ]
        )
        >= 0.1
    )


def test_discovered_topics_match_saved_models(spark, world, tmp_path):
    topics_df = discovery.discover_topics(spark, world.folder, output=str(tmp_path))
    embeddings = load_word_vectors(spark, tmp_path)
    centers = load_cluster_centers(tmp_path)
    vectors = {
        article.key: mean_word_vector(article.lemmas, embeddings, 16)
        for article in world.articles
    }
    clusters = {
        key: nearest_center(vector, centers)[0] for key, vector in vectors.items()
    }
    expected = [(*key, vectors[key], clusters[key]) for key in vectors]
    assert_rows(topics_df, expected, f"{KEY_SCHEMA}, vector array<double>, cluster int")
    assert_rows(
        spark.read.parquet(f"{tmp_path}/cluster_sizes"),
        Counter(clusters.values()).items(),
    )


def test_discover_topics_trains_without_broadcasting_word_vectors(
    spark, small, step_plans
):
    train_options = {
        "passes": 2,
        "shards": 2,
        "round_lemmas": occurrences(small).total() // 4 + 1,
    }
    assert len(
        collect_rows(discovery.discover_topics(spark, small.folder, **train_options))
    ) == len(small.articles)
    assert len(step_plans) == 4 and not any("Broadcast" in plan for plan in step_plans)


@pytest.mark.parametrize("limit", [2**14, 2**28])
def test_article_embedding_does_not_collect_word_vectors_to_driver(
    spark, small, tmp_path, settings, monkeypatch, limit
):
    df_class = type(spark.range(0))
    collected_columns = set()
    to_arrow = df_class.toArrow
    monkeypatch.setattr(
        df_class,
        "toArrow",
        lambda df: collected_columns.update(df.columns) or to_arrow(df),
    )
    settings({MAX_BROADCAST_BYTES_KEY: limit})
    topics_df = discovery.discover_topics(
        spark, small.folder, passes=1, output=str(tmp_path)
    )
    assert collected_columns and "vector" not in collected_columns

    embeddings = load_word_vectors(spark, tmp_path)
    assert sum(vector.nbytes for vector in embeddings.values()) > 2**14
    expected = [
        (*article.key, mean_word_vector(article.lemmas, embeddings, 16))
        for article in small.articles
    ]
    assert_rows(topics_df.drop("cluster"), expected)


def assert_themes_align_with_topics(rows, dataset):
    clusters = {(row.source, row.record_id): row.cluster for row in rows}

    def same_cluster_rate(groups):
        cluster_sizes = [
            Counter(clusters[article.key] for article in group).values()
            for group in groups
        ]
        n_pairs = sum(sum(sizes) * (sum(sizes) - 1) for sizes in cluster_sizes)
        return sum(n * (n - 1) for sizes in cluster_sizes for n in sizes) / n_pairs

    topic_groups = group_by(dataset.articles, lambda article: article.topic).values()
    assert same_cluster_rate(topic_groups) >= 1.3 * same_cluster_rate(
        [dataset.articles]
    )
