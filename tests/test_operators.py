"""Tests for operators on handcrafted rows, with a focus on input validation."""

from collections import Counter
from dataclasses import replace
from functools import partial

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import array, col, greatest, lit
from tests.comparing import assert_rows, collect_rows
from topicloom.operators import clustering, corpus, examples, kmeans, trends, word2vec
from topicloom.operators.catalog import Catalog
from topicloom.operators.points import Points
from topicloom.operators.word_tables import WordVectors
from topicloom.sources.files import create_local_dataframe
from topicloom.sources.news import WEB_STORIES

CATALOG = Catalog(("A", "B"))


def test_source_requires_text_columns(spark):
    with pytest.raises(ValueError, match="summary"):
        corpus.project_article(
            WEB_STORIES,
            create_local_dataframe(spark, [], "record_id bigint, TITLE string"),
        )


def test_top_topics_breaks_ties_by_first_occurrence(spark):
    rows = [
        ("B", 1, 7, 9),
        ("A", 1, 7, 10),
        ("A", 2, 6, 1),
        ("B", 3, 5, 1),
        ("C", 0, 4, 1),
    ]
    rows += [("D", None, 2, 1), ("E", None, 1, 2)]
    snapshot_df = create_local_dataframe(
        spark,
        rows,
        "topic string, list_pos bigint, account_id bigint, recency_rank int",
    )
    assert_rows(
        trends.top_topics(snapshot_df, 9),
        [(1, "B", 2), (2, "A", 2), (3, "C", 1), (4, "E", 1), (5, "D", 1)],
    )


@pytest.mark.parametrize(
    "topics", [[], [(0, "A"), (2, "B")], [(0, "A"), (0, "B")], [(0, None)]]
)
def test_catalog_requires_named_topics_with_contiguous_indices(spark, topics):
    with pytest.raises(ValueError, match="topic"):
        Catalog.load(
            create_local_dataframe(spark, topics, "topic_idx int, topic string")
        )


def test_unnamed_cluster_raises(spark):
    with pytest.raises(Exception, match="no name for cluster 8"):
        clustering.name_clusters(
            create_local_dataframe(spark, [(8,)], "cluster int")
        ).collect()


def test_vector_and_centroid_dimensions_must_match(spark):
    words_df = create_local_dataframe(
        spark, [("a", [1.0, 2.0]), ("b", [1.0])], "word string, vector array<double>"
    )
    with pytest.raises(ValueError, match="equally wide"):
        WordVectors(words_df)
    with pytest.raises(ValueError, match="do not fit"):
        clustering.LemmaClusterer(WordVectors(words_df.limit(1)), np.zeros((5, 3)))


def pair(spark, vector_ids, labels):
    vectors_df = create_local_dataframe(
        spark, [(key, [key / 2]) for key in vector_ids], "id int, vector array<double>"
    )
    return examples.attach_labels(
        vectors_df,
        create_local_dataframe(spark, labels, "id int, topic string"),
        ["id"],
        CATALOG,
    )


def test_labels_are_joined_by_key(spark):
    assert_rows(
        pair(spark, [1, 2], [(2, "B"), (1, "B")]),
        [(1, [0.5], 1, "B"), (2, [1.0], 1, "B")],
    )


@pytest.mark.parametrize(
    ("vector_ids", "labels", "complaint"),
    [
        ([1, 2], [(1, "A")], "not exactly one"),
        ([1], [(1, "A"), (2, "A")], "not exactly one"),
        ([1, 1], [(1, "A")], "more than once"),
        ([1], [(1, "A"), (1, "B")], "more than once"),
        ([1], [(1, "a")], "not in the topic catalog"),
    ],
)
def test_rejects_unmatched_rows_duplicate_keys_and_unknown_labels(
    spark, vector_ids, labels, complaint
):
    with pytest.raises(Exception, match=complaint):
        pair(spark, vector_ids, labels).collect()


def test_split_has_expected_ratios_and_is_independent_of_partitioning(spark):
    def assign_splits(df, seed=42):
        return np.array(
            examples.split_examples(df, ["id"], seed=seed)
            .toArrow()
            .sort_by("id")["split"]
        )

    assignments = assign_splits(spark.range(50_000))
    ratios = [np.mean(assignments == name) for name in ("train", "validation", "test")]
    assert ratios == pytest.approx([0.81, 0.09, 0.1], abs=0.006)
    assert (assign_splits(spark.range(50_000).repartition(7)) == assignments).all()
    assert (assign_splits(spark.range(50_000), seed=43) != assignments).any()


def training_rows(spark, features, labels):
    return create_local_dataframe(
        spark,
        zip(range(len(labels)), features, labels),
        "id int, features array<float>, label int",
    )


def test_kmeans_recovers_synthetic_clusters(spark):
    rng = np.random.default_rng(0)
    labeled_points = [
        (i % 3, 10 * np.eye(3)[i % 3] + rng.normal(size=3)) for i in range(150)
    ]
    df = create_local_dataframe(
        spark, labeled_points, "planted int, vector array<double>"
    )
    assignments = collect_rows(
        kmeans.apply_kmeans(df, kmeans.fit_kmeans(df, k=3))
        .select("planted", "cluster")
        .distinct()
    )
    assert sorted(row.cluster for row in assignments) == [0, 1, 2]
    with Points.of_vectors(df, 3) as points:
        sweep_results = collect_rows(kmeans.sweep_k(points, range(2, 6)))
    assert [row.k for row in sweep_results if row.is_best] == [3]
    with Points.of_vectors(df.repartition(3), 3) as points:
        assert_rows(
            kmeans.sweep_k(points, range(2, 6)),
            [tuple(vars(row).values()) for row in sweep_results],
        )


def test_sweep_finds_rare_vectors_among_many_duplicates(spark):
    df = spark.range(60_000).select(
        array(greatest(col("id") - 59_997, lit(0.0))).alias("vector")
    )
    with Points.of_vectors(df, 1) as points:
        (row,) = collect_rows(kmeans.sweep_k(points, [5]))
    assert (sorted(row.centers), row.cost) == ([[0], [1], [2]], 0)


@pytest.mark.parametrize(
    "round_lemmas", [word2vec.LEMMAS_PER_ROUND, 400], ids=["one round", "three rounds"]
)
def test_word_vectors_separate_topics_and_are_independent_of_partitioning(
    spark, round_lemmas
):
    rng = np.random.default_rng(0)
    sentences = [
        (n, [f"{'ab'[n % 2]}{word}" for word in rng.integers(20, size=8)])
        for n in range(1_000)
    ]
    edge_cases = [
        (-1, []),
        (-2, ["lone"]),
        *((-n, [f"c{n}"] * 2) for n in range(3, 12)),
    ]
    df = create_local_dataframe(
        spark, sentences + edge_cases, "id int, lemmas array<string>"
    )
    train = partial(
        word2vec.learn_word_vectors,
        key=["id"],
        vector_size=8,
        min_count=2,
        round_lemmas=round_lemmas,
    )
    model_df = train(df)
    counts = Counter(
        lemma
        for _, lemmas in sentences + edge_cases
        for lemma in lemmas
        if lemma != "lone"
    )
    assert_rows(model_df.select("lemma", "occurrences"), counts.items())
    topic_words_df = model_df.filter("lemma not like 'c%'")
    assert all(
        row.lemma[0] == row.neighbour[0]
        for row in collect_rows(word2vec.nearest_words(topic_words_df, 40, 5))
    )
    assert_rows(
        train(df.repartition(7)),
        [tuple(vars(row).values()) for row in collect_rows(model_df)],
    )
