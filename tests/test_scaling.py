"""Tests that large-input code paths return the same rows and that physical plans remain scalable."""

from datetime import date

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, spark_partition_id, timestamp_seconds, when

from tests.comparing import assert_rows, collect_rows, physical_plan
from topicloom.functions.dates import on_utc_date
from topicloom.inputs import Inputs
from topicloom.operators import word_tables
from topicloom.operators.distribution import (
    MAX_BROADCAST_BYTES_KEY,
    find_hot_keys,
    semi_join_skewed,
    repartition_if_small,
    sum_partials,
)
from topicloom.operators.posts import latest_posts
from topicloom.operators.ranking import paginate_rows, top_per_group
from topicloom.operators.word_tables import WordMap, WordVectors
from topicloom.plans import clusters, landing, posts, topics, vocabulary
from topicloom.sources.files import create_local_dataframe, estimate_scan_bytes
from topicloom.sources.news import NEWS_SOURCES


def test_classification_without_broadcasts(spark, odd, nothing_fits):
    classified_df = topics.classify_posts(spark, odd.folder).select("post_id", "topic")
    assert_rows(classified_df, [(post.post_id, post.topic) for post in odd.followed])


@pytest.mark.parametrize("limit", [0, 2**20])
def test_word_map_replaces_once_and_drops_tokens_mapped_to_null(spark, settings, limit):
    settings({MAX_BROADCAST_BYTES_KEY: limit})
    mapping_df = create_local_dataframe(
        spark, [("a", "b"), ("b", "c"), ("x", None)], "word string, replacement string"
    )
    token_lists = [["x", "a", "q", "b", "x"], ["x"], ["q"], [], None]
    rewritten_df = WordMap(mapping_df).rewrite(
        create_local_dataframe(
            spark, enumerate(token_lists), "id int, tokens array<string>"
        ),
        "tokens",
    )
    assert_rows(rewritten_df, enumerate([["b", "q", "c"], [], ["q"], [], None]))


def test_mean_vectors_are_unchanged_when_only_common_words_are_broadcast(
    spark, odd, settings
):
    expected = [
        tuple(vars(row).values())
        for row in collect_rows(posts.post_vectors(spark, odd.folder))
    ]
    settings({MAX_BROADCAST_BYTES_KEY: 4 * 300 * len(odd.lexicon.vectors) // 2})
    assert_rows(posts.post_vectors(spark, odd.folder), expected)


def test_later_batch_does_not_rebroadcast_vectors_or_shuffle_word_table(
    spark, settings, monkeypatch
):
    settings({MAX_BROADCAST_BYTES_KEY: 400, "spark.sql.adaptive.enabled": False})
    word_vectors = WordVectors(
        spark.range(100).selectExpr(
            "string(id) as word", "array(float(id), float(1)) as vector"
        )
    )
    schema = "id int, tokens array<string>"
    first_means_df = word_vectors.average(
        create_local_dataframe(spark, [(0, ["70", "70", "80", "unknown"])], schema),
        "tokens",
    )
    assert_rows(first_means_df.drop("tokens"), [(0, 3, [55, 0.75])])

    monkeypatch.setattr(spark.sparkContext, "broadcast", None)
    second_batch_df = create_local_dataframe(
        spark, [(1, ["70", "91", "91", "0"]), (2, ["99"]), (3, None)], schema
    )
    second_means_df = word_vectors.average(second_batch_df, "tokens")
    assert_rows(
        second_means_df.drop("tokens"),
        [(1, 4, [63, 1]), (2, 1, [99, 1]), (3, 0, [0, 0])],
    )
    plan = physical_plan(second_means_df)
    join_to_scan = plan[plan.index("ShuffledHashJoin") : plan.index("FileScan")]
    assert (
        "Exchange" not in join_to_scan
        and "Broadcast" not in plan
        and "Range" not in plan
    )


def count_scanned_rows(df):
    """Return the rows output by Parquet scans in the last execution, before filtering. Requires AQE to be disabled."""
    leaves = df._jdf.queryExecution().executedPlan().collectLeaves()
    scans = [
        leaf
        for leaf in map(leaves.apply, range(leaves.size()))
        if leaf.nodeName().startswith("Scan parquet")
    ]
    return sum(scan.metrics().apply("numOutputRows").value() for scan in scans)


def test_small_batch_scans_only_row_groups_containing_its_rare_words(
    spark, settings, monkeypatch
):
    settings({MAX_BROADCAST_BYTES_KEY: 3_200, "spark.sql.adaptive.enabled": False})
    word_vectors = WordVectors(
        spark.range(50_000).selectExpr(
            "string(id) as word", "array_repeat(float(id), 64) as vector"
        )
    )

    def count_rows_read(known_ids, n_unknown=0):
        tokens = [*map(str, known_ids), *(f"unknown {i}" for i in range(n_unknown))]
        documents_df = create_local_dataframe(
            spark, [(0, tokens), (1, None)], "id int, tokens array<string>"
        )
        means_df = word_vectors.average(documents_df, "tokens").drop("tokens")
        assert_rows(
            means_df,
            [
                (0, len(known_ids), [sum(known_ids) / len(tokens)] * 64),
                (1, 0, [0] * 64),
            ],
        )
        return count_scanned_rows(means_df)

    assert count_rows_read(range(10)) == 0
    assert (
        0 < count_rows_read([3, 777, 777, 20_001, 49_999], n_unknown=2_000) <= 3 * 512
    )
    monkeypatch.setattr(word_tables, "_MAX_NAMED_WORDS", 2)
    assert count_rows_read([3, 777, 20_001, 49_999]) == 50_000 - 10


@pytest.mark.parametrize("limit", [0, 2**20])
@pytest.mark.parametrize("number", [np.nan, -np.inf, None])
def test_word_vectors_must_be_finite_at_any_broadcast_limit(
    spark, settings, limit, number
):
    settings({MAX_BROADCAST_BYTES_KEY: limit})
    with pytest.raises(ValueError, match="finite"):
        WordVectors(
            create_local_dataframe(
                spark, [("a", [1.0, number])], "word string, vector array<float>"
            )
        )


@pytest.mark.parametrize("limit", [0, 2**20])
def test_mean_denominator_includes_unknown_words(spark, settings, limit):
    settings({MAX_BROADCAST_BYTES_KEY: limit})
    word_vectors = WordVectors(
        create_local_dataframe(
            spark, [("a", [2.0, 4.0]), ("b", None)], "word string, vector array<float>"
        )
    )
    df = create_local_dataframe(
        spark, enumerate([["a", "zz"], ["b"], []]), "id int, tokens array<string>"
    )
    assert_rows(
        word_vectors.average(df, "tokens").drop("tokens"),
        [(0, 1, [1, 2]), (1, 0, [0, 0]), (2, 0, [0, 0])],
    )


def test_semi_join_splits_hot_key_when_keys_exceed_broadcast_limit(
    spark, settings, nothing_fits
):
    settings({"spark.sql.adaptive.enabled": False, "spark.sql.shuffle.partitions": 32})
    df = spark.range(0, 6_000, 1, 8).withColumn(
        "key", when(col("id") % 2 == 0, 0).otherwise(col("id"))
    )
    matched_df = semi_join_skewed(df, spark.range(3_000).toDF("key"), "key")
    assert_rows(
        matched_df.select("id"), [(n,) for n in range(6_000) if n % 2 == 0 or n < 3_000]
    )
    assert (
        matched_df.groupBy(spark_partition_id()).count().agg(F.max("count")).first()[0]
        < 2_000
    )


def test_find_hot_keys_returns_only_frequent_keys(spark):
    key_expr = "case when id % 3 = 0 then -1 when id % 300 = 1 then -2 when id % 7 != 0 then id end as key"
    df = spark.range(0, 200_000, 1, 8).selectExpr(key_expr)
    assert find_hot_keys(df, "key") == [-1, -2]
    assert find_hot_keys(df.selectExpr("string(key) as key"), "key") == ["-1", "-2"]
    assert find_hot_keys(df.limit(0), "key") == []


def test_scan_size_estimate_includes_all_union_inputs(spark):
    assert estimate_scan_bytes(
        spark.range(1).union(spark.range(10**9))
    ) > estimate_scan_bytes(spark.range(10**9))


def test_streaming_semi_join_when_keys_exceed_broadcast_limit(
    spark, tmp_path, nothing_fits
):
    spark.range(0, 100, 1, 4).withColumn("key", col("id") % 5).write.parquet(
        f"{tmp_path}/in"
    )
    stream_df = spark.readStream.schema("id bigint, key bigint").parquet(
        f"{tmp_path}/in"
    )
    writer = semi_join_skewed(
        stream_df, spark.range(2).toDF("key"), "key"
    ).writeStream.trigger(availableNow=True)
    writer.start(
        f"{tmp_path}/out", checkpointLocation=f"{tmp_path}/checkpoint"
    ).awaitTermination()
    assert_rows(
        spark.read.parquet(f"{tmp_path}/out").select("id"),
        [(n,) for n in range(100) if n % 5 < 2],
    )


def test_tree_aggregation_sums_partial_results(spark):
    partials_df = create_local_dataframe(
        spark, [(np.array([n, 1.0]).tobytes(),) for n in range(9)], "partial binary"
    ).repartition(9)
    assert sum_partials(partials_df, 9, fan_in=2).tolist() == [36, 9]


def test_only_small_scans_are_repartitioned(spark):
    df = spark.range(0, 100, 1, 50)
    assert repartition_if_small(df) is df
    assert (
        repartition_if_small(df.coalesce(1)).rdd.getNumPartitions()
        == spark.sparkContext.defaultParallelism
    )


@pytest.mark.parametrize(
    "query",
    [
        topics.trending_topics,
        topics.posts_about_topic,
        topics.account_topic_profile,
        topics.trending_topics_zero_shot,
        clusters.assign_article_clusters,
        clusters.cluster_histogram,
        vocabulary.lemma_vocabulary,
        vocabulary.vector_coverage,
        vocabulary.approx_frequent_lemmas,
    ],
)
def test_cleaning_and_python_udf_run_once_per_text(spark, odd, settings, query):
    settings({"spark.sql.debug.maxToStringFields": 1_000})
    plan = physical_plan(query(spark, odd.folder))
    once_or_once_per_source = (1, len(NEWS_SOURCES))
    assert plan.count("ArrowEvalPython") in once_or_once_per_source
    assert plan.count("regexp_extract_all") in (0, *once_or_once_per_source)
    assert not any(
        node in plan
        for node in ("BatchEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin")
    )


def test_snapshot_applies_group_limit_before_shuffle_and_prunes_columns(spark, odd):
    plan = physical_plan(posts.latest_posts(spark, odd.folder))
    pre_shuffle_plan = plan[: plan.index("FileScan")].rpartition("Exchange")[2]
    assert "WindowGroupLimit" in pre_shuffle_plan and "10, Partial" in pre_shuffle_plan
    assert "landed_at" not in plan and "handle" not in plan
    assert plan[: plan.index("FileScan")].count("Exchange") == 1


def test_latest_posts_prunes_duplicates_and_skewed_account_per_partition(spark):
    post_id = when(col("id") % 3 == 0, 10**6).otherwise(col("id"))
    account_id = when(col("id") % 3 < 2, 0).otherwise(col("id") % 5 + 1)
    columns = {
        "post_id": post_id,
        "account_id": account_id,
        "created_at": timestamp_seconds(post_id),
        "text": lit(""),
    }
    accounts_df = create_local_dataframe(
        spark, [(0, 0, "busy")], "list_pos bigint, account_id bigint, handle string"
    )
    snapshot_df = latest_posts(
        spark.range(0, 120_000, 1, 200).withColumns(columns), accounts_df, n=3
    )
    assert "Union" in physical_plan(snapshot_df)
    assert_rows(
        snapshot_df.select("recency_rank", "post_id"),
        [(1, 10**6), (2, 119_998), (3, 119_995)],
    )


def test_top_per_group_limits_rows_per_partition_for_large_n(spark):
    top_df = top_per_group(
        spark.range(0, 9_000, 1, 3).withColumn("group", col("id") % 2),
        ["group"],
        ["id"],
        2_000,
    )
    assert "_split" in physical_plan(top_df)
    assert_rows(top_df, [(i, i % 2, i // 2 + 1) for i in range(4_000)])


def test_pagination_with_large_offset(spark):
    df = spark.range(0, 30_000, 1, 5)
    assert_rows(
        paginate_rows(df, [-col("id")], 20_000, 2), [(9_999, 20_001), (9_998, 20_002)]
    )


def test_date_filter_is_pushed_down_to_scan(spark, odd, settings):
    settings({"spark.sql.maxMetadataStringLength": 1_000})
    filtered_df = Inputs(spark, odd.folder).followed_posts(
        on_utc_date(col("created_at"), date(2024, 3, 2))
    )
    assert "GreaterThanOrEqual(created_at" in physical_plan(filtered_df)


def test_json_line_is_parsed_once(spark, odd):
    assert (
        physical_plan(landing.read_post_pages(spark, odd.folder)).count("from_json")
        == 1
    )
