import math
from collections import Counter

import pytest
from pyspark.sql.functions import lit, xxhash64

from tests.comparing import assert_rows, collect_rows, physical_plan
from tests.llm.documents import with_conflicting_columns
from topicloom.llm import queries
from topicloom.llm.mixing import mix_sources, mix_documents, assign_copy_numbers

SCHEMA = "doc_id bigint, source string, text string"
SOURCE_SIZES = {"large": 3600, None: 400, "single": 1, "unwanted": 100}


@pytest.fixture(scope="module")
def docs(spark):
    sources = [source for source, size in SOURCE_SIZES.items() for _ in range(size)]
    return spark.createDataFrame(
        [(doc_id, source, "text") for doc_id, source in enumerate(sources)], SCHEMA
    )


def poisson_quantile(rate, probability):
    count, cdf = 0, math.exp(-rate)
    while cdf < probability:
        count += 1
        cdf += math.exp(count * math.log(rate) - rate - math.lgamma(count + 1))
    return count


def test_copy_counts_match_poisson_quantiles_and_output_is_shuffled(docs):
    weights = {"large": 1, None: 2, "single": 1, "absent": 5}
    mixed_df = mix_sources(
        with_conflicting_columns(docs, "copy", "draw").repartition(3), weights, seed=7
    )
    assert "Python" not in physical_plan(mixed_df)
    rows, expected = collect_rows(mixed_df), []
    for doc_id, source, id_hash in docs.select(
        "doc_id", "source", xxhash64(lit(7), "doc_id")
    ).collect():
        if source in weights:
            rate = (
                weights[source] / 4 * sum(SOURCE_SIZES.values()) / SOURCE_SIZES[source]
            )
            expected += [
                (doc_id, copy)
                for copy in range(poisson_quantile(rate, id_hash % 2**64 / 2**64))
            ]
    assert sorted((row.doc_id, row.copy) for row in rows) == sorted(expected)
    assert [row.shuffle_key for row in rows] == sorted(row.shuffle_key for row in rows)
    head_counts = Counter(row.source for row in rows[:1000])
    assert head_counts == pytest.approx(
        {"large": 250, None: 500, "single": 250}, abs=50
    )


def test_default_weights_are_proportional_to_sqrt_of_source_size(docs):
    source_counts = Counter(
        row.source
        for row in collect_rows(
            mix_documents(docs, epochs=9100 / sum(SOURCE_SIZES.values()))
        )
    )
    assert source_counts == pytest.approx(
        {"large": 6000, None: 2000, "single": 100, "unwanted": 1000}, rel=0.08, abs=30
    )


def test_byte_weighting_handles_duplicates_nulls_and_empty_text(spark):
    rows = [
        (1, "a", "x" * 30_000),
        *[(2, "b", "x" * 5000)] * 2,
        (None, "b", None),
        (3, "no bytes", ""),
    ]
    actual = collect_rows(
        mix_sources(
            spark.createDataFrame(rows, SCHEMA),
            temperature=math.inf,
            epochs=30,
            unit="bytes",
        )
    )
    assert {row.doc_id: row.repeat_rate for row in actual} == pytest.approx(
        {1: 20, 2: 60, None: 60}
    )
    assert set(Counter(row.copy for row in actual if row.doc_id == 2).values()) == {2}


def test_mixing_query_matches_target_proportions(spark, tmp_path):
    source_expr = (
        "if(id % 3 = 0, 'src0', nullif(concat('src', id % 8), 'src7')) as source"
    )
    spark.range(30_000).selectExpr(
        "id as doc_id", source_expr, "'' as text"
    ).write.parquet(f"{tmp_path}/documents.parquet")
    source_counts = dict(
        queries.source_mixing(spark, str(tmp_path)).groupBy("source").count().collect()
    )
    weights = {
        "src0": 2,
        "src1": 4,
        "src2": 4,
        "src3": 2,
        "src4": 0.5,
        "src5": 0.5,
        "src6": 1,
        None: 1,
    }
    assert source_counts == pytest.approx(
        {source: 2_000 * weight for source, weight in weights.items()},
        rel=0.04,
        abs=100,
    )


def test_assign_copy_numbers_restores_copy_and_shuffle_key(docs):
    weights = {"large": 1, "single": 1}
    columns = ("doc_id", "copy", "shuffle_key")
    mixed_df = with_conflicting_columns(
        mix_documents(docs, weights=weights).repartition(5), "copy", "split", "first"
    )
    assert_rows(
        assign_copy_numbers(mixed_df).select(*columns),
        mix_sources(docs, weights).select(*columns).collect(),
    )


def test_empty_input_or_weights_returns_no_rows(spark, docs):
    assert mix_sources(spark.createDataFrame([], SCHEMA)).collect() == []
    assert mix_sources(docs, weights={}).collect() == []
