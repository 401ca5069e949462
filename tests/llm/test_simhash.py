import random

import numpy as np
import pyarrow.parquet as pq
import pytest
import xxhash
from pyspark.sql.functions import spark_partition_id

from tests.comparing import assert_rows, collect_rows
from tests.llm.documents import (
    create_docs_df,
    edge_case_documents,
    with_conflicting_columns,
    split_into_words,
)
from topicloom.llm import queries
from topicloom.llm.components import EDGE_SCHEMA, connected_components
from topicloom.llm.simhash import (
    build_similarity_edges,
    drop_near_duplicates,
    find_near_duplicates,
)


def to_signed_int64(bits):
    return bits - (bits >> 63 << 64)


def reference_fingerprint(text):
    words = [word.lower() for word in split_into_words(text)]
    shingles = [
        words[start : start + 4] for start in range(max(len(words) - 3, 1)) if words
    ]
    hashes = [xxhash.xxh64_intdigest(b" ".join(shingle), 42) for shingle in shingles]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(shingle_hash >> bit & 1 for shingle_hash in hashes) > len(hashes)
    )


def reference_components(nodes, edges):
    components = {node: {node} for node in nodes}
    for src, dst in edges:
        if components[src] is not components[dst]:
            components |= dict.fromkeys(
                merged := components[src] | components[dst], merged
            )
    return {node: min(component) for node, component in components.items()}


def all_close_pairs(fingerprints, max_distance):
    return [
        (a, b)
        for a in fingerprints
        for b in fingerprints
        if (fingerprints[a] ^ fingerprints[b]).bit_count() <= max_distance
    ]


def test_clusters_match_all_pairs_comparison(spark):
    docs = [*edge_case_documents(), (50, "a repeated row"), (50, "a repeated row")]
    fingerprints = {doc_id: reference_fingerprint(text) for doc_id, text in docs}
    components = reference_components(fingerprints, all_close_pairs(fingerprints, 4))
    docs_df = with_conflicting_columns(
        create_docs_df(spark, [*docs, (None, "no id")]), "fingerprint", "copy"
    )
    expected = [
        (doc_id, to_signed_int64(fingerprints[doc_id]), components[doc_id])
        for doc_id, _ in docs
    ]
    assert_rows(
        find_near_duplicates(docs_df),
        [*expected, (None, to_signed_int64(reference_fingerprint("no id")), None)],
    )
    deduped_df = drop_near_duplicates(docs_df)
    assert deduped_df.columns == docs_df.columns
    assert {row.doc_id for row in collect_rows(deduped_df)} == {
        None,
        *components.values(),
    }


@pytest.mark.parametrize(("segments", "distance"), [(3, 4), (2, 4), (3, 1)])
def test_skewed_buckets_preserve_connectivity(spark, segments, distance):
    rng = random.Random(segments)
    unique_fingerprints = set()
    for cluster_size in [300, *[4] * 100]:
        centre = rng.getrandbits(64)
        unique_fingerprints |= {
            centre ^ sum(1 << bit for bit in rng.sample(range(64), rng.randint(0, 5)))
            for _ in range(cluster_size)
        }
    fingerprints = dict(enumerate(unique_fingerprints))
    fingerprints_df = spark.createDataFrame(
        [(to_signed_int64(bits), node) for node, bits in fingerprints.items()],
        "fingerprint long, node long",
    )
    edges = build_similarity_edges(
        fingerprints_df, distance, segments, page_size=8
    ).collect()
    assert reference_components(fingerprints, edges) == reference_components(
        fingerprints, all_close_pairs(fingerprints, distance)
    )


def test_long_chain_across_partitions_forms_one_component(spark):
    chain = np.random.default_rng(0).permutation(300).tolist()
    edges_df = spark.createDataFrame(
        [(max(pair), min(pair)) for pair in zip(chain, chain[1:])], EDGE_SCHEMA
    )
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        assert_rows(
            connected_components(edges_df), [(node, 0) for node in range(1, 300)]
        )
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")


def test_query_formats_fingerprints_as_16_hex_digits(spark, tiny_tables):
    docs = pq.read_table(f"{tiny_tables}/documents.parquet").to_pylist()
    fingerprints = {doc["doc_id"]: reference_fingerprint(doc["text"]) for doc in docs}
    components = reference_components(fingerprints, all_close_pairs(fingerprints, 4))
    expected = [
        (doc_id, f"{bits:016x}", components[doc_id])
        for doc_id, bits in fingerprints.items()
    ]
    assert_rows(queries.simhash_dedup(spark, tiny_tables), expected)


def test_null_id_rows_are_retained_without_partition_skew(
    spark, settings, nothing_fits
):
    settings({"spark.sql.adaptive.coalescePartitions.enabled": False})
    deduped_df = drop_near_duplicates(
        spark.range(0, 800, 1, 16).selectExpr(
            "if(id < 8, id, null) as doc_id", "'same' as text"
        )
    )
    partition_sizes = [
        count for _, count in deduped_df.groupBy(spark_partition_id()).count().collect()
    ]
    assert sum(partition_sizes) == 793 and max(partition_sizes) < 500


def test_empty_table(spark):
    assert drop_near_duplicates(create_docs_df(spark, [])).collect() == []
