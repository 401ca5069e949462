"""Empty-input tests for queries that still return rows or that fit a model to their input."""

import pytest

from tests.comparing import assert_rows
from tests.odd_tables import NEWS_COLUMNS, TOPICS, write_table
from topicloom.plans import (
    clusters,
    corpus,
    discovery,
    landing,
    live,
    topics,
    vocabulary,
)
from topicloom.sources.tables import Tables

UNTRAINED = [(1, 0.1, 20, False), (2, 0.05, 20, True), (3, 0.01, 50, False)]


@pytest.mark.parametrize(
    ("query", "expected"),
    [
        (
            corpus.corpus_row_counts,
            [(source, 0, 0, 0) for source in [*NEWS_COLUMNS, "total"]],
        ),
        (vocabulary.approx_vocabulary_size, [("total", 0, 0)]),
        (vocabulary.approx_frequent_lemmas, []),
        (discovery.discover_topics, []),
        (clusters.cluster_quality, []),
        (topics.sampled_topic_shares, [(topic, 0, 0, None) for topic in TOPICS]),
        (live.stream_topic_windows, []),
        (live.stream_ingest_post_pages, []),
        (live.stream_polls_to_topics, []),
        (landing.run_serving_track, []),
        (corpus.prepare_corpus_folder, []),
    ],
)
def test_query_handles_empty_tables(spark, odd, tmp_path, query, expected):
    empty_tables = [*NEWS_COLUMNS, "posts", "training_rows", "landed_files"]
    for name in empty_tables:
        write_table(tmp_path, name, [])
    tables = Tables(
        spark, odd.folder, {name: f"{tmp_path}/{name}.parquet" for name in empty_tables}
    )
    assert_rows(query(spark, tables), expected)
