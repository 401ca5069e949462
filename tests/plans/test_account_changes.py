"""Streaming queries over plain post files when the account list is replaced between runs."""

from functools import partial
from pathlib import Path

import pytest

from tests.by_hand import World
from tests.comparing import assert_rows
from tests.odd_tables import write_table
from tests.plans.test_live import StreamHarness
from tests.plans.test_store_streams import EXPECTED_BATCH_RESULTS
from topicloom.operators.distribution import run_concurrently
from topicloom.plans import live
from topicloom.streaming.snapshots import Snapshot


@pytest.fixture
def feed(spark, odd, tmp_path):
    return StreamHarness(spark, odd, tmp_path)


@pytest.fixture
def lists(odd, tmp_path):
    """Return two datasets with account lists in opposite orders, each missing an author that the other includes."""
    authors = sorted({post.account_id for post in odd.dated})
    datasets = []
    for name, account_ids in {"first": authors[1:], "second": authors[-2::-1]}.items():
        (folder := tmp_path / name).mkdir()
        write_table(
            folder,
            "accounts",
            [(list_pos, account, None) for list_pos, account in enumerate(account_ids)],
        )
        for table in ("posts", "lexicon", "model_weights", "topics"):
            (folder / f"{table}.parquet").symlink_to(
                Path(odd.folder, f"{table}.parquet")
            )
        datasets.append(World(folder))
    return datasets


def run(query, feed, world):
    tables = feed.tables.relocated(accounts=f"{world.folder}/accounts.parquet")
    return query(tables.spark, tables, output=f"{feed.output}/{query.__name__}")


def test_new_account_list_applies_to_already_ingested_files(spark, feed, lists):
    queries = [
        live.stream_classify_posts,
        live.stream_trending_topics,
        live.stream_topic_windows,
    ]
    for dataset, file_indices in zip(lists, [(0, 1), (2,)]):
        feed.land(*file_indices)
        results = run_concurrently(
            spark, *(partial(run, query, feed, dataset) for query in queries)
        )
    for query, result_df in zip(queries, results):
        expected_before, expected_after = map(EXPECTED_BATCH_RESULTS[query], lists)
        assert expected_before != expected_after
        assert_rows(result_df, expected_after)


def test_interrupted_run_loses_no_data_when_account_list_is_reverted(
    feed, lists, monkeypatch
):
    query = live.stream_latest_posts
    feed.land(0, 1, 2)
    run(query, feed, lists[0])
    with monkeypatch.context() as patch:
        patch.delattr(Snapshot, "add")
        run(query, feed, lists[0])
        with pytest.raises(AttributeError):
            run(query, feed, lists[1])
    assert_rows(run(query, feed, lists[0]), EXPECTED_BATCH_RESULTS[query](lists[0]))
