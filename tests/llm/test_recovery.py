"""Executor loss drops part of every shuffle. Recomputed map outputs must be consistent with the remaining ones."""

import pytest

from topicloom.llm import queries


def next_shuffle_id(spark):
    return spark.sparkContext._jsc.sc().newShuffleId()


def drop_first_map_outputs(spark, shuffle_ids):
    """Unregister the first map output of each shuffle and return the number of outputs removed."""
    spark_env = spark.sparkContext._jsc.sc().env()
    tracker = spark_env.mapOutputTracker()
    server_id = spark_env.blockManager().shuffleServerId()
    initial_counts = {
        shuffle_id: count
        for shuffle_id in shuffle_ids
        if (count := tracker.getNumAvailableOutputs(shuffle_id))
    }
    for shuffle_id in initial_counts:
        tracker.unregisterMapOutput(shuffle_id, 0, server_id)
    return sum(
        count - tracker.getNumAvailableOutputs(shuffle_id)
        for shuffle_id, count in initial_counts.items()
    )


@pytest.mark.parametrize(
    "query",
    [
        queries.substring_dedup,
        queries.suffix_dedup,
        queries.simhash_dedup,
        queries.source_mixing,
    ],
)
def test_results_are_unchanged_after_shuffle_output_loss(
    spark, settings, tiny_tables, query
):
    settings(
        {
            "spark.sql.adaptive.coalescePartitions.enabled": False,
            "spark.sql.autoBroadcastJoinThreshold": -1,
        }
    )
    result_df = query(spark, tiny_tables)
    first_shuffle_id = next_shuffle_id(spark)
    baseline = sorted(map(repr, result_df.collect()))
    assert (
        drop_first_map_outputs(spark, range(first_shuffle_id, next_shuffle_id(spark)))
        > 0
    )
    assert sorted(map(repr, result_df.collect())) == baseline
