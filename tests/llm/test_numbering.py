from itertools import groupby

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import spark_partition_id

from tests.comparing import assert_rows
from topicloom.llm.numbering import add_row_number_by_key


def skewed(spark):
    """Build a skewed DataFrame where half the rows share one key, and most of those share one value."""
    key_expr = "case when id % 2 = 0 then 0 when id % 7 != 0 then id % 50 end as key"
    value_expr = (
        "case when id % 3 != 0 then 5 when id % 11 != 0 then id * 37 % 101 end as value"
    )
    return spark.range(0, 4_000, 1, 16).selectExpr(key_expr, value_expr)


@pytest.mark.parametrize("task_rows", [200, 10_000])
def test_row_numbers_are_ordered_and_consecutive_per_key(spark, task_rows):
    rows = [row for row in skewed(spark).collect() if row.key is not None]
    rows.sort(key=lambda row: (row.key, -1 if row.value is None else row.value))
    expected = [
        (*row, n)
        for _, group in groupby(rows, lambda row: row.key)
        for n, row in enumerate(group, start=1)
    ]
    assert_rows(
        add_row_number_by_key(skewed(spark), "key", ["value"], task_rows), expected
    )


def test_hot_key_is_split_across_partitions(spark, settings):
    settings({"spark.sql.adaptive.enabled": False, "spark.sql.shuffle.partitions": 16})
    hot_key_df = add_row_number_by_key(
        skewed(spark), "key", ["value"], task_rows=200
    ).filter("key = 0 and number > 0")
    assert (
        hot_key_df.groupBy(spark_partition_id()).count().agg(F.max("count")).first()[0]
        < 1_000
    )


def test_empty_input_returns_no_rows(spark):
    assert (
        add_row_number_by_key(skewed(spark).limit(0), "key", ["value"]).collect() == []
    )
