"""Percentages, HyperLogLog sketches and deterministic random numbers."""

from __future__ import annotations

from pyspark.sql import Column, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, hll_sketch_agg, lit, pmod, try_divide, xxhash64

_DOUBLE_STEPS = 2**53

# 2**14 registers estimate a distinct count with a standard error of 0.8%.
_SKETCH_PRECISION = 14


def percent(part: Column, total: Column) -> Column:
    """Return ``part`` as a percentage of ``total``, or null if ``total`` is zero."""
    return try_divide(100.0 * part, total)


def percent_of_group(count_col: str, *group_cols: str) -> Column:
    """Return a count as a percentage of its group total. Intended for aggregated data with few rows per group."""
    return percent(
        col(count_col), F.sum(count_col).over(Window.partitionBy(*group_cols))
    )


def distinct_sketch(value: Column | str) -> Column:
    """Aggregate values into a fixed-size, mergeable HyperLogLog sketch for approximate distinct counts."""
    return hll_sketch_agg(value, _SKETCH_PRECISION)


def deterministic_uniform(seed: int, *key: Column | str) -> Column:
    """Hash the seed and key to a uniform value in [0, 1) that is stable across retries and repartitioning."""
    return pmod(xxhash64(lit(seed), *key), lit(_DOUBLE_STEPS)) / float(_DOUBLE_STEPS)
