"""Helpers for comparing a DataFrame with expected rows, ignoring row order."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from types import SimpleNamespace

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.types import StructType


def collect_rows(df: DataFrame, schema: str | None = None) -> list[SimpleNamespace]:
    """Collect rows with UTC timestamps, first validating column names and types against ``schema`` if given."""
    if schema is not None:
        assert df.schema.simpleString() == StructType.fromDDL(schema).simpleString()
    return [SimpleNamespace(**row) for row in df.toArrow().to_pylist()]


def assert_rows(
    df: DataFrame, expected: Iterable[Sequence], schema: str | None = None
) -> None:
    """Assert that ``df`` has exactly the expected rows, including duplicates, within floating-point tolerance."""
    dtypes = [dtype for _, dtype in df.dtypes]
    tolerances = [
        1e-6 if "float" in dtype else 1e-9 if "double" in dtype else None
        for dtype in dtypes
    ]

    def non_float_key(row: Sequence) -> list:
        values = [
            value
            for value, tolerance in zip(row, tolerances, strict=True)
            if tolerance is None
        ]
        return [(value is not None, value) for value in values]

    actual_rows = sorted(
        (tuple(vars(row).values()) for row in collect_rows(df, schema)),
        key=non_float_key,
    )
    expected_rows = sorted(expected, key=non_float_key)
    for actual_row, expected_row in zip(actual_rows, expected_rows):
        assert non_float_key(actual_row) == non_float_key(expected_row)
        for value, expected_value, tolerance in zip(
            actual_row, expected_row, tolerances
        ):
            assert (value is None) == (expected_value is None), (
                actual_row,
                expected_row,
            )
            if tolerance and value is not None:
                assert np.shape(value) == np.shape(expected_value)
                assert np.allclose(
                    value, expected_value, rtol=tolerance, atol=tolerance
                ), (actual_row, expected_row)
    assert len(actual_rows) == len(expected_rows)


def physical_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()
