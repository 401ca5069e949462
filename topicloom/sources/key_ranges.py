"""Key ranges for file pruning: lookups skip files that cannot contain a key."""

from __future__ import annotations

import json
from bisect import bisect_left, bisect_right
from collections.abc import Iterable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    aggregate,
    coalesce,
    col,
    from_json,
    get,
    lit,
    unix_date,
    unix_micros,
    when,
)
from pyspark.sql.types import DateType, IntegralType, StructField, TimestampType

LOWEST, HIGHEST = -(2**63), 2**63 - 1


def key_position(key: StructField) -> Column:
    """Map a key monotonically to a bigint. Types other than integer, date and timestamp all map to ``LOWEST``."""
    column = col(key.name)
    if isinstance(key.dataType, TimestampType):
        column = unix_micros(column)
    elif isinstance(key.dataType, DateType):
        column = unix_date(column)
    elif not isinstance(key.dataType, IntegralType):
        return lit(LOWEST)
    return coalesce(column.cast("bigint"), lit(LOWEST))


@dataclass(frozen=True)
class KeyRanges:
    """Half-open key ranges, where range ``n`` contains the rows with ``cuts[n - 1] <= position < cuts[n]``."""

    position: Column
    cuts: Sequence[int]

    @classmethod
    def between(
        cls, position: Column, intervals: Iterable[tuple[int, int]]
    ) -> KeyRanges:
        """Build the fewest ranges such that each is entirely inside or entirely outside every closed interval."""
        return cls(
            position,
            sorted(
                {
                    bound
                    for low, high in intervals
                    for bound in (low, min(high + 1, HIGHEST))
                }
            ),
        )

    @property
    def number(self) -> Column:
        """The index of each row's range, found by binary search."""
        boundaries = from_json(lit(json.dumps(self.cuts)), "array<bigint>")
        steps = lit([2**power for power in range(len(self.cuts).bit_length(), -1, -1)])

        def advance(index: Column, step: Column) -> Column:
            return when(
                get(boundaries, index + step - 1) <= self.position, index + step
            ).otherwise(index)

        return aggregate(steps, lit(0), advance)

    def sizes(self, df: DataFrame) -> dict[int, int]:
        """Return the row count of each non-empty range, ordered by range index."""
        return dict(
            sorted(
                df.select(self.number.alias("range")).groupBy("range").count().collect()
            )
        )

    def overlap(self, range_indices: Sequence[int], low: int, high: int) -> bool:
        """Check whether any given range overlaps positions ``[low, high]``. ``range_indices`` must be ascending."""
        first = bisect_left(range_indices, bisect_right(self.cuts, low))
        return first < len(range_indices) and range_indices[first] <= bisect_right(
            self.cuts, high
        )
