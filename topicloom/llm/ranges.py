"""Range partitioning with sampled boundaries, exposing the range id as a column that windows can partition by."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import aggregate, array_remove, get, lit, lpad, split, when

from topicloom.functions.reuse import let
from topicloom.llm.frames import get_shuffle_partitions

_SAMPLES_PER_RANGE = 64
_MAX_SAMPLES = 1_000_000


def sortable_hex(number: Column) -> Column:
    """Encode a 64-bit integer as a 16-character hex string that preserves numeric sort order."""
    return lpad(F.hex(number.cast("bigint").bitwiseXOR(lit(-(2**63)))), 16, "0")


@dataclass(frozen=True)
class RangeBoundaries:
    """Hexadecimal boundary keys in ascending order. Range ``n`` spans boundary ``n - 1`` to boundary ``n`` (exclusive).

    Sampling affects only partition balance. It runs once, so retried tasks assign rows to the same partitions.
    """

    keys: tuple[str, ...]

    @classmethod
    def sample(cls, df: DataFrame, key: Column) -> RangeBoundaries:
        """Sample boundaries for one range per shuffle partition."""
        n_ranges = get_shuffle_partitions(df.sparkSession)
        fraction = min(n_ranges * _SAMPLES_PER_RANGE, _MAX_SAMPLES) / max(df.count(), 1)
        samples = sorted(
            row[0]
            for row in df.sample(min(fraction, 1.0), seed=0).select(key).collect()
        )
        return cls(
            tuple(
                sorted(
                    {
                        samples[len(samples) * i // n_ranges]
                        for i in range(1, n_ranges)
                        if samples
                    }
                )
            )
        )

    def at(self, number: Column) -> Column:
        """Return the boundary at index ``number``, or null if the index is out of bounds."""
        return get(array_remove(split(lit(",".join(self.keys)), ","), ""), number)

    def deal(self, df: DataFrame, key: Column) -> DataFrame:
        """Assign each row a ``range`` by binary search and repartition with one partition per range."""
        steps = lit([2**power for power in range(len(self.keys).bit_length(), -1, -1)])

        def binary_search(value: Column) -> Column:
            return aggregate(
                steps,
                lit(0),
                lambda low, step: when(
                    self.at(low + step - 1) <= value, low + step
                ).otherwise(low),
            )

        return df.withColumn("range", let(key, binary_search)).repartitionById(
            len(self.keys) + 1, "range"
        )
