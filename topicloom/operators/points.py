"""A vector dataset for iterative algorithms that make multiple passes over the data."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import desc

from topicloom.models.arrays import from_matrix, to_matrix
from topicloom.models.batches import Batch, DenseBatch
from topicloom.operators.distribution import emit_partial_sum, sum_partials


class Points:
    """A single-column DataFrame with a function that decodes its Arrow batches into vectors.

    Use it as a context manager to cache the DataFrame across passes.
    """

    def __init__(self, df: DataFrame, width: int, decode: Callable[[pa.Array], Batch]):
        self.rows = df
        self.width = width
        self._decode = decode

    @classmethod
    def of_vectors(cls, df: DataFrame, width: int) -> Points:
        """Create a dataset from the ``vector`` column."""
        return cls(
            df.select("vector"),
            width,
            lambda vectors: DenseBatch(to_matrix(vectors, width)),
        )

    def __enter__(self) -> Points:
        self.count: int = self.rows.persist().count()
        self._partitions = self.rows.rdd.getNumPartitions()
        return self

    def __exit__(self, *_: object) -> None:
        self.rows.unpersist()

    def sum(self, batch_fn: Callable[[Batch], np.ndarray]) -> np.ndarray:
        """Apply ``batch_fn`` to each batch on the executors and sum the results in a single pass."""
        decode = self._decode
        partials = self.rows.mapInArrow(
            lambda batches: emit_partial_sum(
                batch_fn(decode(batch.column(0))) for batch in batches
            ),
            "partial binary",
        )
        empty_result = batch_fn(DenseBatch(np.zeros((0, self.width))))
        total = sum_partials(partials, self._partitions)
        return empty_result if total is None else total.reshape(empty_result.shape)

    def best(self, score_fn: Callable[[Batch], np.ndarray]) -> np.ndarray | None:
        """Find the highest-scoring vector in a single pass. Return ``None`` if no score is positive."""
        decode = self._decode

        def select_best_per_batch(
            batches: Iterable[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                scores = score_fn(decode(batch.column(0)))
                if scores[best_index := int(scores.argmax())] > 0:
                    vector = from_matrix(
                        decode(batch.column(0).take([best_index])).vectors()
                    )
                    yield pa.record_batch(
                        {"score": scores[[best_index]], "vector": vector}
                    )

        candidates = self.rows.mapInArrow(
            select_best_per_batch, "score double, vector array<double>"
        )
        best_row = candidates.orderBy(desc("score"), "vector").first()
        return None if best_row is None else np.array(best_row.vector)
