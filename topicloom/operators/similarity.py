"""Cosine similarity between DataFrame rows and a small set of reference vectors, without a join."""

from __future__ import annotations

from collections.abc import Callable, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, inline

from topicloom.models.arrays import (
    from_matrix,
    to_list_array,
    squared_lengths,
    to_matrix,
    normalize_rows,
)
from topicloom.operators.ranking import validate_count, top_per_group

# Scores that match to this many decimals are treated as equal; smaller differences are floating-point error.
DECIMALS = 9
TOLERANCE = 10.0**-DECIMALS


def _argmax_with_tolerance(scores: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the index and score of the first column within ``TOLERANCE`` of each row's maximum."""
    best_indices = (scores >= scores.max(axis=1, keepdims=True) - TOLERANCE).argmax(
        axis=1
    )
    return best_indices.astype(np.int32), scores[np.arange(len(scores)), best_indices]


def _cosine_similarities(vectors: np.ndarray, unit_vectors: np.ndarray) -> np.ndarray:
    norms = np.sqrt(squared_lengths(vectors.astype(np.float64, copy=False)))
    scores = vectors @ unit_vectors.T / np.where(norms > 0, norms, 1)[:, None]
    return np.where(np.abs(scores) < TOLERANCE, 0.0, scores.clip(-1, 1))


class ReferenceVectors:
    """A fixed set of reference vectors, indexed from 0. Cosine similarity with a zero vector is defined as 0."""

    def __init__(self, vectors: pa.ChunkedArray):
        self._units = normalize_rows(
            to_matrix(vectors.combine_chunks(), len(vectors[0]))
        )

    def _compare(
        self,
        vector_col: str,
        result_fn: Callable[[np.ndarray, np.ndarray], pa.Array],
        schema: str,
    ) -> Column:
        """Apply ``result_fn`` to each batch's similarity scores and vectors in an Arrow UDF."""
        unit_vectors = self._units

        @arrow_udf(schema)
        def compare(vectors: pa.Array) -> pa.Array:
            matrix = to_matrix(vectors, unit_vectors.shape[1])
            return result_fn(_cosine_similarities(matrix, unit_vectors), matrix)

        # Mark the UDF nondeterministic so Catalyst does not re-evaluate it for a filter on its result.
        return compare.asNondeterministic()(vector_col)

    def scores(self, vector_col: str) -> Column:
        """Return the similarity to each reference vector, in index order."""
        return self._compare(
            vector_col, lambda scores, _: from_matrix(scores), "array<double>"
        )

    def best_two(self, vector_col: str) -> Column:
        """Return the ``best`` and ``second`` reference indices, their scores and an ``is_zero`` flag for the input.

        Ties go to the lowest index.
        """

        def select_top_two(scores: np.ndarray, vectors: np.ndarray) -> pa.Array:
            best, best_score = _argmax_with_tolerance(scores)
            scores[np.arange(len(scores)), best] = -np.inf
            second, second_score = _argmax_with_tolerance(scores)
            runner_up = [
                pa.array(values, mask=np.isinf(second_score))
                for values in (second, second_score)
            ]
            return pa.StructArray.from_arrays(
                [best, best_score, *runner_up, ~vectors.any(axis=1)],
                ["best", "best_score", "second", "second_score", "is_zero"],
            )

        schema = "best int, best_score double, second int, second_score double, is_zero boolean"
        return self._compare(vector_col, select_top_two, schema)

    def best_in_both(self, other: ReferenceVectors, vector_col: str) -> Column:
        """Return the best match in this set (``here``) and in ``other`` (``there``), reading each vector once."""
        other_unit_vectors = other._units

        def select_best_matches(scores: np.ndarray, vectors: np.ndarray) -> pa.Array:
            return pa.StructArray.from_arrays(
                [
                    _argmax_with_tolerance(scores)[0],
                    _argmax_with_tolerance(
                        _cosine_similarities(vectors, other_unit_vectors)
                    )[0],
                ],
                ["here", "there"],
            )

        return self._compare(vector_col, select_best_matches, "here int, there int")

    def closest_rows(
        self, df: DataFrame, n: int, tie_breakers: Sequence[Column | str]
    ) -> DataFrame:
        """Return the ``n`` rows most similar to each reference vector (``anchor``), with ``score`` and ``place``.

        A row outscored by ``n`` others in its batch cannot be in the top ``n``, so it is pruned on the worker.
        """
        n = validate_count(n)

        def select_candidates(scores: np.ndarray, _: np.ndarray) -> pa.Array:
            threshold = (
                np.partition(scores, -n, axis=0)[-n] - 2 * TOLERANCE
                if len(scores) > n
                else -np.inf
            )
            is_candidate = scores >= threshold
            pairs = [np.nonzero(is_candidate)[1].astype(np.int32), scores[is_candidate]]
            return to_list_array(
                pa.StructArray.from_arrays(pairs, ["anchor", "score"]),
                is_candidate.sum(axis=1),
            )

        pairs = self._compare(
            "vector", select_candidates, "array<struct<anchor: int, score: double>>"
        )
        scored = (
            df.withColumn("vector", pairs).select("*", inline("vector")).drop("vector")
        )
        return top_per_group(
            scored, ["anchor"], [F.round("score", DECIMALS).desc(), *tie_breakers], n
        )
