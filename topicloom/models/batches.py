"""Vector batches that support the operations k-means needs: projection and per-cluster sums."""

from __future__ import annotations

from collections.abc import Sequence
from functools import cached_property

import numpy as np
import pyarrow as pa

from topicloom.models.arrays import (
    count_per_list,
    list_lengths,
    squared_lengths,
    sum_rows,
)

# Alternative groupings of the same vectors, each a tuple of (group label per vector, number of groups).
Groupings = Sequence[tuple[np.ndarray, int]]


class DenseBatch:
    """A batch of vectors stored as the rows of a dense matrix."""

    def __init__(self, matrix: np.ndarray):
        self._matrix = matrix.astype(np.float64, copy=False)
        self.squared_lengths = squared_lengths(self._matrix)

    def vectors(self) -> np.ndarray:
        return self._matrix

    def project(self, directions: np.ndarray) -> np.ndarray:
        return self._matrix @ directions.T

    def sum_by(self, groupings: Groupings) -> np.ndarray:
        return (
            np.vstack([np.eye(n_groups)[:, labels] for labels, n_groups in groupings])
            @ self._matrix
        )


class MeanBatch:
    """Mean-pooled word vectors, stored as lists of row indices into ``words``. Null marks an out-of-vocabulary word.

    The mean is linear, so each distinct word only needs to be projected or weighted once. The cost per token
    scales with the number of clusters rather than the vector dimension.
    """

    def __init__(
        self,
        word_ids: pa.Array,
        words: np.ndarray,
        squared_lengths: np.ndarray | None = None,
    ):
        encoded_ids = word_ids.flatten().drop_null().dictionary_encode()
        self._words = words[encoded_ids.dictionary.to_numpy()]
        self._rows = encoded_ids.indices.to_numpy()
        self._known = count_per_list(word_ids, word_ids.flatten().is_valid())
        self._divisors = np.maximum(list_lengths(word_ids), 1)
        self.squared_lengths = squared_lengths

    def vectors(self) -> np.ndarray:
        return self._average(self._words)

    def project(self, directions: np.ndarray) -> np.ndarray:
        return self._average(self._exact_words @ directions.T)

    def sum_by(self, groupings: Groupings) -> np.ndarray:
        n_words = len(self._words)
        token_weights = np.repeat(1 / self._divisors, self._known)
        weights = []
        for labels, n_groups in groupings:
            flat_indices = np.repeat(labels * n_words, self._known) + self._rows
            weights.append(
                np.bincount(flat_indices, token_weights, n_groups * n_words).reshape(
                    n_groups, n_words
                )
            )
        return np.vstack(weights) @ self._exact_words

    @cached_property
    def _exact_words(self) -> np.ndarray:
        return self._words.astype(np.float64, copy=False)

    def _average(self, word_values: np.ndarray) -> np.ndarray:
        sums = sum_rows(word_values, self._rows, self._known)
        sums /= self._divisors[:, None]
        return sums


Batch = DenseBatch | MeanBatch
