"""Helpers for converting between Arrow list columns and NumPy arrays, and for summing word vectors."""

from __future__ import annotations

import numpy as np
import pyarrow as pa

# Maximum bytes per gather, regardless of the number or length of the documents.
_GATHER_BYTES = 2**19


def list_lengths(lists: pa.Array) -> np.ndarray:
    """Return the length of each list, treating null lists as empty."""
    return lists.value_lengths().fill_null(0).to_numpy()


def count_per_list(lists: pa.Array, mask: pa.Array) -> np.ndarray:
    """Count the true values per list, given a boolean mask over the flattened elements."""
    prefix_sums = np.concatenate([[0], np.cumsum(mask.to_numpy(zero_copy_only=False))])
    return np.diff(prefix_sums[np.cumsum(list_lengths(lists))], prepend=0).astype(
        np.int32
    )


def to_list_array(
    values: pa.Array, lengths: np.ndarray, nulls: pa.Array | None = None
) -> pa.Array:
    """Split flat values into lists of the given lengths."""
    offsets = np.concatenate([[0], np.cumsum(lengths)]).astype(np.int32)
    return pa.ListArray.from_arrays(offsets, values, mask=nulls)


def to_matrix(vectors: pa.Array, dim: int) -> np.ndarray:
    """Convert a vector column to a matrix with one row per vector. Raises on null vectors or a dimension mismatch."""
    if (list_lengths(vectors) != dim).any():
        raise ValueError(f"every vector must hold {dim} numbers")
    return vectors.flatten().to_numpy(zero_copy_only=False).reshape(len(vectors), dim)


def from_matrix(matrix: np.ndarray, nulls: pa.Array | None = None) -> pa.Array:
    """Convert the rows of a matrix to a vector column."""
    return to_list_array(
        pa.array(matrix.ravel()), np.full(len(matrix), matrix.shape[1]), nulls
    )


def distinct_rows(matrix: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted first-occurrence indices of the distinct rows, and the inverse index for every row."""
    seen = {}
    first_indices = [
        seen.setdefault(row.tobytes(), idx) for idx, row in enumerate(matrix)
    ]
    return np.unique(np.array(first_indices, np.int64), return_inverse=True)


def squared_lengths(matrix: np.ndarray) -> np.ndarray:
    """Return the squared L2 norm of each row."""
    return np.einsum("ij,ij->i", matrix, matrix)


def normalize_rows(matrix: np.ndarray) -> np.ndarray:
    """L2-normalize each row in double precision, leaving zero rows unchanged."""
    matrix = matrix.astype(np.float64, copy=False)
    norms = np.sqrt(squared_lengths(matrix))
    return matrix / np.where(norms > 0, norms, 1)[:, None]


def sum_rows(
    matrix: np.ndarray, row_ids: np.ndarray, lengths: np.ndarray
) -> np.ndarray:
    """Sum the rows of ``matrix`` indexed by each consecutive segment of ``row_ids``.

    Segments of equal length are processed together. Each is sorted first, so floating-point rounding
    does not depend on word order.
    """
    starts = np.cumsum(lengths) - lengths
    sums = np.zeros((len(lengths), matrix.shape[1]))
    rows_per_gather = max(1, _GATHER_BYTES // (matrix.shape[1] * matrix.itemsize))
    for length in np.unique(lengths[lengths > 0]):
        segments = np.flatnonzero(lengths == length)
        ids = np.sort(row_ids[starts[segments, None] + np.arange(length)], axis=1)
        segments_per_chunk = max(1, rows_per_gather // length)
        for chunk_start in range(0, len(segments), segments_per_chunk):
            chunk = slice(chunk_start, chunk_start + segments_per_chunk)
            for offset in range(0, length, rows_per_gather):
                gathered = matrix.take(
                    ids[chunk, offset : offset + rows_per_gather].T, axis=0
                )
                sums[segments[chunk]] += gathered.sum(axis=0, dtype=np.float64)
    return sums
