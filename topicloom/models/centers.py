"""K-means computations on a single batch of vectors."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np

from topicloom.models.arrays import distinct_rows, squared_lengths
from topicloom.models.batches import Batch

_ROUNDING_TOLERANCE = 1e-12


def find_nearest_centers(projections: np.ndarray, centers: np.ndarray) -> np.ndarray:
    """Return each vector's nearest center index, given its dot products with the centers. Ties go to the lowest."""
    distinct_idx, _ = distinct_rows(centers)
    return distinct_idx[
        (
            squared_lengths(centers[distinct_idx]) - 2 * projections[:, distinct_idx]
        ).argmin(axis=1)
    ]


def split_by_center_sets(
    stacked: np.ndarray, center_sets: Sequence[np.ndarray], axis: int = 0
) -> list[np.ndarray]:
    """Split an array with one entry per center into one subarray per set of centers."""
    return np.split(
        stacked, np.cumsum([len(centers) for centers in center_sets])[:-1], axis
    )


def cluster_totals(batch: Batch, center_sets: Sequence[np.ndarray]) -> np.ndarray:
    """Compute ``Moments.totals`` for each set of centers and stack the results."""
    projections = split_by_center_sets(
        batch.project(np.vstack(center_sets)), center_sets, axis=1
    )
    groupings = [
        (find_nearest_centers(proj, centers), len(centers))
        for proj, centers in zip(projections, center_sets)
    ]
    sizes = np.concatenate(
        [np.bincount(labels, minlength=k) for labels, k in groupings]
    )
    squared_norm_sums = np.concatenate(
        [np.bincount(labels, batch.squared_lengths, k) for labels, k in groupings]
    )
    return np.column_stack([sizes, squared_norm_sums, batch.sum_by(groupings)])


def seeding_draws(batch: Batch, seeds: np.ndarray, direction: np.ndarray) -> np.ndarray:
    """Return weighted sampling keys for k-means++ initialization (Arthur and Vassilvitskii, 2007).

    A vector has the largest key with probability proportional to its squared distance to the nearest seed. Its random
    value comes from the low-order digits of its projection onto a random ``direction``, so batching does not affect it.
    """
    projections = batch.project(np.vstack([direction, seeds]))
    distances = (
        batch.squared_lengths[:, None] - 2 * projections[:, 1:] + squared_lengths(seeds)
    ).T
    weights = distances.min(axis=0) if len(seeds) else np.ones(len(projections))
    weights[
        (weights <= _ROUNDING_TOLERANCE * batch.squared_lengths) & (len(seeds) > 0)
    ] = 0
    uniform_samples = (np.frexp(projections[:, 0])[0] * 2**24 + direction[0]) % 1
    return weights / -np.log(
        np.clip(uniform_samples, _ROUNDING_TOLERANCE, 1 - _ROUNDING_TOLERANCE)
    )


@dataclass(frozen=True, eq=False)
class Moments:
    """Sufficient statistics with one row per cluster: member count, sum of squared norms and vector sum.

    The rows are additive across batches. They determine each cluster's mean, its cost and the mean
    squared distance from any vector to its members, without computing pairwise distances.
    """

    centers: np.ndarray
    totals: np.ndarray

    @property
    def sizes(self) -> np.ndarray:
        return self.totals[:, 0].astype(np.int64)

    @property
    def means(self) -> np.ndarray:
        """Mean of each cluster. An empty cluster keeps its current center."""
        sizes = self.sizes[:, None]
        return np.where(
            sizes > 0, self.totals[:, 2:] / np.maximum(sizes, 1), self.centers
        )

    @property
    def variances(self) -> np.ndarray:
        """Mean squared distance from each cluster's members to its mean."""
        return np.maximum(
            self.totals[:, 1] / np.maximum(self.sizes, 1) - squared_lengths(self.means),
            0,
        )

    @property
    def costs(self) -> np.ndarray:
        """Sum of squared distances from each cluster's members to its center."""
        return self.sizes * (
            self.variances + squared_lengths(self.means - self.centers)
        )

    def silhouette_sums(self, batch: Batch) -> np.ndarray:
        """Sum the batch's silhouette scores per cluster, using squared Euclidean distance."""
        sizes, means = self.sizes, self.means
        if np.count_nonzero(sizes) < 2:
            return np.zeros(len(sizes))
        center_projections, mean_projections = np.hsplit(
            batch.project(np.vstack([self.centers, means])), 2
        )
        labels = find_nearest_centers(center_projections, self.centers)
        rows = np.arange(len(center_projections))
        distances = (
            batch.squared_lengths[:, None]
            - 2 * mean_projections
            + squared_lengths(means)
        )
        distances = np.where(
            sizes > 0, np.maximum(distances, 0) + self.variances, np.inf
        )
        intra_dist = (
            distances[rows, labels] * sizes[labels] / np.maximum(sizes[labels] - 1, 1)
        )
        distances[rows, labels] = np.inf
        inter_dist = distances.min(axis=1)
        max_dist = np.maximum(intra_dist, inter_dist)
        scores = np.where(
            sizes[labels] > 1,
            (inter_dist - intra_dist) / np.where(max_dist > 0, max_dist, 1),
            0,
        )
        return np.bincount(labels, scores, len(sizes))
