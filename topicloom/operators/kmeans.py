"""Fit and evaluate k-means models.

MLlib handles fitting a single k from scratch. Its DataFrame API supports neither warm starts nor
fitting several k at once, so those are implemented here, with all sets of centres sharing each pass.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial

import numpy as np
from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession

from topicloom.models.centers import (
    Moments,
    cluster_totals,
    seeding_draws,
    split_by_center_sets,
)
from topicloom.operators.points import Points
from topicloom.sources.files import create_local_dataframe

MAX_ITERATIONS = 10


def fit_kmeans(
    df: DataFrame, k: int = 5, max_iterations: int = MAX_ITERATIONS, seed: int = 1
) -> KMeansModel:
    """Fit Euclidean k-means on the ``vector`` column. Empty input yields a model with a single centre at zero."""
    if df.isEmpty():
        df = create_local_dataframe(df.sparkSession, [([0.0],)], "vector array<double>")
    # Automatic solver selection costs an extra pass, and the block solver fails on fewer than k distinct vectors.
    estimator = KMeans(
        k=k, maxIter=max_iterations, seed=seed, predictionCol="cluster", solver="row"
    )
    return estimator.fit(df.select(array_to_vector("vector").alias("features")))


def apply_kmeans(df: DataFrame, model: KMeansModel) -> DataFrame:
    """Add the predicted ``cluster`` for ``vector``, regardless of the column names the model was fitted with."""
    column_params = {model.featuresCol: "_features", model.predictionCol: "cluster"}
    return model.transform(
        df.withColumn("_features", array_to_vector("vector")), column_params
    ).drop("_features")


def centers_table(spark: SparkSession, centers: Sequence[np.ndarray]) -> DataFrame:
    """Return the centres as a DataFrame with ``cluster`` and ``center`` columns."""
    return create_local_dataframe(
        spark, enumerate(centers), "cluster int, center array<double>"
    )


def init_centers(points: Points, k: int, seed: int) -> np.ndarray:
    """Sample up to ``k`` distinct initial centres, each from all points. Any prefix is valid for a smaller k."""
    centers = np.empty((0, points.width))
    for direction in np.random.default_rng(seed).normal(size=(k, points.width)):
        next_center = points.best(
            partial(seeding_draws, seeds=centers, direction=direction)
        )
        if next_center is None:
            break
        centers = np.vstack([centers, next_center])
    return centers


def compute_cluster_moments(
    points: Points, center_sets: Sequence[np.ndarray]
) -> list[Moments]:
    """Compute the cluster moments for every set of centres in a single pass."""
    totals = points.sum(lambda batch: cluster_totals(batch, center_sets))
    return [
        Moments(centers, part)
        for centers, part in zip(center_sets, split_by_center_sets(totals, center_sets))
    ]


def refine_centers(
    points: Points,
    center_sets: Sequence[np.ndarray],
    max_iterations: int = MAX_ITERATIONS,
) -> list[Moments]:
    """Run Lloyd's algorithm on each set of centres until it converges or reaches ``max_iterations``."""
    fits = compute_cluster_moments(points, center_sets)
    for _ in range(max_iterations):
        unconverged = [
            i
            for i, fit in enumerate(fits)
            if not np.array_equal(fit.means, fit.centers)
        ]
        if not unconverged:
            break
        for i, fit in zip(
            unconverged,
            compute_cluster_moments(points, [fits[i].means for i in unconverged]),
        ):
            fits[i] = fit
    return fits


def silhouette_sums(points: Points, fits: Sequence[Moments]) -> list[np.ndarray | None]:
    """Sum silhouette scores per fit and cluster. Fits with fewer than two non-empty clusters yield ``None``."""
    totals = points.sum(
        lambda batch: np.concatenate([fit.silhouette_sums(batch) for fit in fits])
    )
    sums_per_fit = split_by_center_sets(totals, [fit.centers for fit in fits])
    return [
        sums if np.count_nonzero(fit.sizes) > 1 else None
        for fit, sums in zip(fits, sums_per_fit)
    ]


def quality(points: Points, centers: np.ndarray) -> DataFrame:
    """Return the size, cost and mean silhouette score of each non-empty cluster."""
    (fit,) = compute_cluster_moments(points, [centers])
    (sums,) = silhouette_sums(points, [fit])
    rows = [
        (
            cluster,
            size,
            fit.costs[cluster],
            None if sums is None else sums[cluster] / size,
        )
        for cluster, size in enumerate(fit.sizes)
        if size
    ]
    schema = "cluster int, n_articles bigint, cost double, silhouette double"
    return create_local_dataframe(points.rows.sparkSession, rows, schema)


def sweep_k(
    points: Points,
    k_values: Sequence[int],
    max_iterations: int = MAX_ITERATIONS,
    seed: int = 1,
) -> DataFrame:
    """Return the centres, cost and silhouette score for each k, flagging the highest score with ``is_best``."""
    schema = "k int, n_articles bigint, centers array<array<double>>, cost double, silhouette double, is_best boolean"
    k_values = sorted(k_values)
    if not points.count:
        return create_local_dataframe(
            points.rows.sparkSession,
            [(k, 0, [], 0.0, None, False) for k in k_values],
            schema,
        )

    initial_centers = init_centers(points, k_values[-1], seed)
    fits = refine_centers(
        points, [initial_centers[:k] for k in k_values], max_iterations
    )

    scores = [
        None if sums is None else sums.sum() / points.count
        for sums in silhouette_sums(points, fits)
    ]
    scored_indices = [i for i, score in enumerate(scores) if score is not None]
    best_index = max(scored_indices, key=scores.__getitem__, default=None)
    rows = [
        (k, points.count, fit.centers.tolist(), fit.costs.sum(), score, i == best_index)
        for i, (k, fit, score) in enumerate(zip(k_values, fits, scores))
    ]
    return create_local_dataframe(points.rows.sparkSession, rows, schema)
