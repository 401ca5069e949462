"""Assign vectors to cluster centers and summarize the clusters."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    concat,
    count,
    desc,
    get,
    lit,
    raise_error,
    row_number,
)

from topicloom.functions.numbers import percent_of_group
from topicloom.models.arrays import squared_lengths, to_matrix
from topicloom.models.centers import find_nearest_centers
from topicloom.operators.corpus import corpus_order
from topicloom.operators.ranking import top_per_group, with_row_numbers
from topicloom.operators.word_tables import WordVectors

# Manually assigned names of the production clusters, indexed by cluster ID.
CLUSTER_NAMES = (
    "pop culture",
    "finance",
    "politics",
    "breaking news",
    "sports/entertainment",
)


def assign_clusters(df: DataFrame, centers: np.ndarray) -> DataFrame:
    """Add the ``cluster`` and ``squared_distance`` of the center nearest to ``vector``. Ties go to the lowest ID."""

    @arrow_udf("cluster int, squared_distance double")
    def nearest_center(vectors: pa.Array) -> pa.Array:
        matrix = to_matrix(vectors, centers.shape[1])
        clusters = find_nearest_centers(matrix @ centers.T, centers).astype(np.int32)
        squared_distances = squared_lengths(matrix - centers[clusters])
        return pa.StructArray.from_arrays(
            [clusters, squared_distances], ["cluster", "squared_distance"]
        )

    # Mark the UDF nondeterministic so Catalyst does not re-evaluate it for a filter on its result.
    assigned = df.withColumn("_nearest", nearest_center.asNondeterministic()("vector"))
    return assigned.select("*", "_nearest.*").drop("_nearest")


def name_clusters(df: DataFrame, names: Sequence[str] = CLUSTER_NAMES) -> DataFrame:
    """Add ``cluster_name``; a cluster without a name fails the job."""
    missing_error = raise_error(
        concat(lit("there is no name for cluster "), col("cluster").cast("string"))
    )
    return df.withColumn(
        "cluster_name", coalesce(get(lit(list(names)), "cluster"), missing_error)
    )


class LemmaClusterer:
    """Assigns documents to named clusters. The word vectors and centers must have the same dimension."""

    def __init__(
        self,
        vectors: WordVectors,
        centers: np.ndarray,
        names: Sequence[str] = CLUSTER_NAMES,
    ):
        if centers.ndim != 2 or centers.shape[1] != vectors.width:
            raise ValueError(
                f"centres of shape {centers.shape} do not fit word vectors of {vectors.width} numbers"
            )
        self.vectors = vectors
        self.centers = centers
        self.names = names

    def assign(self, documents: DataFrame) -> DataFrame:
        """Add the mean ``vector`` of ``lemmas``, its ``cluster``, ``squared_distance`` and ``cluster_name``."""
        return name_clusters(
            assign_clusters(self.vectors.average(documents, "lemmas"), self.centers),
            self.names,
        )


def histogram(posts: DataFrame) -> DataFrame:
    """Count posts per cluster name as ``n_posts``, with the rank by descending count as ``place``."""
    counts = posts.groupBy("cluster_name").agg(count("*").alias("n_posts"))
    return with_row_numbers(counts, [-col("n_posts"), "cluster_name"])


def filter_by_cluster(df: DataFrame, cluster: int) -> DataFrame:
    """Return the rows assigned to ``cluster``."""
    return df.filter(col("cluster") == cluster)


def first_articles_per_cluster(articles: DataFrame, n: int) -> DataFrame:
    """Return the first ``n`` articles of each cluster in corpus order."""
    first_articles = top_per_group(articles, ["cluster"], corpus_order(), n)
    return first_articles.select("cluster", "place", "source", "record_id", "article")


def cluster_topic_distribution(articles: DataFrame) -> DataFrame:
    """Return each cluster's topic distribution and flag its most frequent topic, breaking ties by catalog order."""
    counts = articles.groupBy("cluster", "topic_idx", "topic").agg(
        count("*").alias("n_articles")
    )
    rank = row_number().over(
        Window.partitionBy("cluster").orderBy(desc("n_articles"), "topic_idx")
    )
    percent = percent_of_group("n_articles", "cluster")
    return counts.select(
        "cluster",
        "topic",
        "n_articles",
        percent.alias("percent"),
        (rank == 1).alias("is_leading"),
    )
