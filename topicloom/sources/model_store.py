"""Save and load models: classifier weights, cluster centres and learned word vectors."""

from __future__ import annotations

import json
import math
from collections.abc import Mapping, Sequence

import numpy as np
import pyarrow as pa
from pyspark.ml.clustering import KMeansModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, size, when

from topicloom.models.network import TENSOR_NAMES, Network
from topicloom.sources.files import create_local_dataframe
from topicloom.sources.filesystem import Location
from topicloom.sources.tables import SCHEMAS

CENTERS_TENSOR = "kmeans.centers"

# Tensors are sent to every task, so larger ones are rejected without being collected to the driver.
MAX_TENSOR_SIZE = 2**23

_NAMES_FILE = "_cluster_names.json"


def save_tensors(
    spark: SparkSession, tensors: Mapping[str, np.ndarray], path: str
) -> None:
    """Overwrite ``path`` with a table of float32 tensors in the ``model_weights`` schema."""
    rows = [
        (name, list(values.shape), values.ravel().astype(np.float32))
        for name, values in tensors.items()
    ]
    create_local_dataframe(spark, rows, SCHEMAS["model_weights"]).coalesce(
        1
    ).write.mode("overwrite").parquet(path)


def load_tensors(
    spark: SparkSession, path: str, names: Sequence[str]
) -> dict[str, np.ndarray]:
    """Load the named tensors from a weight table. Each must appear once, be finite and match its declared shape."""
    arrow_table = (
        spark.read.schema(SCHEMAS["model_weights"])
        .parquet(path)
        .filter(col("tensor").isin(*names))
        .withColumn("weights", when(size("weights") <= MAX_TENSOR_SIZE, col("weights")))
        .limit(len(names) + 1)
        .toArrow()
    )
    found = arrow_table["tensor"].to_pylist()
    if sorted(found) != sorted(names):
        raise ValueError(
            f"{path} must hold each of the tensors {list(names)} once, but holds {found}"
        )
    shapes = arrow_table["shape"].to_pylist()
    return {
        name: _reshape_tensor(name, shape, values)
        for name, shape, values in zip(found, shapes, arrow_table["weights"])
    }


def _reshape_tensor(name: str, shape: list[int], values: pa.ListScalar) -> np.ndarray:
    if not values.is_valid:
        raise ValueError(
            f"the tensor {name} is null or has more than {MAX_TENSOR_SIZE} numbers"
        )
    weights = values.values.to_numpy(zero_copy_only=False).astype(np.float64)
    if not shape or len(weights) != math.prod(shape) or not np.isfinite(weights).all():
        raise ValueError(
            f"the tensor {name} does not hold the finite numbers of its shape {shape}"
        )
    return weights.reshape(shape)


def save_network(spark: SparkSession, network: Network, path: str) -> None:
    """Overwrite ``path`` with a classifier's weights."""
    save_tensors(spark, network.tensors, path)


def load_network(spark: SparkSession, path: str) -> Network:
    """Load a saved classifier with float64 weights."""
    return Network.from_tensors(load_tensors(spark, path, TENSOR_NAMES))


def publish_network(spark: SparkSession, network: Network, path: str) -> Network:
    """Save a classifier and return the reloaded copy after verifying that its weights match."""
    save_network(spark, network, path)
    saved = load_network(spark, path)
    if not np.array_equal(saved.weights, network.weights.astype(np.float32)):
        raise OSError(f"{path} does not hold the weights that were just saved there")
    return saved


def publish_kmeans(model: KMeansModel, path: str) -> KMeansModel:
    """Save an MLlib k-means model and return the reloaded copy after verifying that its centres match."""
    model.write().overwrite().save(path)
    saved = KMeansModel.load(path)
    if not np.array_equal(saved.clusterCenters(), model.clusterCenters()):
        raise OSError(f"{path} does not hold the centres that were just saved there")
    return saved


def save_centers(spark: SparkSession, centers: np.ndarray, path: str) -> None:
    """Overwrite ``path`` with cluster centres."""
    save_tensors(spark, {CENTERS_TENSOR: centers}, path)


def load_centers(spark: SparkSession, path: str) -> np.ndarray:
    """Load cluster centres, one per row, from a weight table or a saved MLlib k-means model."""
    if _is_mllib_model(spark, path):
        return np.array(KMeansModel.load(path).clusterCenters())
    return load_tensors(spark, path, [CENTERS_TENSOR])[CENTERS_TENSOR]


def save_cluster_names(
    spark: SparkSession, names: Sequence[str], model_path: str
) -> None:
    """Save cluster names inside the model's folder, because cluster ids are not stable across fits."""
    Location(spark, f"{model_path}/{_NAMES_FILE}").write_text(json.dumps(list(names)))


def load_cluster_names(spark: SparkSession, model_path: str) -> list[str] | None:
    """Return the cluster names saved with a model, or None if there are none."""
    names_file = Location(spark, f"{model_path}/{_NAMES_FILE}")
    return json.loads(names_file.read_text()) if names_file.exists() else None


def load_word_model(spark: SparkSession, path: str) -> DataFrame:
    """Load learned word vectors, keeping them in a DataFrame because the vocabulary grows with the corpus.

    Saved MLlib Word2Vec models are also supported; their ``occurrences`` column is null.
    """
    if _is_mllib_model(spark, path):
        return spark.read.parquet(f"{path}/data").select(
            col("word").alias("lemma"),
            lit(None).cast("bigint").alias("occurrences"),
            col("vector").cast("array<double>"),
        )
    return spark.read.schema(
        "lemma string, occurrences bigint, vector array<double>"
    ).parquet(path)


def _is_mllib_model(spark: SparkSession, path: str) -> bool:
    return Location(spark, f"{path}/metadata").exists()
