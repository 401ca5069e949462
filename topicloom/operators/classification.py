"""Apply a trained classifier to vectors, articles and posts."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array_max, array_position, arrow_udf, col

from topicloom.models.arrays import from_matrix, to_matrix
from topicloom.models.network import Network
from topicloom.operators.catalog import Catalog, normalize_topic
from topicloom.operators.cleaning import article_vectors, post_vectors
from topicloom.operators.lexicon import Lexicon


class VectorClassifier:
    """Classifies vectors with a network validated against the input ``width`` and the catalog size."""

    def __init__(
        self, spark: SparkSession, network: Network, catalog: Catalog, width: int
    ):
        network.check_fits(width, len(catalog))
        self.catalog = catalog
        self._layout, self._width = network.layout, width
        self._weights = spark.sparkContext.broadcast(network.weights)

    def _apply(
        self,
        vector_col: str,
        infer_fn: Callable[[Network, np.ndarray], pa.Array],
        schema: str,
    ) -> Column:
        layout = self._layout
        width = self._width
        weights = self._weights

        @arrow_udf(schema)
        def run_network(vectors: pa.Array) -> pa.Array:
            return infer_fn(Network(layout, weights.value), to_matrix(vectors, width))

        # Mark the UDF nondeterministic so Catalyst does not re-evaluate it for a filter on its result.
        return run_network.asNondeterministic()(vector_col)

    def predict(self, df: DataFrame, vector_col: str = "vector") -> DataFrame:
        """Add ``topic_idx`` and ``topic`` for the class with the highest logit. Ties go to the lowest index."""
        topic_idx = self._apply(
            vector_col,
            lambda network, matrix: pa.array(network.predict(matrix), "int32"),
            "int",
        )
        return df.withColumn("topic_idx", topic_idx).withColumn(
            "topic", self.catalog.name_of("topic_idx")
        )

    def score(self, examples: DataFrame, vector_col: str = "features") -> DataFrame:
        """Add all ``logits``, and the highest-scoring class as ``prediction`` and ``predicted_topic``."""
        logits = self._apply(
            vector_col,
            lambda network, matrix: from_matrix(network.logits(matrix)),
            "array<double>",
        )
        return (
            examples.withColumn("logits", logits)
            .withColumn(
                "prediction",
                array_position("logits", array_max("logits")).cast("int") - 1,
            )
            .withColumn("predicted_topic", self.catalog.name_of("prediction"))
        )


class TextClassifier:
    """Cleans text and classifies its mean word vector, with no shuffle if the word tables can be broadcast."""

    def __init__(self, network: Network, catalog: Catalog, lexicon: Lexicon):
        self.catalog, self.lexicon = catalog, lexicon
        self._vectors = VectorClassifier(
            lexicon.table.sparkSession, network, catalog, lexicon.word_vectors.width
        )

    def classify_articles(self, articles: DataFrame) -> DataFrame:
        """Classify the ``article`` column, adding ``topic_idx`` and ``topic``."""
        classified = self._vectors.predict(article_vectors(articles, self.lexicon))
        return classified.select(*articles.columns, "topic_idx", "topic")

    def classify_posts(self, posts: DataFrame) -> DataFrame:
        """Classify the ``text`` column, adding ``topic_idx`` and ``topic``."""
        return self._vectors.predict(post_vectors(posts, self.lexicon)).select(
            *posts.columns, "topic_idx", "topic"
        )


def filter_by_topic(classified: DataFrame, topic: str) -> DataFrame:
    """Return the rows for ``topic`` (case-insensitive). An unknown topic returns no rows."""
    return classified.filter(col("topic") == normalize_topic(topic))
