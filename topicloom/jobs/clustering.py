"""Clustering stages: train word vectors on lemmas, fit k-means and assign posts to named clusters."""

from __future__ import annotations

import logging

from pyspark.ml.clustering import KMeansModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import size

from topicloom.inputs import Inputs
from topicloom.operators import kmeans, word2vec
from topicloom.operators.cleaning import post_lemmas
from topicloom.operators.clustering import CLUSTER_NAMES, LemmaClusterer
from topicloom.sources import model_store, stage_folders
from topicloom.sources.files import write_json_lines, write_table
from topicloom.sources.stage_folders import ARTICLE_KEY
from topicloom.sources.tables import TablesLike

log = logging.getLogger(__name__)


def learn_words(
    spark: SparkSession,
    lemmas: str,
    model: str,
    vector_size: int = 1,
    min_count: int = 0,
    seed: int = 42,
    passes: int = 2,
    shards: int = word2vec.SHARDS,
    round_lemmas: int = word2vec.LEMMAS_PER_ROUND,
) -> None:
    """Train word vectors on a lemma folder and save them, overwriting any existing model."""
    sentences = stage_folders.read_lemmas(spark, lemmas)
    hyperparams = (vector_size, min_count, seed, passes, shards, round_lemmas)
    write_table(
        word2vec.learn_word_vectors(sentences, ARTICLE_KEY, *hyperparams), model
    )


def vectorize(spark: SparkSession, lemmas: str, model: str, output: str) -> None:
    """Write the mean word vector of each article in a lemma folder, overwriting ``output``."""
    word_vectors = word2vec.as_word_vectors(model_store.load_word_model(spark, model))
    vectors = word_vectors.average(stage_folders.read_lemmas(spark, lemmas), "lemmas")
    write_json_lines(
        vectors.select(*ARTICLE_KEY, size("lemmas").alias("n_lemmas"), "vector"), output
    )


def fit_clusters(
    spark: SparkSession,
    vectors: str,
    model: str,
    k: int = 5,
    max_iterations: int = 10,
    seed: int = 1,
) -> KMeansModel:
    """Fit k-means on a vector folder, log the centroids and save the model, overwriting any existing one."""
    kmeans_model = kmeans.fit_kmeans(
        stage_folders.read_learned_vectors(spark, vectors), k, max_iterations, seed
    )
    for cluster_id, center in enumerate(kmeans_model.clusterCenters()):
        log.info("centre of cluster %d: %s", cluster_id, center)
    return model_store.publish_kmeans(kmeans_model, model)


def cluster_snapshot(
    spark: SparkSession, data: TablesLike, word_model: str, cluster_model: str
) -> DataFrame:
    """Assign the latest posts from followed accounts to named clusters using saved word and cluster models."""
    inputs = Inputs(spark, data)
    centers = model_store.load_centers(spark, cluster_model)
    clusterer = LemmaClusterer(
        word2vec.as_word_vectors(
            model_store.load_word_model(spark, word_model), centers.shape[1]
        ),
        centers,
        model_store.load_cluster_names(spark, cluster_model) or CLUSTER_NAMES,
    )
    clustered_posts = clusterer.assign(post_lemmas(inputs.snapshot(), inputs.lexicon))
    return clustered_posts.select(
        "post_id", "lemmas", "vector", "cluster", "cluster_name"
    )
