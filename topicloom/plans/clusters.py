"""Queries on the deployed clusters: assignments, topics and quality metrics."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from topicloom.inputs import Inputs
from topicloom.operators import clustering, kmeans
from topicloom.operators.cleaning import post_lemmas
from topicloom.operators.points import Points
from topicloom.operators.vocabulary import top_lemmas_by_document_frequency
from topicloom.sources.files import create_local_dataframe
from topicloom.sources.model_store import save_centers, save_cluster_names
from topicloom.sources.scratch import create_scratch_folder
from topicloom.sources.stage_folders import ARTICLE_KEY
from topicloom.sources.tables import TablesLike


def _article_points(inputs: Inputs) -> Points:
    return inputs.lexicon.word_vectors.points(inputs.lemmatized_articles(), "lemmas")


def cluster_latest_posts(spark: SparkSession, data: TablesLike) -> DataFrame:
    """Assign the ten latest posts of each followed account to named clusters."""
    inputs = Inputs(spark, data)
    clustered = inputs.clusterer.assign(post_lemmas(inputs.snapshot(), inputs.lexicon))
    return clustered.select(
        "post_id", "account_id", "lemmas", "cluster", "cluster_name"
    )


def cluster_histogram(spark: SparkSession, data: TablesLike) -> DataFrame:
    """Count the latest posts in each named cluster."""
    return clustering.histogram(cluster_latest_posts(spark, data))


def assign_article_clusters(spark: SparkSession, data: TablesLike) -> DataFrame:
    """Assign every article to its nearest stored cluster center."""
    return (
        Inputs(spark, data)
        .clustered_articles()
        .select(*ARTICLE_KEY, "cluster", "squared_distance")
    )


def cluster_samples(
    spark: SparkSession, data: TablesLike, n: int = 10, cluster: int | None = None
) -> DataFrame:
    """Return the first ``n`` articles of each cluster, or only of ``cluster``, for manual labelling."""
    articles = Inputs(spark, data).clustered_articles()
    return clustering.first_articles_per_cluster(
        (
            articles
            if cluster is None
            else clustering.filter_by_cluster(articles, cluster)
        ),
        n,
    )


def cluster_top_lemmas(spark: SparkSession, data: TablesLike, n: int = 20) -> DataFrame:
    """Return each cluster's top ``n`` lemmas by document frequency."""
    top_lemmas = top_lemmas_by_document_frequency(
        Inputs(spark, data).clustered_articles(), "cluster", n
    )
    return top_lemmas.select(
        "cluster", "place", "lemma", col("n_documents").alias("n_articles"), "lift"
    )


def cluster_topic_mix(spark: SparkSession, data: TablesLike) -> DataFrame:
    """Compare clusters with weak topic labels: each cluster's topic distribution and the name it suggests."""
    inputs = Inputs(spark, data).load("matcher", "clusterer")
    return clustering.cluster_topic_distribution(
        inputs.matcher.label(inputs.clustered_articles().select("cluster", "article"))
    )


def cluster_quality(spark: SparkSession, data: TablesLike) -> DataFrame:
    """Measure the cohesion and separation of the stored clusters in two passes over the corpus."""
    inputs = Inputs(spark, data)
    centers = inputs.clusterer.centers
    with _article_points(inputs) as points:
        return kmeans.quality(points, centers)


def refine_clusters(
    spark: SparkSession,
    data: TablesLike,
    iterations: int = 10,
    output: str | None = None,
) -> DataFrame:
    """Refit the stored centers to the corpus, preserving cluster IDs and names, and save them to ``centers``."""
    inputs = Inputs(spark, data)
    model_path = f"{output or create_scratch_folder(spark)}/centers"
    clusterer = inputs.clusterer
    with _article_points(inputs) as points:
        (fit,) = kmeans.refine_centers(points, [clusterer.centers], iterations)
    save_centers(spark, fit.centers, model_path)
    save_cluster_names(spark, clusterer.names, model_path)
    rows = zip(range(len(fit.centers)), fit.centers, fit.sizes, fit.costs)
    return create_local_dataframe(
        spark, rows, "cluster int, center array<double>, n_articles bigint, cost double"
    )


def cluster_k_sweep(
    spark: SparkSession,
    data: TablesLike,
    min_k: int = 2,
    max_k: int = 10,
    seed: int = 1,
) -> DataFrame:
    """Compute the cost and silhouette score for each k, to help choose the number of clusters."""
    if not 1 <= min_k <= max_k:
        raise ValueError(
            f"k must run from at least 1 upwards, not from {min_k} to {max_k}"
        )
    with _article_points(Inputs(spark, data)) as points:
        return kmeans.sweep_k(points, range(min_k, max_k + 1), seed=seed)
