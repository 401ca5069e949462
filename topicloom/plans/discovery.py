"""Unsupervised training of word vectors and clusters on the corpus, without pretrained vectors."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast, count

from topicloom.inputs import Inputs
from topicloom.jobs import clustering as jobs
from topicloom.jobs.tracks import clustering_track
from topicloom.operators import kmeans, word2vec
from topicloom.operators.vocabulary import top_lemmas_by_document_frequency
from topicloom.sources import stage_folders
from topicloom.sources.files import write_table
from topicloom.sources.model_store import load_word_model, publish_kmeans
from topicloom.sources.scratch import materialize, create_scratch_folder
from topicloom.sources.stage_folders import ARTICLE_KEY
from topicloom.sources.tables import TablesLike


def train_word_vectors(
    spark: SparkSession,
    data: TablesLike,
    vector_size: int = 1,
    min_count: int = 0,
    seed: int = 42,
    passes: int = 2,
    shards: int = word2vec.SHARDS,
    round_lemmas: int = word2vec.LEMMAS_PER_ROUND,
    output: str | None = None,
) -> DataFrame:
    """Write the ``lemmas`` folder, train a vector per lemma, save the model to ``word_model`` and load it back."""
    output = output or create_scratch_folder(spark)
    stage_folders.write_lemmas(
        Inputs(spark, data).lemmatized_articles(), f"{output}/lemmas"
    )
    training_params = (vector_size, min_count, seed, passes, shards, round_lemmas)
    jobs.learn_words(
        spark, f"{output}/lemmas", f"{output}/word_model", *training_params
    )
    return load_word_model(spark, f"{output}/word_model")


def generate_article_vectors(
    spark: SparkSession, data: TablesLike, output: str | None = None
) -> DataFrame:
    """Train word vectors, write each article's mean vector to the ``vectors`` folder and read it back."""
    output = output or create_scratch_folder(spark)
    train_word_vectors(spark, data, output=output)
    jobs.vectorize(
        spark, f"{output}/lemmas", f"{output}/word_model", f"{output}/vectors"
    )
    return stage_folders.read_learned_vectors(spark, f"{output}/vectors")


def train_clusters(
    spark: SparkSession, data: TablesLike, k: int = 5, output: str | None = None
) -> DataFrame:
    """Fit k-means on the learned article vectors, save it to ``cluster_model`` and assign each article a cluster."""
    output = output or create_scratch_folder(spark)
    vectors = generate_article_vectors(spark, data, output)
    model = jobs.fit_clusters(spark, f"{output}/vectors", f"{output}/cluster_model", k)
    centers = broadcast(kmeans.centers_table(spark, model.clusterCenters()))
    assigned = kmeans.apply_kmeans(vectors, model).join(centers, "cluster", "left")
    return assigned.select(*ARTICLE_KEY, "vector", "cluster", "center")


def run_clustering_track(
    spark: SparkSession,
    data: TablesLike,
    vector_size: int = 1,
    min_count: int = 0,
    output: str | None = None,
) -> DataFrame:
    """Run the restartable pipeline that trains both models on news and assigns the latest posts to named clusters."""
    return clustering_track(
        spark, data, output or create_scratch_folder(spark), vector_size, min_count
    )


def learned_word_neighbours(
    spark: SparkSession,
    data: TablesLike,
    words: int = 200,
    neighbours: int = 5,
    vector_size: int = 16,
    min_count: int = 5,
    passes: int = 6,
    shards: int = word2vec.SHARDS,
    round_lemmas: int = word2vec.LEMMAS_PER_ROUND,
    output: str | None = None,
) -> DataFrame:
    """Train higher-dimensional word vectors and list the most frequent lemmas' nearest neighbours for evaluation."""
    model = train_word_vectors(
        spark,
        data,
        vector_size,
        min_count,
        passes=passes,
        shards=shards,
        round_lemmas=round_lemmas,
        output=output,
    )
    return word2vec.nearest_words(model, words, neighbours)


def discover_topics(
    spark: SparkSession,
    data: TablesLike,
    k: int = 5,
    vector_size: int = 16,
    min_count: int = 5,
    passes: int = 6,
    shards: int = word2vec.SHARDS,
    round_lemmas: int = word2vec.LEMMAS_PER_ROUND,
    output: str | None = None,
) -> DataFrame:
    """Cluster articles into topics, using word vectors with enough dimensions to separate them.

    Saves ``word_model`` and ``cluster_model``, and writes ``cluster_sizes`` and ``cluster_lemmas`` for labelling.
    """
    output = output or create_scratch_folder(spark)
    model = train_word_vectors(
        spark,
        data,
        vector_size,
        min_count,
        passes=passes,
        shards=shards,
        round_lemmas=round_lemmas,
        output=output,
    )
    lemmas = stage_folders.read_lemmas(spark, f"{output}/lemmas")
    vectors = word2vec.as_word_vectors(model, vector_size).average(lemmas, "lemmas")
    vectors = materialize(vectors.select(*ARTICLE_KEY, "lemmas", "vector"))

    articles = kmeans.apply_kmeans(
        vectors,
        publish_kmeans(kmeans.fit_kmeans(vectors, k), f"{output}/cluster_model"),
    )
    write_table(
        articles.groupBy("cluster").agg(count("*").alias("n_articles")),
        f"{output}/cluster_sizes",
    )
    write_table(
        top_lemmas_by_document_frequency(articles, "cluster", 20),
        f"{output}/cluster_lemmas",
    )
    return articles.drop("lemmas")
