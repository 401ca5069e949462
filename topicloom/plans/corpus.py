"""Queries that build the corpus and tokenize, lemmatize and embed its articles."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, size

from topicloom.functions.text import join_tokens, split_tokens, tokenize
from topicloom.inputs import Inputs
from topicloom.jobs import corpus as jobs
from topicloom.jobs.clustering import learn_words
from topicloom.operators import corpus
from topicloom.operators.cleaning import article_lemmas
from topicloom.operators.distribution import run_concurrently
from topicloom.sources import stage_folders
from topicloom.sources.deliveries import CORPUS_FOLDER
from topicloom.sources.scratch import create_scratch_folder
from topicloom.sources.stage_folders import ARTICLE_KEY
from topicloom.sources.tables import TablesLike, Tables


def build_corpus(
    spark: SparkSession, data: TablesLike, output: str | None = None
) -> DataFrame:
    """Combine the five news sources into the JSON Lines folder ``corpus`` and read it back."""
    corpus_path = f"{output or create_scratch_folder(spark)}/corpus"
    jobs.combine_sources(spark, data, corpus_path)
    return stage_folders.read_corpus(spark, corpus_path)


def corpus_row_counts(spark: SparkSession, data: TablesLike) -> DataFrame:
    """Count records before and after dropping null articles, per source and in total."""
    return corpus.row_counts(Tables.of(spark, data).news())


def tokenize_articles(spark: SparkSession, data: TablesLike) -> DataFrame:
    """Split every article into word and punctuation tokens."""
    tokens = (
        Inputs(spark, data)
        .articles()
        .select(*ARTICLE_KEY, tokenize("article").alias("tokens"))
    )
    return tokens.withColumn("n_tokens", size("tokens"))


def lemmatize_corpus(
    spark: SparkSession, data: TablesLike, output: str | None = None
) -> DataFrame:
    """Write the ``corpus`` folder, lemmatize it into the ``lemmas`` folder and read the result back."""
    output = output or create_scratch_folder(spark)
    jobs.combine_sources(spark, data, f"{output}/corpus")
    jobs.lemmatize(spark, data, f"{output}/corpus", f"{output}/lemmas")
    return stage_folders.read_lemmas(spark, f"{output}/lemmas")


def reload_lemma_folder(
    spark: SparkSession, data: TablesLike, output: str | None = None
) -> DataFrame:
    """Round-trip the lemmas through comma-separated text, flagging the rows that come back ``intact``."""
    lemmas_path = f"{output or create_scratch_folder(spark)}/lemmas"
    stage_folders.write_lemmas(Inputs(spark, data).lemmatized_articles(), lemmas_path)
    reloaded = stage_folders.read_lemmas(spark, lemmas_path).withColumn(
        "tokens", split_tokens("lemma_text")
    )
    return reloaded.select(
        *ARTICLE_KEY, "tokens", (col("tokens") == col("lemmas")).alias("intact")
    )


def preview_cleaning(
    spark: SparkSession, data: TablesLike, offset: int = 1000, n: int = 5
) -> DataFrame:
    """Show a slice of the corpus with raw and cleaned text side by side; only the slice is cleaned."""
    inputs = Inputs(spark, data)
    cleaned = article_lemmas(
        corpus.corpus_slice(corpus.combine_sources(inputs.tables.news()), offset, n),
        inputs.lexicon,
    )
    return cleaned.select(
        "position", *ARTICLE_KEY, "article", join_tokens("lemmas").alias("lemma_text")
    )


def embed_corpus(
    spark: SparkSession, data: TablesLike, output: str | None = None
) -> DataFrame:
    """Write the ``corpus`` folder, then write each article's mean pretrained word vector to ``features``."""
    output = output or create_scratch_folder(spark)
    jobs.combine_sources(spark, data, f"{output}/corpus")
    return jobs.embed(spark, data, f"{output}/corpus", f"{output}/features")


def prepare_corpus_folder(
    spark: SparkSession,
    data: TablesLike,
    articles: str | None = None,
    output: str | None = None,
) -> DataFrame:
    """Assign keys to a folder of raw articles (the archived corpus by default) and run the pipeline stages on it.

    Overwrites ``corpus``, ``lemmas``, ``features``, ``word_model`` and ``quarantine``, and returns the first
    three joined by file path and line number.
    """
    output, input_path = output or create_scratch_folder(spark), articles or Tables.of(
        spark, data
    ).landed_folder(CORPUS_FOLDER)
    corpus_path, lemmas_path, features_path = (
        f"{output}/{name}" for name in ("corpus", "lemmas", "features")
    )
    jobs.number_articles(spark, input_path, corpus_path, f"{output}/quarantine")
    jobs.lemmatize(spark, data, corpus_path, lemmas_path)
    run_concurrently(
        spark,
        lambda: jobs.embed(spark, data, corpus_path, features_path),
        lambda: learn_words(spark, lemmas_path, f"{output}/word_model"),
    )
    return (
        stage_folders.read_corpus(spark, corpus_path)
        .join(stage_folders.read_lemmas(spark, lemmas_path), list(ARTICLE_KEY))
        .join(
            stage_folders.read_feature_vectors(spark, features_path), list(ARTICLE_KEY)
        )
        .select(
            col("source").alias("path"),
            col("record_id").alias("line_no"),
            "article",
            "lemmas",
            "vector",
        )
    )
