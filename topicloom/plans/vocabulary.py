"""Corpus vocabulary queries: vocabulary size, frequent lemmas and out-of-vocabulary words."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from topicloom.inputs import Inputs
from topicloom.operators import vocabulary
from topicloom.operators.cleaning import content_tokens, post_lemmas
from topicloom.sources.tables import TablesLike


def lemma_vocabulary(spark: SparkSession, data: TablesLike) -> DataFrame:
    """List every lemma with its frequencies, to choose a minimum count for word-vector training."""
    inputs = Inputs(spark, data)
    return vocabulary.lemma_frequencies(
        inputs.lemmatized_articles(), inputs.lexicon.words_with_vector
    )


def vector_coverage(spark: SparkSession, data: TablesLike) -> DataFrame:
    """Measure pretrained word-vector coverage of the cleaned text for each source."""
    inputs = Inputs(spark, data)
    return vocabulary.vocabulary_coverage(
        content_tokens(inputs.articles(), inputs.lexicon),
        inputs.lexicon.words_with_vector,
    )


def unknown_post_words(
    spark: SparkSession, data: TablesLike, n: int = 100
) -> DataFrame:
    """List the most frequent out-of-vocabulary lemmas in posts from followed accounts.

    These lemmas do not occur in the corpus, so they have no learned vectors.
    """
    inputs = Inputs(spark, data)
    posts = post_lemmas(inputs.followed_posts(), inputs.lexicon)
    return vocabulary.unknown_lemmas(posts, inputs.lemmatized_articles(), n)


def approx_vocabulary_size(spark: SparkSession, data: TablesLike) -> DataFrame:
    """Estimate the distinct lemma count per source and overall, to size a word-vector model before training it."""
    return vocabulary.estimate_vocabulary_sizes(
        Inputs(spark, data).lemmatized_articles()
    )


def approx_frequent_lemmas(
    spark: SparkSession, data: TablesLike, min_share: float = 0.001
) -> DataFrame:
    """Find high-frequency lemmas in the corpus as stop word candidates."""
    return vocabulary.frequent_lemmas(
        Inputs(spark, data).lemmatized_articles(), min_share
    )
