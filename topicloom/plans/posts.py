"""Queries on stored posts: the latest-posts snapshot, text preprocessing and feed health."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from topicloom.functions.text import count_links, keep_ascii_letters, strip_links
from topicloom.inputs import Inputs
from topicloom.operators import cleaning, posts
from topicloom.operators.corpus import drop_null_text
from topicloom.sources.tables import TablesLike


def latest_posts(
    spark: SparkSession, data: TablesLike, n: int = posts.POSTS_PER_ACCOUNT
) -> DataFrame:
    """Return the latest ``n`` posts per followed account, the snapshot used by all live queries."""
    inputs = Inputs(spark, data)
    return posts.latest_posts(inputs.posts, inputs.accounts, n).drop("handle")


def strip_post_links(spark: SparkSession, data: TablesLike) -> DataFrame:
    """Strip URLs from every post, then remove everything except ASCII letters and spaces."""
    texts = Inputs(spark, data).post_texts()
    stripped = texts.select(
        "post_id",
        count_links("text").alias("n_links"),
        strip_links("text").alias("without_links"),
    )
    return stripped.withColumn("letters_only", keep_ascii_letters("without_links"))


def post_lemmas(spark: SparkSession, data: TablesLike) -> DataFrame:
    """Clean and lemmatize posts for the clustering pipeline."""
    inputs = Inputs(spark, data)
    return cleaning.post_lemmas(
        drop_null_text(inputs.post_texts(), "text"), inputs.lexicon
    ).select("post_id", "lemmas")


def post_vectors(spark: SparkSession, data: TablesLike) -> DataFrame:
    """Clean each post and average its pretrained word vectors to produce the classifier's input."""
    inputs = Inputs(spark, data)
    vectors = cleaning.post_vectors(
        drop_null_text(inputs.post_texts(), "text"), inputs.lexicon
    )
    return vectors.select("post_id", "n_tokens", "n_known", "vector")


def account_feed_health(spark: SparkSession, data: TablesLike) -> DataFrame:
    """Report feed metrics per followed account to detect inactivity, late arrivals or too few posts for the snapshot."""
    inputs = Inputs(spark, data)
    return posts.feed_health(inputs.posts, inputs.accounts)
