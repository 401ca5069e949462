"""Shared job inputs: source tables, deployed models and commonly used DataFrames."""

from __future__ import annotations

from collections.abc import Callable
from functools import cached_property, partial

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession

from topicloom.models.network import Network
from topicloom.operators import corpus, posts
from topicloom.operators.catalog import Catalog
from topicloom.operators.classification import TextClassifier
from topicloom.operators.cleaning import article_lemmas
from topicloom.operators.clustering import CLUSTER_NAMES, LemmaClusterer
from topicloom.operators.distribution import run_concurrently, repartition_if_small
from topicloom.operators.examples import parse_examples
from topicloom.operators.labeling import TopicMatcher
from topicloom.operators.lexicon import Lexicon
from topicloom.sources.model_store import load_centers, load_cluster_names, load_network
from topicloom.sources.tables import TablesLike, Tables

# Dependencies of each cleaning pipeline, as attribute paths for ``Inputs.load``.
LEMMA_DEPENDENCIES = ("lexicon.lemma_stops", "lexicon.lemmas")
VECTOR_DEPENDENCIES = ("lexicon.vector_stops", "lexicon.word_vectors")


class Inputs:
    """Per-job access to a data folder. Each model is loaded and validated on first use, then cached."""

    def __init__(self, spark: SparkSession, data: TablesLike):
        self.spark = spark
        self.tables = Tables.of(spark, data)

    def load(self, *attributes: str) -> Inputs:
        """Load the named models concurrently, since each mostly waits on one or two small Spark jobs."""
        loaders = []
        for attribute in attributes:
            parent, _, name = attribute.rpartition(".")
            loaders.append(
                partial(getattr, getattr(self, parent) if parent else self, name)
            )
        run_concurrently(self.spark, *loaders)
        return self

    @cached_property
    def posts(self) -> DataFrame:
        return self.tables.read("posts")

    @cached_property
    def accounts(self) -> DataFrame:
        return self.tables.read("accounts")

    @cached_property
    def lexicon(self) -> Lexicon:
        return Lexicon(self.tables.read("lexicon"))

    @cached_property
    def catalog(self) -> Catalog:
        return Catalog.load(self.tables.read("topics"))

    @cached_property
    def matcher(self) -> TopicMatcher:
        return TopicMatcher(self.tables.read("topics"), self.lexicon.encoder)

    @cached_property
    def network(self) -> Network:
        return load_network(self.spark, self.tables.location("model_weights"))

    @cached_property
    def classifier(self) -> TextClassifier:
        self.load("network", "catalog", *VECTOR_DEPENDENCIES)
        return TextClassifier(self.network, self.catalog, self.lexicon)

    @cached_property
    def centers(self) -> np.ndarray:
        return load_centers(self.spark, self.tables.location("model_weights"))

    @cached_property
    def clusterer(self) -> LemmaClusterer:
        self.load("centers", "lexicon.word_vectors", *LEMMA_DEPENDENCIES)
        cluster_names = (
            load_cluster_names(self.spark, self.tables.location("model_weights"))
            or CLUSTER_NAMES
        )
        return LemmaClusterer(self.lexicon.word_vectors, self.centers, cluster_names)

    def articles(self, *extra_cols: str) -> DataFrame:
        """Build the article corpus directly from the news sources."""
        return repartition_if_small(
            corpus.combine_sources(self.tables.news(), extra_cols)
        )

    def lemmatized_articles(self) -> DataFrame:
        """Return the corpus with a ``lemmas`` column."""
        return article_lemmas(
            self._while_loading(self.articles, *LEMMA_DEPENDENCIES), self.lexicon
        )

    def labelled_articles(self) -> DataFrame:
        """Return the corpus with weak labels."""
        articles = self._while_loading(self.articles, "matcher")
        return self.matcher.label(articles)

    def clustered_articles(self) -> DataFrame:
        """Return the corpus with ``lemmas`` and cluster assignments."""
        articles = self._while_loading(self.articles, "clusterer")
        return self.clusterer.assign(article_lemmas(articles, self.lexicon))

    def examples(self) -> DataFrame:
        """Read and parse all training rows."""
        return parse_examples(
            repartition_if_small(self.tables.read("training_rows")), self.catalog
        )

    def post_texts(self) -> DataFrame:
        """Return the ``post_id`` and ``text`` of every post, whether or not its account is followed."""
        return repartition_if_small(
            posts.deduplicate_posts(self.posts, "text"), self.posts
        )

    def followed_posts(self, condition: Column | None = None) -> DataFrame:
        """Return posts from followed accounts, optionally filtered by ``condition``."""
        filtered_posts = (
            self.posts if condition is None else self.posts.filter(condition)
        )
        return repartition_if_small(
            posts.followed_posts(filtered_posts, self.accounts), self.posts
        )

    def snapshot(self) -> DataFrame:
        """Return the latest posts for each followed account."""
        return repartition_if_small(
            posts.latest_posts(self.posts, self.accounts), self.posts
        )

    def classified_posts(self, condition: Column | None = None) -> DataFrame:
        """Return ``followed_posts`` with each post's predicted topic."""
        followed_posts = self._while_loading(
            partial(self.followed_posts, condition), "classifier"
        )
        return self.classifier.classify_posts(followed_posts)

    def classified_snapshot(self) -> DataFrame:
        """Return the ``snapshot`` with each post's predicted topic."""
        snapshot = self._while_loading(self.snapshot, "classifier")
        return self.classifier.classify_posts(snapshot)

    def _while_loading(
        self, build_df: Callable[[], DataFrame], *models: str
    ) -> DataFrame:
        """Build a DataFrame and load models concurrently, so file listing and table sizing do not delay loading."""
        df, _ = run_concurrently(self.spark, build_df, partial(self.load, *models))
        return df
