"""Zero-shot weak labelling: assign each text the topic whose name has the most similar embedding."""

from __future__ import annotations

import hashlib

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_if,
    percentile_approx,
    posexplode,
    when,
)

from topicloom.functions.numbers import percent_of_group
from topicloom.operators.catalog import Catalog, collect_topics
from topicloom.operators.encoders import SentenceEncoder
from topicloom.operators.similarity import DECIMALS, ReferenceVectors

# Accuracy for percentile_approx: the relative rank error within a topic is at most 1 / accuracy.
_QUANTILE_ACCURACY = 2_000


class TopicMatcher:
    """Match texts to catalog topics using a sentence encoder and its embeddings of the topic names."""

    def __init__(self, topics: DataFrame, encoder: SentenceEncoder):
        encoded = collect_topics(
            encoder.encode(topics, "topic").select("topic_idx", "topic", "vector")
        )
        self.encoder = encoder
        self.catalog = Catalog(tuple(encoded["topic"].to_pylist()))
        self.names = ReferenceVectors(encoded["vector"])

    def fingerprint(self) -> str:
        """Return a short hash of the catalog and encoder, which together determine the labels."""
        return hashlib.sha256(
            repr((self.catalog.names, self.encoder.fingerprint())).encode()
        ).hexdigest()[:16]

    def label(
        self, documents: DataFrame, text_col: Column | str = "article"
    ) -> DataFrame:
        """Add ``topic_idx``, ``topic``, ``score``, ``runner_up``, ``margin`` and the encoder's output columns.

        No score threshold is applied, and ties go to the lowest topic index. A text with no in-vocabulary
        words has a zero vector, so it gets the first topic and no runner-up.
        """
        matched = self.encoder.encode(documents, text_col).withColumn(
            "_match", self.names.best_two("vector")
        )
        match = col("_match")
        return matched.withColumns(
            {
                "topic_idx": match.best,
                "topic": self.catalog.name_of(match.best),
                "score": match.best_score,
                "runner_up": when(~match.is_zero, self.catalog.name_of(match.second)),
                "margin": F.round(
                    F.abs(match.best_score - match.second_score), DECIMALS
                ),
            }
        ).drop("_match")

    def similarities(
        self, documents: DataFrame, text_col: Column | str = "article"
    ) -> DataFrame:
        """Return one row per document and ``topic_idx``, with their cosine similarity as ``score``."""
        scored = self.encoder.encode(documents, text_col).withColumn(
            "_scores", self.names.scores("vector")
        )
        return scored.select(
            *documents.columns, posexplode("_scores").alias("topic_idx", "score")
        )

    def closest_articles(self, articles: DataFrame, n: int) -> DataFrame:
        """Return the ``n`` most similar articles for each ``topic``, regardless of their assigned label."""
        closest = self.names.closest_rows(
            self.encoder.encode(articles, "article"), n, ["source", "record_id"]
        )
        return closest.withColumn("topic", self.catalog.name_of("anchor"))


def label_distribution(labelled: DataFrame) -> DataFrame:
    """Summarise class balance and confidence per source.

    ``n_blind`` counts articles with no in-vocabulary words, which are labelled by the tie-break alone.
    """
    counts = labelled.groupBy("source", "topic").agg(
        count("*").alias("n_articles"),
        avg("score").alias("mean_score"),
        count_if(col("n_known") == 0).alias("n_blind"),
    )
    share = percent_of_group("n_articles", "source")
    return counts.select(
        "source", "topic", "n_articles", share.alias("percent"), "mean_score", "n_blind"
    )


def competing_topics(labelled: DataFrame) -> DataFrame:
    """Return the article count, mean margin and tie count per topic and runner-up, excluding zero vectors."""
    return (
        labelled.filter(col("runner_up").isNotNull())
        .groupBy("topic", "runner_up")
        .agg(
            count("*").alias("n_articles"),
            avg("margin").alias("mean_margin"),
            count_if(col("margin") == 0).alias("n_tied"),
        )
    )


def score_quantiles(labelled: DataFrame) -> DataFrame:
    """Estimate the 10th, 50th and 90th score percentiles per topic, using mergeable sketches to avoid a sort."""
    quantiles = percentile_approx("score", [0.1, 0.5, 0.9], _QUANTILE_ACCURACY)
    summary = labelled.groupBy("topic").agg(
        count("*").alias("n_articles"), quantiles.alias("quantiles")
    )
    quantile_cols = [
        col("quantiles")[i].alias(name) for i, name in enumerate(("p10", "p50", "p90"))
    ]
    return summary.select("topic", "n_articles", *quantile_cols)


def count_topic_transitions(
    articles: DataFrame, old: TopicMatcher, new: TopicMatcher
) -> DataFrame:
    """Count articles per pair of old and new catalog topics. Both matchers must share ``old``'s encoder."""
    matches = old.encoder.encode(articles, "article").select(
        old.names.best_in_both(new.names, "vector").alias("best")
    )
    return matches.groupBy(
        old.catalog.name_of("best.here").alias("old_topic"),
        col("best.there").alias("new_topic_idx"),
        new.catalog.name_of("best.there").alias("new_topic"),
    ).agg(count("*").alias("n_articles"))
