"""Distributed training of skip-gram word vectors from lemma arrays.

Rare names make a news vocabulary grow with its corpus, and MLlib's Word2Vec loads the whole vocabulary
into every process. This implementation avoids that. The vocabulary is built first, and each pass over the corpus
is split into rounds of bounded size. In a round, each shard trains the words in its own sentences, starting from
the same vectors as the other shards, and Spark then averages each word's updates across shards. Each word is then
stored for the next round that uses it, so a round's cost depends on its own words, not on the total vocabulary size.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    desc,
    explode,
    get,
    lit,
    pmod,
    when,
    xxhash64,
)

from topicloom.models import skipgram
from topicloom.models.arrays import from_matrix, to_matrix
from topicloom.operators.ranking import validate_count, top_per_group
from topicloom.operators.rounds import Agenda, Rounds
from topicloom.operators.similarity import ReferenceVectors
from topicloom.operators.word_tables import LearnedVectors, WordVectors
from topicloom.sources.files import create_local_dataframe
from topicloom.sources.scratch import materialize

SHARDS = 8

# Bounds task memory: this many lemmas, plus two vectors per distinct word (roughly one for every eight lemmas).
LEMMAS_PER_ROUND = 2_000_000

_PASSES_PER_CHECKPOINT = 4

# ``gap`` is the number of rounds until a word's next use, and ``pair`` is its word and context vectors concatenated.
# ``move`` is the update to ``pair`` that one shard computed in a round.
_WORDS_SCHEMA = "lemma string, occurrences bigint, gap int, pair array<float>"
_TRAINED_SCHEMA = f"shard int, count bigint, {_WORDS_SCHEMA}, move array<float>"

# A training step takes its index and the weights learned so far, and returns the rows of the words it updated.
_Step = Callable[[int, DataFrame | None], DataFrame]


def as_word_vectors(model: DataFrame, vector_size: int = 1) -> WordVectors:
    """Wrap a trained model for averaging over documents. ``vector_size`` is used only if the model is empty."""
    return LearnedVectors(model.withColumnRenamed("lemma", "word"), vector_size)


def learn_word_vectors(
    sentences: DataFrame,
    key: Sequence[str],
    vector_size: int = 1,
    min_count: int = 0,
    seed: int = 42,
    passes: int = 2,
    shards: int = SHARDS,
    round_lemmas: int = LEMMAS_PER_ROUND,
) -> DataFrame:
    """Train vectors for lemmas seen at least ``min_count`` times; return ``lemma``, ``occurrences`` and ``vector``.

    ``sentences`` needs a unique key and a ``lemmas`` column, and is read once. High-dimensional vectors need about
    six ``passes``. The ``shards`` synchronize after about ``round_lemmas`` lemmas each, so more text adds rounds
    rather than shards, and the same sentences and settings produce the same model on any cluster.
    """
    if min(vector_size, passes, shards, round_lemmas) < 1:
        raise ValueError(
            "vector_size, passes, shards and round_lemmas must be at least 1"
        )
    corpus = materialize(
        sentences.filter(F.size("lemmas") > 0).select(
            xxhash64(*key).alias("draw"), "lemmas"
        )
    )
    n_lemmas = corpus.select(F.sum(F.size("lemmas"))).first()[0] or 0
    n_rounds = math.ceil(n_lemmas / (shards * round_lemmas))

    with Rounds(corpus, shards, n_rounds) as rounds:
        vocabularies = rounds.filed(_build_shard_vocabularies(rounds, min_count))
        n_steps = passes * len(rounds)

        def run_step(step: int, weights: DataFrame | None) -> DataFrame:
            pass_index, round_index = divmod(step, len(rounds))
            round_vocab = vocabularies.filter(col("round") == round_index)
            # Force a sort-merge join, or Spark would collect the weights to the driver in every step to broadcast them.
            words = (
                round_vocab
                if weights is None
                else round_vocab.join(
                    weights.select("lemma", "pair").hint("merge"), "lemma", "left"
                )
            )
            cogrouped = (
                rounds[round_index]
                .groupBy("shard")
                .cogroup(rounds.dealt(words).groupBy("shard"))
            )
            trained = cogrouped.applyInArrow(
                _make_shard_trainer(
                    vector_size, seed, pass_index, round_index, len(rounds)
                ),
                _TRAINED_SCHEMA,
            )
            return _step_together(trained, shards, stretch=step + 1 < n_steps)

        model = (
            _train_with_full_vocabulary(run_step, n_steps)
            if len(rounds) == 1
            else _train_with_step_vocabularies(run_step, n_steps, corpus.sparkSession)
        )
    return model.select(
        "lemma",
        "occurrences",
        F.slice("pair", 1, vector_size).cast("array<double>").alias("vector"),
    )


def _build_shard_vocabularies(rounds: Rounds, min_count: int) -> DataFrame:
    """Build the vocabulary per round and shard. The ``gap`` to a lemma's next round may wrap into the next pass."""
    exploded = rounds.rows.select("round", "shard", explode("lemmas")).toDF(
        "round", "shard", "lemma"
    )
    lemma_window = Window.partitionBy("lemma")
    gap = lit(1)
    if len(rounds) > 1:
        later_rounds = lemma_window.orderBy(desc("round")).rangeBetween(
            Window.unboundedPreceding, -1
        )
        gap = coalesce(
            F.min("round").over(later_rounds),
            F.min("round").over(lemma_window) + len(rounds),
        ) - col("round")
    counts = exploded.groupBy("round", "shard", "lemma").count()
    totals = counts.withColumns(
        {"occurrences": F.sum("count").over(lemma_window), "gap": gap}
    )
    return totals.filter(col("occurrences") >= min_count)


def _train_with_full_vocabulary(take: _Step, n_steps: int) -> DataFrame:
    """Train the model on the full vocabulary in every step, checkpointing periodically."""
    model = None
    for step in range(n_steps):
        model = take(step, model)
        if step + 1 == n_steps or (step + 1) % _PASSES_PER_CHECKPOINT == 0:
            model = materialize(model)
    return model


def _train_with_step_vocabularies(
    take: _Step, n_steps: int, spark: SparkSession
) -> DataFrame:
    """Train the model, passing each step only the words it uses, read from the steps that last updated them."""
    schedule = Agenda(spark, _WORDS_SCHEMA)
    for step in range(n_steps):
        next_use_step = step + col("gap")
        schedule.put(
            step,
            take(step, schedule.due_at(step)),
            when(next_use_step < n_steps, next_use_step),
        )
    return materialize(schedule.finished(n_steps))


def _make_shard_trainer(
    size: int, seed: int, pass_index: int, number: int, n_rounds: int
) -> Callable[[pa.Table, pa.Table], pa.Table]:
    """Build the function that trains one shard in round ``number``. It is deterministic, so task retries are safe."""

    def train_shard(sentences: pa.Table, words: pa.Table) -> pa.Table:
        lemma_lists = sentences.sort_by("draw")["lemmas"].combine_chunks()
        words = words.sort_by("lemma")
        previous_weights = (
            words["pair"].combine_chunks()
            if "pair" in words.column_names
            else pa.nulls(len(words))
        )
        is_new = previous_weights.is_null().to_numpy(zero_copy_only=False)
        weights = np.empty((len(words), 2 * size), np.float32)
        weights[is_new] = np.tile(
            skipgram.init_vectors(
                words["lemma"].filter(is_new).to_pylist(), size, seed
            ),
            2,
        )
        if not is_new.all():
            weights[~is_new] = to_matrix(previous_weights.drop_null(), 2 * size)
        vectors, contexts = (half.copy() for half in np.hsplit(weights, 2))
        if len(words):
            word_ids = pc.index_in(lemma_lists.flatten(), words["lemma"])
            sentence_ids = (
                lemma_lists.value_parent_indices()
                .filter(word_ids.is_valid())
                .to_numpy()
            )
            rng = np.random.default_rng(
                [seed, pass_index + 1, sentences["shard"][0].as_py(), number]
            )
            progress_range = (number / n_rounds, (number + 1) / n_rounds)
            skipgram.train(
                vectors,
                contexts,
                word_ids.drop_null().to_numpy(),
                sentence_ids,
                rng,
                progress_range,
            )
        updates = from_matrix(np.hstack([vectors, contexts]) - weights)
        word_stats = words.select(["shard", "count", "lemma", "occurrences", "gap"])
        return word_stats.append_column("pair", from_matrix(weights)).append_column(
            "move", updates
        )

    return train_shard


def _step_together(trained: DataFrame, shards: int, stretch: bool) -> DataFrame:
    """Merge and apply a round's per-shard updates, returning one row per word."""

    def apply_updates(rows: pa.Table) -> pa.Table:
        rows = rows.sort_by([("lemma", "ascending"), ("shard", "ascending")])
        width = len(rows["pair"][0])
        word_ids = rows["lemma"].combine_chunks().dictionary_encode().indices.to_numpy()
        weights, updates = (
            to_matrix(rows[name].combine_chunks(), width) for name in ("pair", "move")
        )
        counts = rows["count"].to_numpy()
        first_indices = np.flatnonzero(np.diff(word_ids, prepend=-1))
        merged_updates = skipgram.merge_shard_updates(
            updates, word_ids, counts / np.bincount(word_ids, counts)[word_ids], stretch
        )
        updated_weights = from_matrix(
            weights[first_indices] + merged_updates.astype(np.float32)
        )
        return (
            rows.select(["lemma", "occurrences", "gap"])
            .take(first_indices)
            .append_column("pair", updated_weights)
        )

    with_partition_id = trained.withColumn("share", pmod(F.hash("lemma"), lit(shards)))
    return (
        with_partition_id.repartitionById(shards, "share")
        .groupBy("share")
        .applyInArrow(apply_updates, _WORDS_SCHEMA)
    )


def nearest_words(model: DataFrame, words: int, n_neighbours: int) -> DataFrame:
    """Find the nearest neighbours, by cosine similarity, of the model's ``words`` most frequent lemmas."""
    top_lemmas = (
        model.orderBy(desc("occurrences"), "lemma")
        .limit(validate_count(words))
        .toArrow()
    )
    if not len(top_lemmas):
        return create_local_dataframe(
            model.sparkSession,
            [],
            "lemma string, place int, neighbour string, similarity double",
        )
    candidates = model.select(col("lemma").alias("neighbour"), "vector")
    nearest = ReferenceVectors(top_lemmas["vector"]).closest_rows(
        candidates, validate_count(n_neighbours) + 1, ["neighbour"]
    )
    pairs = nearest.select(
        get(lit(top_lemmas["lemma"].to_pylist()), "anchor").alias("lemma"),
        "neighbour",
        col("score").alias("similarity"),
    ).filter(col("lemma") != col("neighbour"))
    ranked = top_per_group(
        pairs, ["lemma"], [desc("similarity"), "neighbour"], n_neighbours
    )
    return ranked.select("lemma", "place", "neighbour", "similarity")
