"""Interpolated modified Kneser-Ney language model (Chen and Goodman, 1998) and perplexity scoring.

Spark counts the words, then the highest-order n-grams, and derives each lower order from the one above it.
Counts are partitioned by the hash of the full n-gram and pre-aggregated before the shuffle, so no word becomes
a hot key. No pruning is applied. Each counting task writes one shard of sorted hashes, and the shards are merged
into a few files; scoring memory-maps those files and needs no shuffle.
"""

from __future__ import annotations

import json
import math
import uuid
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import asdict, dataclass
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import SparkFiles
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, octet_length

from topicloom.llm.buffers import (
    StringBuffer,
    hash_rows,
    lower_ascii,
    run_start_mask,
    mix64,
    split_batches,
    split_words,
)
from topicloom.llm.frames import (
    ensure_min_parallelism,
    null_to_empty,
    get_shuffle_partitions,
)
from topicloom.llm.hash_arrays import MappedTable, Shards, merge_shards, shard_file
from topicloom.llm.parcels import BLOB_SCHEMA, Exchange
from topicloom.sources.filesystem import Location, open_in_task
from topicloom.sources.scratch import create_scratch_folder

# Bytes of training text per shard, and therefore per counting task.
SHARD_BYTES = 6 * 2**20

_COUNT_BATCH_BYTES = 6 * 2**20
_SCORE_BATCH_BYTES = 2 * 2**20

_START, _END, _UNKNOWN, _FIRST_WORD = range(4)

# Statistics stored alongside the count of each lower-order n-gram: the total count of its continuations,
# and the number of continuations with a count of one, two, and three or more.
_CONTEXT_STATS = ("total", "once", "twice", "more")

# Discounts used when an order has too few rare n-grams to estimate them.
_FALLBACK_DISCOUNTS = (0.5, 1.0, 1.5)


@dataclass(frozen=True)
class _NgramTable:
    """Sharded table holding the vocabulary (``length`` 0) or the n-grams of a given ``length``."""

    uri: str
    n_shards: int
    length: int
    values: tuple[str, ...]

    @property
    def exchange(self) -> Exchange:
        word_cols = tuple(f"word{i}" for i in range(self.length))
        return Exchange(
            word_cols + self.values if word_cols else ("hash", "count"), self.n_shards
        )

    def address(self, words: Sequence[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
        """Return the shard id and hash of each n-gram (given as word id columns) or word (given as a hash)."""
        hashes = hash_rows(words) if self.length else words[0].view(np.uint64)
        return mix64(hashes) % np.uint64(self.n_shards), hashes

    def addressed(
        self, words: Sequence[np.ndarray], values: Sequence[np.ndarray]
    ) -> tuple[np.ndarray, pa.Table]:
        return self.address(words)[0], pa.table(
            [*words, *values], names=self.exchange.columns
        )

    def finish(self, spark: SparkSession) -> None:
        """Merge and distribute the written shards so they can be memory-mapped."""
        merge_shards(spark, self.uri, self.n_shards)
        self.distribute(spark)

    def distribute(self, spark: SparkSession) -> None:
        """Copy remote files to each executor, since only local files can be memory-mapped."""
        if not self.uri.startswith("file:"):
            spark.sparkContext.addFile(self.uri, recursive=True)

    def mapped(self) -> MappedTable:
        is_mounted = self.uri.startswith("file:")
        folder = (
            open_in_task(self.uri)[1]
            if is_mounted
            else SparkFiles.get(self.uri.rpartition("/")[2])
        )
        return MappedTable(folder, self.n_shards, len(self.values))


class _Tokens(NamedTuple):
    """Token ids and training counts for a batch of texts, each padded with start tokens and an end token."""

    ids: np.ndarray
    counts: np.ndarray
    # Positions of the predicted tokens (all except start tokens), and each text's offsets into those positions.
    places: np.ndarray
    offsets: np.ndarray


@dataclass(frozen=True)
class NgramModel:
    """A fitted n-gram model. Texts are ASCII-lowercased, split on ASCII whitespace and terminated by an end token."""

    uri: str
    name: str
    order: int
    n_shards: int
    n_texts: int
    # For the vocabulary, then each order: total count, number of entries, and number of entries with counts 1 to 4.
    summaries: list[list[int]]

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> NgramModel:
        """Load the model most recently saved to ``folder``."""
        metadata = json.loads(Location(spark, f"{folder}/model.json").read_text())
        model = cls(**metadata | {"uri": Location(spark, folder).uri})
        for table in model.tables:
            table.distribute(spark)
        return model

    @property
    def n_tokens(self) -> int:
        """Number of training tokens, including end tokens."""
        return self.summaries[0][0] + self.n_texts

    @property
    def vocabulary_size(self) -> int:
        """Number of distinct training tokens, including the end token."""
        return self.summaries[0][1] + (self.n_texts > 0)

    @property
    def tables(self) -> list[_NgramTable]:
        def make_table(length: int) -> _NgramTable:
            values = (
                ("count", "id")
                if length == 0
                else ("count",) if length == self.order else ("count", *_CONTEXT_STATS)
            )
            n_shards = self.n_shards if length > 1 else math.ceil(self.n_shards / 2)
            return _NgramTable(
                f"{self.uri}/{self.name}-{length}", n_shards, length, values
            )

        return [make_table(length) for length in range(self.order + 1)]

    def discounts(self, length: int) -> tuple[float, ...]:
        """Return the discounts for n-grams of the given length with counts of one, two, and three or more."""
        count_freqs = self.summaries[length][2:]
        if all(count_freqs):
            scale = count_freqs[0] / (count_freqs[0] + 2 * count_freqs[1])
            estimates = tuple(
                k - (k + 1) * scale * count_freqs[k] / count_freqs[k - 1]
                for k in (1, 2, 3)
            )
            if min(estimates) > 0:
                return estimates
        return _FALLBACK_DISCOUNTS

    def score(
        self, docs: DataFrame, id_col: str = "doc_id", text_col: str = "text"
    ) -> DataFrame:
        """Return the id, ``n_tokens``, ``n_known``, ``base_score``, ``score`` and ``perplexity`` of each input row.

        ``score`` is the log10 probability of the whole text; ``base_score`` is the same under a unigram model
        with add-0.5 smoothing. Known tokens were seen in training; all out-of-vocabulary words map to one token.
        Null text is treated as empty, so only its end token is scored. Duplicate rows and null ids are scored
        normally. Other columns are ignored, and empty input returns no rows.
        """
        texts = ensure_min_parallelism(
            docs.select(col(id_col).alias("id"), null_to_empty(text_col).alias("text"))
        )
        schema = f"id {texts.dtypes[0][1]}, n_tokens bigint, n_known bigint, base_score double, score double"
        scored = texts.mapInArrow(partial(_score, self), schema).withColumnRenamed(
            "id", id_col
        )
        return scored.withColumn(
            "perplexity", F.pow(10.0, -col("score") / col("n_tokens"))
        )


def fit_ngram_model(
    docs: DataFrame,
    order: int = 3,
    folder: str | None = None,
    shard_bytes: int = SHARD_BYTES,
    text_col: str = "text",
) -> NgramModel:
    """Count all n-grams up to ``order`` and save the model to ``folder``, or to scratch space by default.

    Null text is treated as empty, and duplicate rows are each counted. A model fitted on empty input contains
    only the unknown token and assigns probability one to every text.
    """
    if order < 1:
        raise ValueError("the order must be positive")
    spark = docs.sparkSession
    folder = folder or create_scratch_folder(spark)
    texts = docs.select(null_to_empty(text_col).alias("text"))
    n_texts, n_bytes = texts.agg(count("*"), F.sum(octet_length("text"))).first()
    n_shards = max(
        math.ceil((n_bytes or 0) / shard_bytes), get_shuffle_partitions(spark)
    )
    model = NgramModel(
        Location(spark, folder).uri,
        uuid.uuid4().hex,
        order,
        n_shards,
        n_texts,
        summaries=[],
    )
    tables = model.tables
    texts = ensure_min_parallelism(texts)
    for length in range(order + 1):
        Location(spark, f"{folder}/{model.name}-{length}").make_folder()

    _write_table(
        texts.mapInArrow(partial(_count_words, tables[0]), BLOB_SCHEMA), tables, 0
    ).count()
    tables[0].finish(spark)
    blobs = texts.mapInArrow(partial(_count_ngrams, tables), BLOB_SCHEMA)
    for length in range(order, 0, -1):
        blobs = _write_table(blobs, tables, length)
    blobs.count()
    for table in tables[1:]:
        table.finish(spark)

    shard_stats = spark.range(n_shards).mapInArrow(
        partial(_summarize, tables), "length int, figures array<bigint>"
    )
    totals = shard_stats.groupBy("length").agg(
        array(*(F.sum(col("figures")[i]) for i in range(6)))
    )
    model.summaries.extend(stats for _, stats in sorted(totals.collect()))
    Location(spark, f"{folder}/model.json").write_text(json.dumps(asdict(model)))
    return model


def _hash_words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    words, offsets = split_words(lower_ascii(StringBuffer.of(texts)))
    return words.hashes(), offsets


def _tokenize(
    texts: pa.Array, vocabulary: _NgramTable, mapped_vocabulary: MappedTable, order: int
) -> _Tokens:
    hashes, offsets = _hash_words(texts)
    words = pa.array(hashes).dictionary_encode()
    word_counts, word_ids = mapped_vocabulary.look_up(
        *vocabulary.address([words.dictionary.to_numpy()])
    )
    text_indices = np.arange(len(offsets))
    word_positions = np.arange(len(hashes)) + np.repeat(
        text_indices[1:] * order - 1, np.diff(offsets)
    )
    ids = np.full(len(hashes) + len(texts) * order, _START)
    counts = np.zeros_like(ids)
    ids[word_positions] = np.where(word_counts > 0, word_ids, _UNKNOWN)[words.indices]
    counts[word_positions] = word_counts[words.indices]
    ids[(offsets + text_indices * order)[1:] - 1] = _END
    return _Tokens(ids, counts, np.flatnonzero(ids != _START), offsets + text_indices)


def _sum_by_ngram(
    words: Sequence[np.ndarray], values: Sequence[np.ndarray]
) -> tuple[list[np.ndarray], list[np.ndarray]]:
    """Return the distinct n-grams, sorted by first word, and the sums of their values."""
    id_bits = np.uint64(int(words[0].max(initial=1)).bit_length())
    keys = (
        words[0].view(np.uint64) << (np.uint64(64) - id_bits)
        | hash_rows(words[1:]) >> id_bits
    )
    order = np.argsort(keys)
    keys, words = keys[order], [column[order] for column in words]
    is_run_start = run_start_mask(*words)
    if (is_collision := is_run_start & ~run_start_mask(keys)).any():
        # Hash collisions can interleave different n-grams, so re-sort the few affected rows by their words.
        tied_indices = np.flatnonzero(np.isin(keys, keys[is_collision]))
        sorted_indices = tied_indices[
            np.lexsort(
                [*(column[tied_indices] for column in words), keys[tied_indices]]
            )
        ]
        for column in (order, *words):
            column[tied_indices] = column[sorted_indices]
        is_run_start = run_start_mask(*words)
    starts = np.flatnonzero(is_run_start)
    ends = np.append(starts, len(order))[1:] - 1
    return [column[starts] for column in words], [
        np.diff(np.cumsum(column[order])[ends], prepend=0) for column in values
    ]


def _count_words(
    vocabulary: _NgramTable, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in split_batches(batches, _COUNT_BATCH_BYTES):
        hashes, counts = np.unique(
            _hash_words(batch["text"])[0].view(np.int64), return_counts=True
        )
        yield from vocabulary.exchange.send(
            [vocabulary.addressed([hashes], [counts])]
        ).to_batches()


def _count_ngrams(
    tables: list[_NgramTable], batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    vocabulary = tables[0].mapped()
    max_order_table = tables[-1]
    for batch in split_batches(batches, _COUNT_BATCH_BYTES):
        tokens = _tokenize(batch["text"], tables[0], vocabulary, max_order_table.length)
        ngrams = [
            tokens.ids[tokens.places - lag]
            for lag in reversed(range(max_order_table.length))
        ]
        partial_counts = max_order_table.addressed(
            *_sum_by_ngram(ngrams, [np.ones_like(tokens.places)])
        )
        yield from max_order_table.exchange.send([partial_counts]).to_batches()


def _write_table(blobs: DataFrame, tables: list[_NgramTable], length: int) -> DataFrame:
    """Aggregate partial counts, write the table's shards, and return the blobs for the next lower order."""
    table = tables[length]
    lower_table = tables[length - 1]

    def write_shard(group: pa.Table) -> pa.Table:
        shard = group["bucket"][0].as_py()
        columns = [
            column.to_numpy() for column in table.exchange.receive(group).columns
        ]
        words, values = (
            _sum_by_ngram(columns[:length], columns[length:])
            if length
            else _assign_word_ids(*columns, table, shard)
        )
        del columns
        key_type = np.uint32 if length else np.uint64
        Shards.build(table.address(words)[1], np.stack(values), key_type).write(
            shard_file(table.uri, shard)
        )
        return lower_table.exchange.send(
            _lower_order_counts(words, values[0], lower_table) if length > 1 else []
        )

    return table.exchange.deliver(blobs, every_bucket=True).applyInArrow(
        write_shard, BLOB_SCHEMA
    )


def _assign_word_ids(
    hashes: np.ndarray, counts: np.ndarray, table: _NgramTable, shard: int
) -> tuple[list, list]:
    """Return a shard's distinct words with their counts and ids. Frequent words get small ids, which compress well."""
    unique_hashes, inverse = np.unique(hashes, return_inverse=True)
    totals = np.bincount(inverse, counts).astype(np.int64)
    ranks = np.argsort(np.argsort(-totals, kind="stable"))
    return [unique_hashes], [totals, _FIRST_WORD + ranks * table.n_shards + shard]


def _lower_order_counts(
    words: list[np.ndarray], counts: np.ndarray, lower_table: _NgramTable
) -> Iterator[tuple[np.ndarray, pa.Table]]:
    """Yield partial suffix continuation counts and context statistics from distinct n-grams."""
    words, counts = [column[counts > 0] for column in words], counts[counts > 0]
    # A suffix counts its distinct preceding words. One at the start of a text has none, so it keeps its raw count.
    suffixes, (suffix_counts,) = _sum_by_ngram(
        words[1:], [np.where(words[1] == _START, counts, 1)]
    )
    yield lower_table.addressed(
        suffixes, [suffix_counts, *[np.zeros_like(suffix_counts)] * len(_CONTEXT_STATS)]
    )
    contexts, context_stats = _sum_by_ngram(
        words[:-1], [counts, counts == 1, counts == 2, counts > 2]
    )
    yield lower_table.addressed(contexts, [np.zeros_like(contexts[0]), *context_stats])


def _summarize(
    tables: list[_NgramTable], batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    stats = np.zeros((len(tables), 6), np.int64)
    mapped_tables = [table.mapped() for table in tables]
    for shard in (shard for batch in batches for shard in batch["id"].to_pylist()):
        for table in (table for table in tables if shard < table.n_shards):
            values, frequencies = mapped_tables[table.length].value_counts(shard)
            counts = values[:, 0].astype(np.int64)
            stats[table.length] += (
                np.stack([counts, counts > 0, *(counts == k for k in (1, 2, 3, 4))])
                @ frequencies
            )
    yield pa.record_batch(
        {"length": np.arange(len(tables), dtype=np.int32), "figures": stats.tolist()}
    )


def _score(
    model: NgramModel, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    tables = model.tables
    mapped_tables = [table.mapped() for table in tables]
    total, n_entries, n_once, n_twice, *_ = model.summaries[1]
    for batch in split_batches(batches, _SCORE_BATCH_BYTES):
        ids, counts, positions, offsets = _tokenize(
            batch["text"], tables[0], mapped_tables[0], model.order
        )
        probabilities = np.full(len(positions), 1 / (model.vocabulary_size + 1))
        context_stats = np.array(
            [[total], [n_once], [n_twice], [n_entries - n_once - n_twice]]
        )
        for length in range(1, model.order + 1):
            ngrams = [np.roll(ids, lag) for lag in reversed(range(length))]
            ngram_stats = mapped_tables[length].look_up(*tables[length].address(ngrams))
            probabilities = _interpolate(
                ngram_stats[0, positions],
                context_stats,
                model.discounts(length),
                probabilities,
            )
            context_stats = ngram_stats[1:, positions - 1]

        counts = np.where(ids == _END, model.n_texts, counts)[positions]
        unigram_probs = (counts + 0.5) / (
            model.n_tokens + 0.5 * (model.vocabulary_size + 1)
        )
        sum_per_text = partial(np.add.reduceat, indices=offsets[:-1])
        yield pa.record_batch(
            {
                "id": batch["id"],
                "n_tokens": np.diff(offsets),
                "n_known": sum_per_text(np.sign(counts)),
                "base_score": sum_per_text(np.log10(unigram_probs)),
                "score": sum_per_text(np.log10(probabilities)),
            }
        )


def _interpolate(
    counts: np.ndarray,
    context_stats: np.ndarray,
    discounts: Sequence[float],
    lower_probs: np.ndarray,
) -> np.ndarray:
    """Interpolate discounted counts with lower-order probabilities, backing off fully for unseen contexts."""
    totals = context_stats[0]
    discount_mass = sum(
        discount * n for discount, n in zip(discounts, context_stats[1:])
    )
    discounted_counts = counts - np.array([0.0, *discounts])[np.minimum(counts, 3)]
    return np.where(
        totals > 0,
        (discounted_counts + discount_mass * lower_probs) / np.maximum(totals, 1),
        lower_probs,
    )
