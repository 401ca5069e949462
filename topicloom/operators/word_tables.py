"""Token lookups against word tables.

A table within the size limit is broadcast and applied to Arrow batches, which avoids a shuffle. A larger one
is written as a bucketed table once per job, after which only the rows that documents need are shuffled. For
large vector tables, the most frequent words in the first batch of documents are still broadcast, and a small
batch reads only the row groups that contain its remaining words.
The join path requires a batch DataFrame, so streaming queries must use it inside ``foreachBatch``.
"""

from __future__ import annotations

import math
import threading
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
from pyspark import Broadcast
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    array_contains,
    array_except,
    array_max,
    array_min,
    array_size,
    arrow_udf,
    bool_and,
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    desc_nulls_last,
    explode,
    get,
    greatest,
    length,
    lit,
    monotonically_increasing_id,
    octet_length,
    pmod,
    posexplode,
    sort_array,
    struct,
    transform,
    xxhash64,
    zeroifnull,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from topicloom.functions.text import remove_stopwords
from topicloom.models.arrays import (
    count_per_list,
    from_matrix,
    list_lengths,
    to_list_array,
    squared_lengths,
    to_matrix,
)
from topicloom.models.batches import MeanBatch
from topicloom.operators.distribution import (
    collect_if_small,
    join_salted,
    max_broadcast_bytes,
    max_broadcast_rows,
)
from topicloom.operators.points import Points
from topicloom.sources.filesystem import Location, open_in_task
from topicloom.sources.scratch import (
    materialize_bucketed,
    materialize,
    create_scratch_folder,
)

_MAX_LITERAL_WORDS = 2_000

# Longer words are excluded from the broadcast part of a table, to bound its size.
_MAX_COMMON_WORD_BYTES = 64

# Target size of a word table bucket, and the worst-case size of a document block (when all its words are rare).
_BUCKET_BYTES = _BLOCK_BYTES = 128 * 2**20

# Use a shuffled hash join for up to this many lookups per bucket, to avoid sorting the bucket.
_MAX_HASHED_REQUESTS = 1_000_000

# Vectors of at least this size are stored in small row groups, each with a Bloom filter on the word hashes.
_MIN_FILTERED_VECTOR_BYTES = 256
_WORDS_PER_ROW_GROUP = 512
_BLOOM_FILTER_OPTIONS = {
    "parquet.block.row.count.limit": _WORDS_PER_ROW_GROUP,
    "parquet.enable.dictionary": False,
    "parquet.bloom.filter.enabled#_hash": True,
    "parquet.bloom.filter.expected.ndv#_hash": _WORDS_PER_ROW_GROUP,
    # Each filter is probed with every word in a batch, and one false positive forces a read of the row group.
    "parquet.bloom.filter.fpp#_hash": 1e-9,
}

# Limits for predicate pushdown: the words pushed down to a scan, and the tokens scanned to collect them.
# A batch with more tokens would read most row groups anyway.
_MAX_NAMED_WORDS = 20_000
_MAX_NAMING_TOKENS = 10_000_000


def _with_row_ids(documents: DataFrame) -> DataFrame:
    """Add a unique ``_row`` ID, materialized before use so that a task retry cannot assign different IDs."""
    if documents.isStreaming:
        raise ValueError(
            "word tables that are too large to broadcast are looked up batch by batch, in foreachBatch"
        )
    return materialize(documents.withColumn("_row", monotonically_increasing_id()))


class _BucketedWordTable:
    """A table of ``size`` bytes, bucketed by ``word`` so that lookups never shuffle it.

    If ``filtered`` is set, small lookups also use Bloom filters to skip row groups with no matching word.
    """

    def __init__(self, table: DataFrame, size: int, filtered: bool = False):
        self._n_buckets = max(
            math.ceil(size / _BUCKET_BYTES),
            table.sparkSession.sparkContext.defaultParallelism,
        )
        self._filtered = filtered
        rows, options = (
            (table.withColumn("_hash", xxhash64("word")), _BLOOM_FILTER_OPTIONS)
            if filtered
            else (table, {})
        )
        self._rows = materialize_bucketed(rows, "word", self._n_buckets, **options)

    def answer(self, requests: DataFrame, max_requests: int) -> DataFrame:
        """Inner join ``requests`` to the table on ``word``. ``max_requests`` is an upper bound on their row count."""
        rows = (
            self._named_in(requests)
            if self._filtered and max_requests <= _MAX_NAMING_TOKENS
            else self._rows
        )
        strategy = (
            "shuffle_hash"
            if max_requests <= _MAX_HASHED_REQUESTS * self._n_buckets
            else "merge"
        )
        return rows.drop("_hash").join(requests.hint(strategy), "word")

    def _named_in(self, requests: DataFrame) -> DataFrame:
        """Filter the table to the hashes of the requested words, or return all rows if there are too many."""
        hashes = collect_if_small(
            requests.select(xxhash64("word")).distinct(), _MAX_NAMED_WORDS
        )
        if hashes is None:
            return self._rows
        # A SQL string sends the list to the JVM in one call instead of one call per word.
        return self._rows.where(
            f"_hash in ({', '.join(f'{value}L' for value in hashes[0].to_pylist()) or 'null'})"
        )


def _count_tokens(documents: DataFrame, tokens_col: str, extra_each: int = 0) -> int:
    return (
        documents.select(
            F.sum(zeroifnull(array_size(tokens_col)) + extra_each)
        ).first()[0]
        or 0
    )


class WordMap:
    """Rewrites tokens using a lookup table of unique ``word`` to ``replacement``; a null one deletes the token."""

    def __init__(self, table: DataFrame):
        self.table = table
        collected = collect_if_small(table, max_broadcast_rows(table.sparkSession))
        self._shared = (
            None
            if collected is None
            else table.sparkSession.sparkContext.broadcast(collected)
        )

    def rewrite(self, documents: DataFrame, tokens_col: str) -> DataFrame:
        """Apply the mapping once to each token in ``tokens_col``."""
        if self._shared is None:
            return self._rewrite_by_join(documents, tokens_col)
        broadcast = self._shared

        @arrow_udf("array<string>")
        def rewrite_tokens(token_lists: pa.Array) -> pa.Array:
            words = token_lists.flatten()
            indices = pc.index_in(words, broadcast.value["word"])
            words = pc.if_else(
                indices.is_valid(),
                broadcast.value["replacement"].combine_chunks().take(indices),
                words,
            )
            return to_list_array(
                words.drop_null(),
                count_per_list(token_lists, words.is_valid()),
                token_lists.is_null(),
            )

        return documents.withColumn(tokens_col, rewrite_tokens(tokens_col))

    @cached_property
    def _stored(self) -> _BucketedWordTable:
        size = self.table.select(
            F.sum(octet_length(concat_ws(" ", "word", "replacement")))
        ).first()[0]
        return _BucketedWordTable(self.table, size or 0)

    def _rewrite_by_join(self, documents: DataFrame, tokens_col: str) -> DataFrame:
        edit = struct("position", col("replacement").alias("token"))
        with_ids = _with_row_ids(documents)
        words = with_ids.select(
            "_row", posexplode(tokens_col).alias("position", "word")
        )
        replacements = self._stored.answer(
            words.select("word").distinct(), _count_tokens(with_ids, tokens_col)
        )
        matches = join_salted(words, replacements, "word", "inner")
        with_edits = with_ids.join(
            matches.groupBy("_row").agg(collect_list(edit).alias("_edits")),
            "_row",
            "left",
        )
        unchanged = transform(
            array_except(
                transform(tokens_col, lambda _, position: position), "_edits.position"
            ),
            lambda position: struct(
                position.alias("position"), get(tokens_col, position).alias("token")
            ),
        )
        rewritten = array_compact(sort_array(concat(unchanged, "_edits"))["token"])
        return with_edits.withColumn(tokens_col, coalesce(rewritten, tokens_col)).drop(
            "_row", "_edits"
        )


class WordSet:
    """Removes the tokens listed in a table's ``word`` column. A short list is inlined as a literal."""

    def __init__(self, table: DataFrame):
        collected = collect_if_small(
            table.select("word"),
            min(_MAX_LITERAL_WORDS, max_broadcast_rows(table.sparkSession)),
        )
        self._words = None if collected is None else collected["word"].to_pylist()
        self._deletions = table.select(
            "word", lit(None).cast("string").alias("replacement")
        )

    @cached_property
    def _map(self) -> WordMap:
        return WordMap(self._deletions)

    def remove(self, documents: DataFrame, tokens_col: str) -> DataFrame:
        """Remove exact matches of the listed words from ``tokens_col``."""
        if self._words is None:
            return self._map.rewrite(documents, tokens_col)
        return documents.withColumn(
            tokens_col, remove_stopwords(tokens_col, self._words)
        )


def _token_indices(tokens: pa.Array, words: pa.Array) -> pa.Array:
    """Return each token's index in ``words``, or null if it is not found."""
    return to_list_array(pc.index_in(tokens.flatten(), words), list_lengths(tokens))


def _words_and_matrix(rows: pa.Table, width: int) -> dict[str, pa.Array | np.ndarray]:
    return {
        "words": rows["word"].combine_chunks(),
        "matrix": to_matrix(rows["vector"].combine_chunks(), width),
    }


class WordVectors:
    """Averages word vectors from a lookup table of unique ``word`` to ``vector``.

    ``default_width`` is the dimension of the zero vectors returned when the table has no vectors.
    """

    def __init__(self, table: DataFrame, default_width: int = 1):
        self.table = table.select("word", "vector").where(col("vector").isNotNull())
        element_bytes = 4 if dict(self.table.dtypes)["vector"] == "array<float>" else 8
        # Spark orders NaN above every number, so the min and max are enough to detect non-finite values.
        max_abs = greatest(array_max("vector"), -array_min("vector"))
        min_width, max_width, size, all_finite = self.table.select(
            F.min(F.size("vector")),
            F.max(F.size("vector")),
            F.sum(octet_length("word") + element_bytes * F.size("vector")),
            bool_and(
                (max_abs < math.inf) & array_contains("vector", math.inf).isNotNull()
            ),
        ).first()
        if min_width != max_width:
            raise ValueError(
                f"word vectors must be equally wide, but have {min_width} to {max_width} numbers"
            )
        if all_finite is False:
            raise ValueError("word vectors must hold finite numbers")
        self.width: int = max_width or default_width
        broadcast_limit = max_broadcast_bytes(table.sparkSession)
        self._size, self._entry_bytes = (
            size or 0,
            _MAX_COMMON_WORD_BYTES + element_bytes * self.width,
        )
        self._n_common = broadcast_limit // self._entry_bytes
        self._shared = (
            self._broadcast(self.table) if self._size <= broadcast_limit else None
        )
        self._parts: tuple[Broadcast, _BucketedWordTable] | None = None
        self._splitting = threading.Lock()

    def _broadcast(self, rows: DataFrame) -> Broadcast:
        return rows.sparkSession.sparkContext.broadcast(
            _words_and_matrix(rows.toArrow(), self.width)
        )

    def _words_of(self, broadcast: Broadcast) -> DataFrame:
        return self.table.sparkSession.createDataFrame(
            pa.table({"word": broadcast.value["words"]})
        )

    def average(self, documents: DataFrame, tokens_col: str) -> DataFrame:
        """Add ``n_known`` and ``vector``, the double-precision mean of the word vectors for ``tokens_col``.

        Out-of-vocabulary tokens add nothing but count in the denominator; a document with no tokens gets zeros.
        Spark fuses this UDF with a model applied directly after it, so the vectors stay in the worker.
        """
        if self._shared is None:
            return self._average_in_two_parts(documents, tokens_col)
        broadcast = self._shared

        @arrow_udf("int")
        def count_known(token_lists: pa.Array) -> pa.Array:
            return pa.array(
                count_per_list(
                    token_lists,
                    pc.is_in(token_lists.flatten(), broadcast.value["words"]),
                )
            )

        @arrow_udf("array<double>")
        def mean_vector(token_lists: pa.Array) -> pa.Array:
            return from_matrix(
                MeanBatch(
                    _token_indices(token_lists, broadcast.value["words"]),
                    broadcast.value["matrix"],
                ).vectors()
            )

        return documents.withColumns(
            {"n_known": count_known(tokens_col), "vector": mean_vector(tokens_col)}
        )

    def points(self, documents: DataFrame, tokens_col: str) -> Points:
        """Return the mean vectors as ``Points`` for an iterative fit.

        A document's word indices take far less memory than its mean vector, so they are cached
        instead, along with the mean's squared norm.
        """
        if self._shared is None:
            return Points.of_vectors(self.average(documents, tokens_col), self.width)
        broadcast = self._shared

        @arrow_udf("words array<int>, squared_length double")
        def encode(token_lists: pa.Array) -> pa.Array:
            indices = _token_indices(token_lists, broadcast.value["words"])
            squared_norms = squared_lengths(
                MeanBatch(indices, broadcast.value["matrix"]).vectors()
            )
            return pa.StructArray.from_arrays(
                [indices, squared_norms], ["words", "squared_length"]
            )

        def decode(points: pa.StructArray) -> MeanBatch:
            return MeanBatch(
                points.field("words"),
                broadcast.value["matrix"],
                points.field("squared_length").to_numpy(),
            )

        return Points(
            documents.select(encode(tokens_col).alias("point")), self.width, decode
        )

    def _split_by_use(
        self, documents: DataFrame, tokens_col: str
    ) -> tuple[Broadcast, _BucketedWordTable]:
        """Split the table into broadcast common words and bucketed rare words. This affects only shuffle volume.

        Spare broadcast capacity goes to the shortest words not in ``documents``, which tend to be the most frequent.
        """
        word_counts = (
            documents.select(explode(tokens_col).alias("word")).groupBy("word").count()
        )
        short_words = self.table.where(
            octet_length("word") <= _MAX_COMMON_WORD_BYTES
        ).select("word")
        ranked = short_words.join(word_counts, "word", "left").orderBy(
            desc_nulls_last("count"), length("word"), "word"
        )
        broadcast = self._broadcast(
            self.table.join(
                F.broadcast(ranked.limit(self._n_common)), "word", "left_semi"
            )
        )
        common_words = self._words_of(broadcast)
        use_bloom_filter = (
            self._entry_bytes - _MAX_COMMON_WORD_BYTES >= _MIN_FILTERED_VECTOR_BYTES
        )
        return broadcast, _BucketedWordTable(
            self.table.join(F.broadcast(common_words), "word", "left_anti"),
            self._size,
            use_bloom_filter,
        )

    def _average_in_two_parts(self, documents: DataFrame, tokens_col: str) -> DataFrame:
        """Average vectors by hash-partitioning documents into bounded blocks, each cogrouped with its rare vectors.

        Lookups are deduplicated per block, so no word is a hot key, even if it has become frequent since the split.
        """
        with_ids = _with_row_ids(documents.drop("n_known", "vector"))
        width = self.width
        with self._splitting:
            self._parts = self._parts or self._split_by_use(with_ids, tokens_col)
        broadcast, bucketed = self._parts

        @arrow_udf("array<string>")
        def select_rare_tokens(token_lists: pa.Array) -> pa.Array:
            is_rare = pc.invert(
                pc.is_in(token_lists.flatten(), broadcast.value["words"])
            )
            return to_list_array(
                token_lists.flatten().filter(is_rare),
                count_per_list(token_lists, is_rare),
            )

        # Budget two extra vectors per document for its mean.
        n_entries = _count_tokens(with_ids, tokens_col, extra_each=2)
        parallelism = documents.sparkSession.sparkContext.defaultParallelism
        n_blocks = max(
            math.ceil(n_entries * self._entry_bytes / _BLOCK_BYTES), parallelism
        )
        blocks = with_ids.withColumn(
            "_block", pmod(F.hash("_row"), lit(n_blocks))
        ).drop("_row")
        requests = (
            blocks.select("_block", explode(select_rare_tokens(tokens_col)))
            .distinct()
            .toDF("_asker", "word")
        )
        rare_vectors = bucketed.answer(requests, n_entries)

        document_cols = blocks.columns[:-1]
        schema = StructType(
            [
                *blocks.schema[:-1],
                *StructType.fromDDL("n_known int, vector array<double>"),
            ]
        )
        arrow_schema = to_arrow_schema(schema)

        def average_block(rows: pa.Table, rare: pa.Table) -> pa.Table:
            token_lists = rows[tokens_col].combine_chunks()
            common_indices = pc.index_in(
                token_lists.flatten().unique(), broadcast.value["words"]
            ).drop_null()
            words = pa.concat_arrays(
                [
                    broadcast.value["words"].take(common_indices),
                    rare["word"].combine_chunks(),
                ]
            )
            vectors = [
                broadcast.value["matrix"][common_indices.to_numpy()],
                to_matrix(rare["vector"].combine_chunks(), width),
            ]
            indices = _token_indices(token_lists, words)
            n_known = count_per_list(indices, indices.flatten().is_valid())
            means = from_matrix(MeanBatch(indices, np.vstack(vectors)).vectors())
            return pa.table(
                [*rows.select(document_cols).columns, n_known, means],
                schema=arrow_schema,
            )

        def group_by_block(block_col: str, rows: DataFrame) -> GroupedData:
            return rows.repartitionById(n_blocks, block_col).groupBy(block_col)

        return (
            group_by_block("_block", blocks)
            .cogroup(group_by_block("_asker", rare_vectors))
            .applyInArrow(average_block, schema)
        )


class _LazyVectorLoader:
    """Loads ``words`` and ``matrix`` from a Parquet folder the first time a worker accesses either."""

    def __init__(self, path: str, uri: str, width: int):
        self.path = path
        self._uri = uri
        self._width = width

    def __getitem__(self, part: str) -> pa.Array | np.ndarray:
        return self._loaded[part]

    @cached_property
    def _loaded(self) -> dict[str, pa.Array | np.ndarray]:
        filesystem, path = open_in_task(self._uri)
        return _words_and_matrix(
            pq.read_table(path, filesystem=filesystem, use_threads=False), self._width
        )


class LearnedVectors(WordVectors):
    """Word vectors whose table grows with the corpus and is therefore never collected to the driver.

    Tasks write the vectors that all workers need to shared storage, and only the folder path is broadcast.
    """

    def _broadcast(self, rows: DataFrame) -> Broadcast:
        spark = rows.sparkSession
        folder = f"{create_scratch_folder(rows.sparkSession)}/vectors"
        # Arrow may not support the session's configured compression codec.
        rows.write.parquet(folder, compression="snappy")
        return spark.sparkContext.broadcast(
            _LazyVectorLoader(folder, Location(spark, folder).uri, self.width)
        )

    def _words_of(self, broadcast: Broadcast) -> DataFrame:
        return self.table.sparkSession.read.schema("word string").parquet(
            broadcast.value.path
        )
