"""Store a tokenized corpus in Parquet, with a layout optimized for selective reads of tokens or metadata.

Texts are range-partitioned and sorted by id into shards (the only shuffle), and each task encodes and writes one shard.
Each row is a document, with an ``ids`` list column and narrow position columns. The position columns are sorted, so
row group statistics and page indexes prune a filter on them to a few pages, and the offset index locates the matching
pages of ids. Token offsets are relative to the shard. The manifest, written last, records each shard's global start
offset, so texts do not have to be encoded before they are partitioned.
"""

from __future__ import annotations

import json
import math
import zlib
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from functools import partial
from itertools import accumulate, pairwise
from typing import Literal, NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import Broadcast, TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    asc_nulls_last,
    col,
    greatest,
    least,
    lit,
    spark_partition_id,
    struct,
    xxhash64,
)
from pyspark.sql.types import StructType

from topicloom.llm.buffers import lengths_to_offsets, split_batches
from topicloom.llm.frames import (
    AliasedFrame,
    long_array,
    null_to_empty,
    get_shuffle_partitions,
)
from topicloom.llm.tokenizing import (
    TEXT_BATCH_BYTES,
    encode_documents,
    broadcast_tokenizer,
)
from topicloom.sources.files import estimate_scan_bytes
from topicloom.sources.filesystem import Location

_LOCATION_SCHEMA = "doc_id bigint, shard int, first_token bigint, end_token bigint"
_IDS_COLUMN = "ids.list.element"
_MANIFEST = "manifest.json"


@dataclass(frozen=True)
class FileLayout:
    """Parquet sizing and encoding options. None of them affect the data that is read back.

    Dictionary encoding uses a bit width based on the number of distinct ids in the row group. Delta encoding needs no
    dictionary and suits vocabularies ordered by frequency. Smaller pages allow finer pruning but increase file size.
    ``shard_bytes`` caps the average input size per file.
    """

    encoding: Literal["dictionary", "delta"] = "dictionary"
    row_group_bytes: int = 16 * 2**20
    page_bytes: int = 256 * 2**10
    page_rows: int = 256
    shard_bytes: int = 512 * 2**20
    compression: str = "zstd"

    def __post_init__(self) -> None:
        if self.encoding not in ("dictionary", "delta"):
            raise ValueError('the encoding must be "dictionary" or "delta"')
        if (
            min(self.row_group_bytes, self.page_bytes, self.page_rows, self.shard_bytes)
            < 1
        ):
            raise ValueError("all sizes must be positive")

    @property
    def writer_options(self) -> dict[str, object]:
        """Parquet writer options. The v2 writer delta-encodes integer columns that have no dictionary."""
        return {
            "compression": self.compression,
            # The manifest requires one file per shard, so override any session limit.
            "maxRecordsPerFile": 0,
            "parquet.writer.version": "v2",
            "parquet.enable.dictionary": True,
            **{
                f"parquet.enable.dictionary#{name}": False
                for name in ("doc_id", "first_token", "end_token")
            },
            f"parquet.enable.dictionary#{_IDS_COLUMN}": self.encoding == "dictionary",
            "parquet.dictionary.page.size": 4 * 2**20,
            "parquet.block.size": self.row_group_bytes,
            "parquet.page.size": self.page_bytes,
            "parquet.page.row.count.limit": self.page_rows,
            # Check page sizes often: document lengths vary too much to estimate many rows ahead.
            "parquet.page.size.row.check.min": 1,
            "parquet.page.size.row.check.max": 16,
        }


class ShardFile(NamedTuple):
    """Manifest entry for one file: its document id range (None if all ids are null) and global token range."""

    shard: int
    name: str
    first_id: int | None
    last_id: int | None
    start: int
    end: int


@dataclass(frozen=True)
class TokenFiles:
    """Reader for a tokenized corpus. Reads return ``doc_id``, ``start``, ``n_tokens``, ``ids`` and any ``metadata``.

    ``start`` is the row's global token offset. The ``ids`` column is only read if it is selected.
    """

    spark: SparkSession
    folder: str
    schema: StructType
    files: list[ShardFile]

    @classmethod
    def open(cls, spark: SparkSession, folder: str) -> TokenFiles:
        """Open the corpus in ``folder``. Raises ``FileNotFoundError`` if the write did not complete."""
        manifest_file = Location(spark, f"{folder}/{_MANIFEST}")
        if not manifest_file.exists():
            raise FileNotFoundError(f"{folder} holds no finished token files")
        manifest = json.loads(manifest_file.read_text())
        return cls(
            spark,
            folder,
            StructType.fromJson(manifest["schema"]),
            [ShardFile(*f) for f in manifest["files"]],
        )

    @property
    def n_tokens(self) -> int:
        return self.files[-1].end if self.files else 0

    def documents(self) -> DataFrame:
        """Read all documents."""
        return self._read(self.files, lit(True))

    def documents_between(self, first_id: int, last_id: int) -> DataFrame:
        """Read the documents with ids between ``first_id`` and ``last_id``, inclusive."""
        files_with_ids = (file for file in self.files if file.first_id is not None)
        files = [
            file
            for file in files_with_ids
            if file.first_id <= last_id and first_id <= file.last_id
        ]
        return self._read(files, col("doc_id").between(first_id, last_id))

    def tokens(self, start: int, end: int) -> DataFrame:
        """Read the documents that overlap the global token range ``[start, end)``, trimmed to that range."""
        start, end = max(start, 0), min(end, self.n_tokens)
        files = [
            file for file in self.files if max(file.start, start) < min(file.end, end)
        ]
        if not files:
            return self._read([], lit(True))
        first, last = files[0], files[-1]
        after_start = (col("shard") > first.shard) | (
            col("end_token") > start - first.start
        )
        before_end = (col("shard") < last.shard) | (
            col("first_token") < end - last.start
        )
        begin = greatest("start", lit(start))
        length = least(col("start") + col("n_tokens"), lit(end)) - begin
        ids = F.slice("ids", (begin - col("start") + 1).cast("int"), length.cast("int"))
        return self._read(files, after_start & before_end).withColumns(
            {"start": begin, "n_tokens": length, "ids": ids}
        )

    def _read(self, files: list[ShardFile], predicate: Column) -> DataFrame:
        shard_offsets = [0] * (files[-1].shard + 1 if files else 1)
        for file in files:
            shard_offsets[file.shard] = file.start
        shards_dir = f"{self.folder}/shards"
        paths = (
            [shards_dir]
            if files == self.files
            else [f"{shards_dir}/{file.name}" for file in files]
        )
        df = self.spark.read.schema(self.schema).parquet(*paths).filter(predicate)
        return df.select(
            "doc_id",
            (long_array(shard_offsets)[col("shard")] + col("first_token")).alias(
                "start"
            ),
            (col("end_token") - col("first_token")).alias("n_tokens"),
            *(name for name in ("ids", "metadata") if name in df.columns),
        )


def write_token_files(
    docs: DataFrame,
    folder: str,
    tokenizer_file: str,
    end_id: int,
    metadata: Sequence[str] = (),
    layout: FileLayout = FileLayout(),
    id_col: str = "doc_id",
    text_col: str = "text",
) -> TokenFiles:
    """Tokenize each document, append ``end_id`` and write the results sorted by integer document id.

    The ``metadata`` columns are stored in a struct of that name; other columns are ignored. Texts are never
    truncated, and a null text produces only the end token. Rows with the same id are ordered by a hash of their text,
    duplicates are preserved, and null ids sort last. Empty input produces a corpus with no files. Fails if the folder
    already contains token files.
    """
    spark = docs.sparkSession
    aliased = AliasedFrame(docs)
    meta_cols = (
        [struct(*(aliased[name].alias(name) for name in metadata)).alias("metadata")]
        if metadata
        else []
    )
    texts = aliased.rows.select(
        aliased[id_col].cast("bigint").alias("doc_id"),
        null_to_empty(aliased[text_col]).alias("text"),
        *meta_cols,
    )
    n_shards = max(
        math.ceil(estimate_scan_bytes(docs, unknown=0) / layout.shard_bytes),
        get_shuffle_partitions(spark),
    )
    # Break ties by input partition id so that many identical rows can still be spread across range partitions.
    sort_keys = [asc_nulls_last("doc_id"), "draw", "split"]
    keyed = texts.withColumns({"draw": xxhash64("text"), "split": spark_partition_id()})
    sorted_df = (
        keyed.repartitionByRange(n_shards, *sort_keys)
        .sortWithinPartitions(*sort_keys)
        .drop("draw", "split")
    )

    schema = StructType(
        [*StructType.fromDDL(f"{_LOCATION_SCHEMA}, ids array<int>"), *texts.schema[2:]]
    ).toNullable()
    encode = partial(_encode_shard, broadcast_tokenizer(spark, tokenizer_file), end_id)
    sorted_df.mapInArrow(encode, schema).write.options(**layout.writer_options).parquet(
        f"{folder}/shards"
    )

    by_file = (
        spark.read.schema(schema)
        .parquet(f"{folder}/shards")
        .groupBy("shard", "_metadata.file_name")
    )
    file_stats = sorted(
        by_file.agg(F.min("doc_id"), F.max("doc_id"), F.max("end_token")).collect()
    )
    spans = pairwise(accumulate((stats[-1] for stats in file_stats), initial=0))
    files = [ShardFile(*stats[:-1], *span) for stats, span in zip(file_stats, spans)]
    Location(spark, f"{folder}/{_MANIFEST}").publish_text(
        json.dumps({"schema": schema.jsonValue(), "files": files})
    )
    return TokenFiles.open(spark, folder)


def checksum(ids: Column | str) -> Column:
    """Compute the unsigned CRC-32 of a list of ids as little-endian 32-bit integers, treating null as empty."""

    @arrow_udf("bigint")
    def crc32(lists: pa.Array) -> pa.Array:
        values = lists.flatten().to_numpy().astype("<u4")
        offsets = lengths_to_offsets(lists.value_lengths().fill_null(0).to_numpy())
        return pa.array(
            [
                zlib.crc32(values[start:end])
                for start, end in pairwise(offsets.tolist())
            ],
            pa.int64(),
        )

    return crc32(ids)


def _encode_shard(
    encoder: Broadcast, end_id: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    shard = TaskContext.get().partitionId()
    base_offset = 0
    for batch in split_batches(batches, TEXT_BATCH_BYTES):
        ids, n_tokens = encode_documents(encoder, batch["text"], end_id)
        offsets = lengths_to_offsets(n_tokens)
        columns = {
            "doc_id": batch["doc_id"],
            "shard": np.full(len(batch), shard, np.int32),
            "first_token": base_offset + offsets[:-1],
            "end_token": base_offset + offsets[1:],
            "ids": pa.ListArray.from_arrays(
                offsets.astype(np.int32), ids.astype(np.int32)
            ),
        }
        yield pa.record_batch(
            columns | {name: batch[name] for name in batch.column_names[2:]}
        )
        base_offset += len(ids)
