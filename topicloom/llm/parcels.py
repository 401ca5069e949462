"""Shuffle large numbers of narrow rows as compressed blobs.

With one row per word of a corpus, Spark's per-row overhead would dominate. Instead, each task serializes its rows
into one blob per bucket, Spark shuffles and groups the blobs, and each bucket's task deserializes them.
"""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql.functions import lit, spark_partition_id

from topicloom.llm.buffers import StringBuffer, lengths_to_offsets, run_start_mask

BLOB_SCHEMA = "bucket bigint, parcel binary"
_BLOB_ARROW_SCHEMA = pa.schema([("bucket", pa.int64()), ("parcel", pa.binary())])

# Minimum rows in a blob for entropy coding each byte plane separately to pay off.
_SEPARATE_ENCODING_MIN_ROWS = 256


@dataclass(frozen=True)
class Exchange:
    """Shuffles rows of 64-bit integer ``columns``, plus a binary ``text`` if ``with_text``, into ``buckets`` groups.

    The first column is delta-encoded, so it compresses best when sorted. A task writes to at most ``fan_out``
    destinations; larger bucket counts use a multi-stage shuffle to keep blobs large.
    """

    columns: tuple[str, ...]
    buckets: int
    with_text: bool = False
    fan_out: int = 1024

    def send(self, bucketed_tables: Iterable[tuple[np.ndarray, pa.Table]]) -> pa.Table:
        """Serialize (per-row bucket ids, rows) pairs into a ``BLOB_SCHEMA`` table. Runs on executors."""
        blobs = [
            self._pack(buckets, rows, self._strides[0])
            for buckets, rows in bucketed_tables
        ]
        return pa.concat_tables([_BLOB_ARROW_SCHEMA.empty_table(), *blobs])

    def deliver(self, blobs: DataFrame, every_bucket: bool = False) -> GroupedData:
        """Group blobs by ``bucket``. With ``every_bucket``, empty buckets also form a group."""
        for stride, next_stride in pairwise(self._strides):
            salted_groups = blobs.withColumn(
                "lane", spark_partition_id() % stride
            ).groupBy("bucket", "lane")
            blobs = salted_groups.applyInArrow(self._relay(next_stride), BLOB_SCHEMA)
        if every_bucket:
            null_blob = lit(None).cast("binary")
            blobs = blobs.union(
                blobs.sparkSession.range(0, self.buckets, 1, 1).select("id", null_blob)
            )
        return blobs.groupBy("bucket")

    def receive(self, blobs: pa.Table) -> pa.Table:
        """Deserialize a bucket's blobs into rows. Runs on executors."""
        return self._unpack(blobs, self.columns)

    @property
    def _strides(self) -> list[int]:
        """Number of buckets that share a destination at each shuffle stage."""
        strides = [1]
        while strides[0] * self.fan_out < self.buckets:
            strides.insert(0, strides[0] * self.fan_out)
        return strides

    def _relay(self, stride: int):
        def repartition_blobs(blobs: pa.Table) -> pa.Table:
            rows = self._unpack(blobs, (*self.columns, "bound_for")).sort_by(
                self.columns[0]
            )
            return self._pack(rows["bound_for"].to_numpy(), rows, stride)

        return repartition_blobs

    def _pack(self, buckets: np.ndarray, rows: pa.Table, stride: int) -> pa.Table:
        if not len(rows):
            return _BLOB_ARROW_SCHEMA.empty_table()
        buckets = buckets.astype(np.int64)
        destinations = buckets // stride
        order = np.argsort(
            (destinations - destinations.min()).astype(
                np.min_scalar_type(self.fan_out)
            ),
            kind="stable",
        )
        destinations = destinations[order]
        columns = [rows[name].to_numpy()[order] for name in self.columns] + [
            buckets[order]
        ] * (stride > 1)
        if self.with_text:
            texts = StringBuffer.of(rows["text"].take(order))
            columns.append(np.diff(texts.offsets))
        boundaries = np.append(
            np.flatnonzero(run_start_mask(destinations)), len(destinations)
        )
        compressor = zstandard.ZstdCompressor(level=1)
        blobs = []
        for start, end in pairwise(boundaries):
            data = (
                texts.data[texts.offsets[start] : texts.offsets[end]]
                if self.with_text
                else b""
            )
            blobs.append(
                _compress(
                    compressor,
                    np.stack([column[start:end] for column in columns]),
                    data,
                )
            )
        return pa.table(
            [destinations[boundaries[:-1]], blobs], schema=_BLOB_ARROW_SCHEMA
        )

    def _unpack(self, blobs: pa.Table, names: tuple[str, ...]) -> pa.Table:
        n_columns = len(names) + self.with_text
        decompressor = zstandard.ZstdDecompressor()
        parts = [
            _decompress(decompressor, blob.as_py(), n_columns)
            for blob in blobs["parcel"].drop_null()
        ]
        values = np.hstack(
            [np.empty((n_columns, 0), np.int64), *(part[0] for part in parts)]
        )
        columns = dict(zip(names, values))
        if self.with_text:
            data = np.concatenate([np.empty(0, np.uint8), *(part[1] for part in parts)])
            columns["text"] = StringBuffer(
                data, lengths_to_offsets(values[-1])
            ).to_arrow()
        return pa.table(columns)


def _compress(
    compressor: zstandard.ZstdCompressor, values: np.ndarray, data: np.ndarray | bytes
) -> bytes:
    """Compress a header, each column's byte planes (omitting unused high bytes) and ``data`` into one blob."""
    values = values.astype("<i8", copy=False)
    delta_base = values[0, 0]
    values[0] = np.diff(values[0], prepend=delta_base)
    widths = [
        (int(max_value).bit_length() + 7) // 8
        for max_value in values.view("<u8").max(axis=1)
    ]
    byte_view = values.view(np.uint8).reshape(len(values), -1, 8)
    header = np.array([values.shape[1], delta_base, *widths], "<i8").tobytes()
    planes = [
        byte_view[column, :, plane].tobytes()
        for column, width in enumerate(widths)
        for plane in range(width)
    ]
    parts = [header, *planes, data]
    if values.shape[1] < _SEPARATE_ENCODING_MIN_ROWS:
        return compressor.compress(b"".join(parts))
    stream = compressor.compressobj(sum(map(len, parts)))
    blocks = [
        stream.compress(part) + stream.flush(zstandard.COMPRESSOBJ_FLUSH_BLOCK)
        for part in parts
    ]
    return b"".join([*blocks, stream.flush()])


def _decompress(
    decompressor: zstandard.ZstdDecompressor, blob: bytes, n_columns: int
) -> tuple[np.ndarray, np.ndarray]:
    raw = np.frombuffer(decompressor.decompress(blob), np.uint8)
    position = 8 * (n_columns + 2)
    n_rows, delta_base, *widths = raw[:position].view("<i8").tolist()
    values = np.zeros((n_columns, n_rows), "<i8")
    byte_view = values.view(np.uint8).reshape(n_columns, n_rows, 8)
    for column, width in enumerate(widths):
        for plane in range(width):
            byte_view[column, :, plane] = raw[position : position + n_rows]
            position += n_rows
    values[0, 0] = delta_base
    np.cumsum(values[0], out=values[0])
    return values, raw[position:]
