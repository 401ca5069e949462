"""Large read-only lookup tables stored as shards of sorted hashes, written by tasks and memory-mapped by workers.

A table has one shard per counting task. The shards are then concatenated into at most ``MAX_FILES`` files.
A batch searches each file in one vectorized pass, so lookup cost does not grow with the number of shards.
"""

from __future__ import annotations

import json
import math
import uuid
from collections.abc import Callable, Iterable, Iterator, Sequence
from functools import cache, partial
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import SparkSession

from topicloom.llm.buffers import (
    factorize,
    hash_rows,
    lengths_to_offsets,
    run_start_mask,
)
from topicloom.sources.filesystem import open_in_task

MAX_FILES = 64

_HASHES_PER_BUCKET = 16

# File format: a JSON header with each array's dtype and shape, followed by the arrays, each aligned to eight bytes.
_HEADER_BYTES = 512
_ALIGNMENT = 8


class Shards(NamedTuple):
    """One or more concatenated shards. Each maps sorted hashes to rows of the dictionary-encoded ``values``.

    A hash's top bits select a bucket in ``directory``, which holds offsets into ``keys``. With 32-bit
    keys, the false positive rate is about one in 300 million lookups, regardless of table size.
    The three rows of ``starts`` hold the shard offsets into ``directory``, ``keys`` and ``values``.
    """

    starts: np.ndarray
    directory: np.ndarray
    keys: np.ndarray
    codes: np.ndarray
    values: np.ndarray

    @classmethod
    def build(cls, hashes: np.ndarray, values: np.ndarray, key_type: type) -> Shards:
        """Build a single shard. ``values`` has one column per hash."""
        n_buckets = len(hashes) // _HASHES_PER_BUCKET + 1
        buckets = _bucket_indices(hashes, n_buckets)
        keys = hashes.astype(key_type)
        order = np.argsort(hashes if key_type is np.uint64 else buckets << 32 | keys)
        codes = factorize(hash_rows(values))
        distinct_values = np.zeros((codes.max(initial=-1) + 1, len(values)), np.int64)
        distinct_values[codes] = values.T
        directory = lengths_to_offsets(np.bincount(buckets, minlength=n_buckets))
        starts = np.array(
            [[0, len(array)] for array in (directory, keys, distinct_values)]
        )
        return cls(
            starts,
            _downcast(directory),
            keys[order],
            _downcast(codes)[order],
            _downcast(distinct_values),
        )

    @classmethod
    def map(cls, path: str) -> Shards:
        with pa.memory_map(path) as file:
            return cls(*(_read_array(file, index) for index in range(len(cls._fields))))

    def write(self, uri: str) -> None:
        _write_arrays(
            uri,
            [(array.dtype.str, array.shape) for array in self],
            [[array] for array in self],
        )

    def find(
        self, shard_ids: np.ndarray, hashes: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Binary-search each hash's bucket in its shard, and return the indices and values of the hashes found."""
        if not len(self.keys):
            return np.empty(0, np.int64), self.values
        bucket_offsets, key_offsets, value_offsets = self.starts
        buckets = bucket_offsets[shard_ids] + _bucket_indices(
            hashes, (np.diff(bucket_offsets) - 1)[shard_ids]
        )
        query_keys = hashes.astype(self.keys.dtype)
        base = key_offsets[shard_ids]
        positions = base + self.directory[buckets]
        last_positions = base + self.directory[buckets + 1] - 1
        non_empty = positions <= last_positions
        for power in reversed(
            range(int((last_positions - positions).max()).bit_length())
        ):
            probes = np.minimum(positions + 2**power, last_positions)
            positions = np.where(self.keys[probes] <= query_keys, probes, positions)
        matches = np.flatnonzero(
            non_empty & (self.keys.take(positions, mode="clip") == query_keys)
        )
        return (
            matches,
            self.values[
                value_offsets[shard_ids[matches]] + self.codes[positions[matches]]
            ],
        )


class MappedTable:
    """A task's memory-mapped view of the merged shards in a folder. Pages load lazily and are shared by all workers."""

    def __init__(self, folder: str, n_shards: int, width: int):
        self._per_file = _shards_per_file(n_shards)
        self._width = width
        self._file = cache(
            lambda number: Shards.map(
                shard_file(folder, number * self._per_file, self._per_file)
            )
        )

    def look_up(self, shard_ids: np.ndarray, hashes: np.ndarray) -> np.ndarray:
        """Look up each hash in its shard. Returns one column of values per hash, with zeros for missing hashes."""
        shard_ids = shard_ids.astype(np.int64)
        file_ids = (shard_ids // self._per_file).astype(np.min_scalar_type(MAX_FILES))
        order = np.argsort(file_ids, kind="stable")
        file_ids = file_ids[order]
        shard_ids = shard_ids[order]
        hashes = hashes[order]
        result = np.zeros((len(hashes), self._width), np.int64)
        for start, end in pairwise(
            np.append(np.flatnonzero(run_start_mask(file_ids)), len(file_ids))
        ):
            file_id = int(file_ids[start])
            matches, values = self._file(file_id).find(
                shard_ids[start:end] - file_id * self._per_file, hashes[start:end]
            )
            result[order[start + matches]] = values
        return result.T

    def value_counts(self, shard_id: int) -> tuple[np.ndarray, np.ndarray]:
        """Return a shard's distinct value rows and the number of hashes that map to each."""
        file_id, position = divmod(shard_id, self._per_file)
        shards = self._file(file_id)
        _, key_slice, value_slice = (
            slice(*starts[position : position + 2]) for starts in shards.starts
        )
        return shards.values[value_slice], np.bincount(shards.codes[key_slice])


def shard_file(folder: str, first_shard: int, count: int = 1) -> str:
    """Return the path of the file holding ``count`` shards starting at ``first_shard``."""
    return f"{folder}/{first_shard}-{count}.shards"


def merge_shards(spark: SparkSession, uri: str, n_shards: int) -> None:
    """Compact a folder's single-shard files into the files ``MappedTable`` reads. No-op at one shard per file."""

    def merge_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first_shard in batch["id"].to_pylist():
                write_merged_file(uri, first_shard, n_shards)
            yield batch

    if (per_file := _shards_per_file(n_shards)) > 1:
        first_shards = spark.range(
            0, n_shards, per_file, math.ceil(n_shards / per_file)
        )
        first_shards.mapInArrow(merge_partition, first_shards.schema).count()


def write_merged_file(uri: str, first_shard: int, n_shards: int) -> None:
    """Write one merged file from within a task, copying one array of one shard at a time. Safe to retry."""
    (filesystem, folder), per_file = open_in_task(uri), _shards_per_file(n_shards)
    paths = [
        shard_file(folder, shard_id)
        for shard_id in range(first_shard, min(first_shard + per_file, n_shards))
    ]

    def read_shards(read: Callable[[pa.NativeFile], object]) -> Iterator:
        for path in paths:
            with filesystem.open_input_file(path) as file:
                yield read(file)

    if not filesystem.get_file_info(shard_file(folder, first_shard, per_file)).is_file:
        sizes = np.column_stack(
            [
                shard_starts[:, 1]
                for shard_starts in read_shards(partial(_read_array, number=0))
            ]
        )
        starts = np.stack([lengths_to_offsets(array_sizes) for array_sizes in sizes])
        layouts = [
            _merge_layouts(array_layouts)
            for array_layouts in zip(*read_shards(_read_layouts))
        ]
        layouts[0] = (starts.dtype.str, starts.shape)
        chunks = [
            read_shards(partial(_read_array, number=index))
            for index in range(1, len(Shards._fields))
        ]
        _write_arrays(
            shard_file(uri, first_shard, per_file), layouts, [[starts], *chunks]
        )
    for file_info in filesystem.get_file_info(paths):
        if file_info.is_file:
            filesystem.delete_file(file_info.path)


# An array's dtype and shape.
_Layout = tuple[str, Sequence[int]]


def _merge_layouts(layouts: Sequence[_Layout]) -> _Layout:
    dtypes, shapes = zip(*layouts)
    return np.result_type(*set(dtypes)).str, (
        sum(shape[0] for shape in shapes),
        *shapes[0][1:],
    )


def _size(layout: _Layout) -> int:
    return np.dtype(layout[0]).itemsize * math.prod(layout[1])


def _write_arrays(
    uri: str, layouts: Sequence[_Layout], chunks: Sequence[Iterable[np.ndarray]]
) -> None:
    """Write the arrays atomically via a temporary file, so that task retries are safe."""
    filesystem, path = open_in_task(uri)
    temp_path = f"{path}.{uuid.uuid4().hex}"
    with filesystem.open_output_stream(temp_path) as sink:
        sink.write(json.dumps(layouts).encode().ljust(_HEADER_BYTES))
        for layout, array_chunks in zip(layouts, chunks):
            for chunk in array_chunks:
                sink.write(chunk.astype(layout[0], copy=False).tobytes())
            sink.write(bytes(-_size(layout) % _ALIGNMENT))
    filesystem.move(temp_path, path)


def _read_layouts(file: pa.NativeFile) -> list[_Layout]:
    return json.loads(file.read_at(_HEADER_BYTES, 0))


def _read_array(file: pa.NativeFile, number: int) -> np.ndarray:
    layouts = _read_layouts(file)
    file.seek(
        _HEADER_BYTES
        + sum(size + -size % _ALIGNMENT for size in map(_size, layouts[:number]))
    )
    dtype, shape = layouts[number]
    return np.frombuffer(file.read_buffer(_size(layouts[number])), dtype).reshape(shape)


def _shards_per_file(n_shards: int) -> int:
    return math.ceil(n_shards / MAX_FILES)


def _bucket_indices(hashes: np.ndarray, n_buckets: int | np.ndarray) -> np.ndarray:
    return (hashes >> np.uint64(32)).view(np.int64) * n_buckets >> 32


def _downcast(values: np.ndarray) -> np.ndarray:
    return values.astype(np.min_scalar_type(values.max(initial=0)))
