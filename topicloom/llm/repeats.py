"""Find and remove every text window that also occurs earlier in the corpus.

A window is a fixed number of units (words or bytes). A ``Matcher`` assigns each window an anchor that depends
only on the window's content, so partitioning by anchor co-locates identical windows:

1. Partition the documents into blocks by a hash of id and text. This is the only shuffle of full texts; all
   later steps reuse its output.
2. Count the anchors across the corpus. Windows whose anchor occurs only once cannot be duplicates.
3. Shuffle the text segments (``stretches``) around the remaining anchors to the anchors' buckets, where the
   matcher compares them.
4. Send the duplicate windows back to their source blocks, merge them into maximal spans and remove the spans.

Hashes are used only for routing; duplicates are confirmed on the text itself. To avoid skew, the segments of a
hot anchor are spread across tasks: identical segments are deduplicated within their block and then in buckets
keyed by their own hash. The rest are split into individual windows, each bucketed by its full content.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from typing import NamedTuple, Protocol

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    octet_length,
    shiftright,
    shiftrightunsigned,
    xxhash64,
)

from topicloom.llm.buffers import (
    StringBuffer,
    factorize,
    expand_runs,
    lengths_to_offsets,
    run_start_mask,
    slice_by_size,
)
from topicloom.llm.frames import null_to_empty, get_shuffle_partitions
from topicloom.llm.parcels import BLOB_SCHEMA, Exchange

_RESULT_SCHEMA = "id bigint, n_units bigint, n_removed bigint, spans array<struct<start: bigint, end: bigint>>, kept binary"

# A segment is a run of ``windows`` windows beginning at ``start`` in its ``block``; ``lead`` is its anchor's unit offset.
_SEGMENT_COLUMNS = ("start", "block", "doc", "windows", "lead", "part", "state")
_TO_MATCH, _CROWDED, _REPEATED = range(3)

# Each bucket is split into sub-partitions, which are processed in batches of about _WINDOW_BATCH_SIZE windows.
_PARTS = 256
_WINDOW_BATCH_SIZE = 2**18


class Units(NamedTuple):
    """Texts as a flat sequence of units: text ``n`` covers the range ``[bounds[n], bounds[n + 1])``."""

    data: np.ndarray
    bounds: np.ndarray
    # Byte offset of each unit in ``data``, or None if the units are bytes.
    offsets: np.ndarray | None = None

    def byte_at(self, unit_indices: np.ndarray) -> np.ndarray:
        return unit_indices if self.offsets is None else self.offsets[unit_indices]

    def text_at(self, unit_indices: np.ndarray) -> np.ndarray:
        return np.searchsorted(self.bounds, unit_indices, "right") - 1

    def excerpts(self, starts: np.ndarray, ends: np.ndarray) -> pa.Array:
        data = self.data.tobytes()
        spans = zip(self.byte_at(starts).tolist(), self.byte_at(ends).tolist())
        return pa.array([data[start:end] for start, end in spans], pa.large_binary())


class Anchors(NamedTuple):
    """The hash and position of each anchor, and the run of consecutive windows assigned to it."""

    hashes: np.ndarray
    places: np.ndarray
    first_windows: np.ndarray
    n_windows: np.ndarray


class Matcher(Protocol):
    """Interface for algorithms that detect duplicate windows."""

    window: int
    # Whether an earlier occurrence in the same document makes a window a duplicate.
    within_document: bool

    def units(self, texts: StringBuffer) -> Units:
        """Split the texts into the units that make up windows."""

    def anchors(self, units: Units) -> Anchors:
        """Return the anchors in text order, with every window assigned to exactly one anchor."""

    def repeated(
        self, units: Units, anchor_offsets: np.ndarray, order_keys: np.ndarray
    ) -> np.ndarray:
        """Return a mask over all windows of the segments, in order, marking those with an earlier occurrence.

        A window's order key is that of its segment, plus its offset in the segment if ``within_document`` is set.
        Smaller keys are earlier.
        """


@dataclass(frozen=True)
class Layout:
    """Partitioning and skew settings. These do not affect the result."""

    block_bytes: int = 6 * 2**20
    crowded_from: int = 4096


def remove_repeats(
    docs: DataFrame, matcher: Matcher, layout: Layout, id_col: str, text_col: str
) -> DataFrame:
    """Return each input row's ``id``, ``n_units``, ``n_removed``, removed ``spans`` (in units) and ``kept`` bytes."""
    texts = docs.select(
        col(id_col).cast("bigint").alias("id"),
        null_to_empty(text_col).cast("binary").alias("text"),
    )
    total_bytes = texts.agg(F.sum(octet_length("text") + 16)).first()[0] or 1
    n_blocks = max(
        math.ceil(total_bytes / layout.block_bytes),
        get_shuffle_partitions(docs.sparkSession),
    )
    # Blocks are hash ranges, so the order of rows that share an id does not depend on the number of blocks.
    row_hash = shiftrightunsigned(xxhash64("id", "text"), 32)
    block_id = shiftright(row_hash * n_blocks, 32)
    finder = _RepeatFinder(
        matcher,
        n_blocks,
        layout.crowded_from,
        key_bits=min(total_bytes.bit_length() + 4, 63),
    )

    def group_by_block():
        return texts.select(
            block_id.alias("bucket"), "id", row_hash.alias("draw"), "text"
        ).groupBy("bucket")

    counts = group_by_block().applyInArrow(
        lambda rows: finder.count_anchors(rows), BLOB_SCHEMA
    )
    seeds = finder.counts.deliver(counts).applyInArrow(
        lambda blobs: finder.find_seeds(blobs), BLOB_SCHEMA
    )
    segments = (
        group_by_block()
        .cogroup(finder.seeds.deliver(seeds))
        .applyInArrow(
            lambda rows, blobs: finder.cut_stretches(rows, blobs), BLOB_SCHEMA
        )
    )
    # The second pass compares the individual windows that the first pass splits out of hot-anchor segments.
    for _ in range(2):
        segments = finder.stretches.deliver(segments).applyInArrow(
            lambda blobs: finder.compare(blobs), BLOB_SCHEMA
        )
    cogrouped = group_by_block().cogroup(finder.stretches.deliver(segments))
    return cogrouped.applyInArrow(
        lambda rows, blobs: finder.cut_out(rows, blobs), _RESULT_SCHEMA
    )


@dataclass(frozen=True)
class _RepeatFinder:
    """Executor-side logic for each pipeline step, applied to one block or bucket at a time."""

    matcher: Matcher
    n_blocks: int
    crowded_from: int
    key_bits: int

    @property
    def counts(self) -> Exchange:
        return Exchange(("key", "count", "block"), self.n_blocks)

    @property
    def seeds(self) -> Exchange:
        return Exchange(("key", "state"), self.n_blocks)

    @property
    def stretches(self) -> Exchange:
        return Exchange(_SEGMENT_COLUMNS, self.n_blocks, with_text=True)

    def count_anchors(self, rows: pa.Table) -> pa.Table:
        anchors = self.matcher.anchors(
            self.matcher.units(StringBuffer.of(rows["text"]))
        )
        keys, counts = np.unique(self._keys(anchors.hashes), return_counts=True)
        anchor_counts = pa.table(
            {
                "key": keys,
                "count": counts,
                "block": np.full(len(keys), rows["bucket"][0].as_py()),
            }
        )
        return self.counts.send([(keys % self.n_blocks, anchor_counts)])

    def find_seeds(self, blobs: pa.Table) -> pa.Table:
        """Tell each block which of its anchors occur more than once in the corpus."""
        keys, counts, blocks = (
            column.to_numpy() for column in self.counts.receive(blobs).columns
        )
        order = np.argsort(keys)
        anchor_idx = np.cumsum(run_start_mask(keys[order])) - 1
        totals = np.bincount(anchor_idx, counts[order])[anchor_idx]
        seed_idx = order[totals > 1]
        states = np.where(totals[totals > 1] < self.crowded_from, _TO_MATCH, _CROWDED)
        return self.seeds.send(
            [(blocks[seed_idx], pa.table({"key": keys[seed_idx], "state": states}))]
        )

    def cut_stretches(self, rows: pa.Table, blobs: pa.Table) -> pa.Table:
        seeds = self.seeds.receive(blobs).sort_by("key")
        if not len(seeds):
            return self.stretches.send([])
        rows = _sort_block_rows(rows)
        units = self.matcher.units(StringBuffer.of(rows["text"]))
        anchors = self.matcher.anchors(units)
        keys = self._keys(anchors.hashes)
        seed_keys = seeds["key"].to_numpy()
        seed_idx = np.minimum(np.searchsorted(seed_keys, keys), len(seeds) - 1)
        hits = np.flatnonzero(seed_keys[seed_idx] == keys)
        starts = anchors.first_windows[hits]
        n_windows = anchors.n_windows[hits]
        states = seeds["state"].take(seed_idx[hits])
        segments = pa.table(
            {
                "start": starts,
                "block": np.full(len(hits), rows["bucket"][0].as_py()),
                "doc": rows["id"]
                .fill_null(np.iinfo(np.int64).max)
                .take(units.text_at(starts)),
                "windows": n_windows,
                "lead": anchors.places[hits] - starts,
                "state": states,
                "text": units.excerpts(
                    starts, starts + n_windows + self.matcher.window - 1
                ),
            }
        )
        is_regular = states.to_numpy() == _TO_MATCH
        duplicates, originals = self._settle_copies(segments.filter(~is_regular))
        by_anchor = self._route(segments.filter(is_regular), keys[hits][is_regular])
        return self.stretches.send([by_anchor, self._route(originals), duplicates])

    def compare(self, blobs: pa.Table) -> pa.Table:
        return self.stretches.send(self._compare(self.stretches.receive(blobs)))

    def cut_out(self, rows: pa.Table, blobs: pa.Table) -> pa.Table:
        rows = _sort_block_rows(rows)
        repeats = self.stretches.receive(blobs).sort_by("start")
        units = self.matcher.units(StringBuffer.of(rows["text"]))
        starts = repeats["start"].to_numpy()
        max_ends = np.maximum.accumulate(
            starts + repeats["windows"].to_numpy() + self.matcher.window - 1
        )
        is_span_start = run_start_mask(units.text_at(starts))
        is_span_start[1:] |= starts[1:] > max_ends[:-1]
        starts = starts[is_span_start]
        ends = max_ends[np.roll(is_span_start, -1)]

        span_offsets = np.searchsorted(starts, units.bounds)
        byte_bounds = np.concatenate(
            [
                [0],
                units.byte_at(np.column_stack([starts, ends]).ravel()),
                [len(units.data)],
            ]
        )
        sizes = np.diff(byte_bounds)
        keep_mask = np.repeat(np.arange(len(sizes)) % 2 == 0, sizes)
        deduped = StringBuffer(
            units.data[keep_mask],
            units.byte_at(units.bounds) - lengths_to_offsets(sizes[1::2])[span_offsets],
        )
        doc_starts = np.repeat(units.bounds[:-1], np.diff(span_offsets))
        spans = pa.StructArray.from_arrays(
            [starts - doc_starts, ends - doc_starts], ["start", "end"]
        )
        return pa.table(
            {
                "id": rows["id"],
                "n_units": np.diff(units.bounds),
                "n_removed": np.diff(lengths_to_offsets(ends - starts)[span_offsets]),
                "spans": pa.ListArray.from_arrays(span_offsets.astype(np.int32), spans),
                "kept": deduped.to_arrow().cast(pa.binary()),
            }
        )

    def _compare(self, segments: pa.Table) -> Iterator[tuple[np.ndarray, pa.Table]]:
        states = segments["state"].to_numpy()
        repeats = [segments.filter(states == _REPEATED)]
        for batch in _parts(segments.filter(states == _TO_MATCH)):
            units = self.matcher.units(StringBuffer.of(batch["text"]))
            is_duplicate = self.matcher.repeated(
                units, batch["lead"].to_numpy(), self._ages(batch)
            )
            repeats.append(_repeated_runs(batch, is_duplicate))
        repeats = pa.concat_tables(repeats).sort_by("start")
        yield repeats["block"].to_numpy(), repeats

        duplicates, originals = self._settle_copies(segments.filter(states == _CROWDED))
        yield duplicates
        for rows in slice_by_size(originals["windows"].to_numpy(), _WINDOW_BATCH_SIZE):
            duplicates, windows = self._settle_copies(
                self._single_windows(originals[rows])
            )
            yield from (duplicates, self._route(windows))

    def _keys(self, hashes: np.ndarray) -> np.ndarray:
        """Truncate hashes to a width suited to the corpus size. Collisions only cause extra text comparisons."""
        return (hashes >> np.uint64(64 - self.key_bits)).astype(np.int64)

    def _route(
        self, segments: pa.Table, keys: np.ndarray | None = None
    ) -> tuple[np.ndarray, pa.Table]:
        """Assign segments to buckets and sub-partitions by ``keys``, defaulting to a hash of their full text."""
        keys = (
            self._keys(StringBuffer.of(segments["text"]).hashes())
            if keys is None
            else keys
        )
        columns = {name: segments[name] for name in segments.column_names}
        return keys % self.n_blocks, pa.table(
            columns | {"part": keys // self.n_blocks % _PARTS}
        )

    def _ages(self, segments: pa.Table) -> np.ndarray:
        """Return the order key of each segment's first window. Smaller keys are earlier in the corpus."""
        doc_ids = segments["doc"].to_numpy()
        if not self.matcher.within_document:
            return doc_ids
        order = np.lexsort(
            (segments["start"].to_numpy(), segments["block"].to_numpy(), doc_ids)
        )
        order_keys = np.empty(len(order), np.int64)
        order_keys[order] = lengths_to_offsets(segments["windows"].to_numpy()[order])[
            :-1
        ]
        return order_keys

    def _settle_copies(
        self, segments: pa.Table
    ) -> tuple[tuple[np.ndarray, pa.Table], pa.Table]:
        """Split segments into exact duplicates of earlier ones, routed to their source blocks as repeats, and the rest."""
        is_duplicate = has_earlier_occurrence(
            factorize(segments["text"].combine_chunks()), self._ages(segments)
        )
        duplicates = segments.filter(is_duplicate)
        blocks, starts, n_windows = (
            duplicates[name].to_numpy() for name in ("block", "start", "windows")
        )
        repeats = _merge_repeat_runs(blocks, starts, n_windows)
        return (repeats["block"].to_numpy(), repeats), segments.filter(~is_duplicate)

    def _single_windows(self, segments: pa.Table) -> pa.Table:
        units = self.matcher.units(StringBuffer.of(segments["text"]))
        segment_idx, offsets = expand_runs(segments["windows"].to_numpy())
        starts = units.bounds[segment_idx] + offsets
        return pa.table(
            {
                "start": segments["start"].to_numpy()[segment_idx] + offsets,
                "block": segments["block"].take(segment_idx),
                "doc": segments["doc"].take(segment_idx),
                "windows": np.ones_like(offsets),
                "lead": segments["lead"].to_numpy()[segment_idx] - offsets,
                "state": np.full(len(offsets), _TO_MATCH),
                "text": units.excerpts(starts, starts + self.matcher.window),
            }
        )


def has_earlier_occurrence(group_ids: np.ndarray, order_keys: np.ndarray) -> np.ndarray:
    """Return a mask of the elements whose order key exceeds their group's minimum. Groups are numbered from 0."""
    min_keys = np.full(len(group_ids), np.iinfo(np.int64).max)
    np.minimum.at(min_keys, group_ids, order_keys)
    return order_keys > min_keys[group_ids]


def _sort_block_rows(rows: pa.Table) -> pa.Table:
    """Sort a block's rows deterministically, so every step and task retry sees the same order."""
    return rows.sort_by(
        [("id", "ascending"), ("draw", "ascending"), ("text", "ascending")]
    )


def _parts(segments: pa.Table) -> Iterator[pa.Table]:
    part_ids = segments["part"].to_numpy()
    for part_range in slice_by_size(
        np.bincount(part_ids, segments["windows"].to_numpy()).astype(np.int64),
        _WINDOW_BATCH_SIZE,
    ):
        if (
            in_batch := (part_ids >= part_range.start) & (part_ids < part_range.stop)
        ).any():
            yield segments.filter(in_batch)


def _repeated_runs(segments: pa.Table, is_duplicate: np.ndarray) -> pa.Table:
    segment_idx, offsets = (
        values[is_duplicate] for values in expand_runs(segments["windows"].to_numpy())
    )
    blocks = segments["block"].to_numpy()[segment_idx]
    starts = segments["start"].to_numpy()[segment_idx] + offsets
    return _merge_repeat_runs(blocks, starts, np.ones_like(starts))


def _merge_repeat_runs(
    blocks: np.ndarray, starts: np.ndarray, n_windows: np.ndarray
) -> pa.Table:
    """Merge contiguous runs of duplicate windows and return them as segments with empty text."""
    run_offsets = lengths_to_offsets(n_windows)
    group_starts = np.flatnonzero(run_start_mask(blocks, starts - run_offsets[:-1]))
    columns = dict.fromkeys(_SEGMENT_COLUMNS, np.zeros(len(group_starts), np.int64)) | {
        "start": starts[group_starts],
        "block": blocks[group_starts],
        "windows": np.diff(run_offsets[group_starts], append=run_offsets[-1]),
        "state": np.full(len(group_starts), _REPEATED),
        "text": pa.repeat(pa.scalar(b"", pa.large_binary()), len(group_starts)),
    }
    return pa.table(columns)
