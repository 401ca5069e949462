"""Best-fit bin packing of document pieces into training sequences, in bulk-synchronous steps.

Every piece starts in its own bin. A bin that is more than half full exposes its remaining capacity as a gap;
the other bins are pending and need a gap to merge into. Each step:

1. Sorts gaps and pending bins by descending size, with one or more ranges per size, and ranks rows in each range.
2. Matches each pending bin, largest first, to the smallest free gap that fits it.
   This is equivalent to bracket matching, with gaps opening and pending bins closing: a row's rank and the
   counts of the preceding ranges give its nesting level, and its match is the adjacent row on that level.
   Bins competing for gaps of the same size are therefore matched in rank order.
3. Merges each matched pair, which updates the gap, and groups unmatched bins into new sequences.

Only per-range counts are collected to the driver.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    coalesce,
    col,
    collect_list,
    count_if,
    expr,
    flatten,
    inline,
    lit,
    monotonically_increasing_id,
    pmod,
    row_number,
    sort_array,
    struct,
    when,
    xxhash64,
)

from topicloom.llm.buffers import lengths_to_offsets
from topicloom.llm.frames import (
    AliasedFrame,
    long_array,
    get_shuffle_partitions,
    stored,
)
from topicloom.llm.tokenizing import tokenize_into_pieces

# Bins of the same size are split into ranges that balance load across tasks, within these row count bounds.
RANGE_ROWS = 500_000
_MIN_RANGE_ROWS = 128


def pack_documents(
    docs: DataFrame,
    tokenizer_file: str,
    capacity: int,
    end_id: int,
    with_ids: bool = True,
    id_col: str = "doc_id",
    text_col: str = "text",
    keep: Sequence[str] = (),
) -> DataFrame:
    """Run ``tokenize_into_pieces``, then ``pack_pieces``. Only documents longer than ``capacity`` are split."""
    pieces = tokenize_into_pieces(
        docs, tokenizer_file, capacity, end_id, with_ids, id_col, text_col, keep
    )
    return pack_pieces(pieces, capacity)


def pack_pieces(
    pieces: DataFrame,
    capacity: int,
    length_col: str = "length",
    range_rows: int = RANGE_ROWS,
) -> DataFrame:
    """Add each row's ``sequence_id`` and ``offset`` within that sequence, replacing input columns of the same name.

    A sequence holds at most ``capacity`` tokens, contiguous from offset 0. Sequence ids are arbitrary numbers.
    Duplicate rows are each packed. Rows whose length is null, below one or above the capacity cannot be
    packed and get nulls in both columns. Empty input returns no rows.
    """
    if capacity < 1:
        raise ValueError("the capacity must be positive")
    aliased = AliasedFrame(pieces)
    length = coalesce(aliased[length_col].cast("bigint"), lit(0))
    keyed = stored(
        aliased.rows.withColumns({"key": monotonically_increasing_id(), "fill": length})
    )
    is_partial = col("fill").between(1, capacity - 1)
    is_full = col("fill") == capacity

    bins = keyed.filter(is_partial).select(
        "key", "fill", array(struct("key", "fill")).alias("members")
    )
    assignments = _merge_bins(bins, capacity, range_rows).select(
        col("key").alias("sequence_id"), inline(_with_offsets(col("members")))
    )
    unmerged = keyed.filter(~is_partial).withColumns(
        {
            "sequence_id": when(is_full, col("key")),
            "offset": when(is_full, lit(0).cast("bigint")),
        }
    )
    return aliased.restore(
        keyed.filter(is_partial).join(assignments, "key").unionByName(unmerged),
        "sequence_id",
        "offset",
    )


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Return one row per ``sequence_id`` with its token ``ids`` and the start ``offsets`` of its pieces.

    Pieces that could not be packed are dropped. Other columns are ignored, and empty input returns no rows.
    """
    parts = sort_array(collect_list(struct("offset", "ids"))).alias("parts")
    sequences = (
        packed.filter(col("sequence_id").isNotNull()).groupBy("sequence_id").agg(parts)
    )
    return sequences.select(
        "sequence_id",
        flatten("parts.ids").alias("ids"),
        col("parts.offset").alias("offsets"),
    )


def _merge_bins(bins: DataFrame, capacity: int, range_rows: int) -> DataFrame:
    """Merge bins iteratively until no two fit into one sequence."""
    # The slot is the sort key: a gap sorts immediately before the pending bins of the same size.
    fill = col("fill")
    slot = (
        when(2 * fill > capacity, 2 * fill)
        .otherwise(2 * (capacity - fill) + 1)
        .cast("int")
    )
    finished, prev_count = [], None
    while True:
        counts = _count_by(bins, slot, 2 * capacity + 1)
        pending = np.flatnonzero(counts[1::2])
        last_slot = 2 * int(pending[-1]) + 1 if len(pending) else -1
        if counts[: last_slot + 1].sum() < 2:
            return reduce(DataFrame.unionByName, finished, bins)
        finished.append(bins.filter(slot > last_slot))
        stalled = counts.sum() == prev_count
        counts = counts[: last_slot + 1]
        prev_count = counts.sum()
        with_levels = _with_nesting_levels(
            bins.withColumn("slot", slot).filter(slot <= last_slot), counts, range_rows
        )
        bins = stored(
            _merge_neighbours(
                with_levels, counts, _group_sizes(counts, capacity, stalled)
            )
        )


def _count_by(df: DataFrame, number: Column, size: int) -> np.ndarray:
    counts = np.zeros(size, np.int64)
    for value, count in df.groupBy(number).count().collect():
        counts[value] = count
    return counts


def _lookup(values: np.ndarray, index_col: str) -> Column:
    return long_array(values.tolist())[col(index_col)]


def _range_start_depths(
    counts: np.ndarray, slots: np.ndarray | None = None
) -> np.ndarray:
    """Return the nesting depth (gaps minus pending bins) before each range and after the last."""
    slots = np.arange(len(counts)) if slots is None else slots
    return lengths_to_offsets(np.where(slots % 2, -counts, counts))


def _with_nesting_levels(
    bins: DataFrame, counts: np.ndarray, range_rows: int
) -> DataFrame:
    """Add ``level``: the nesting depth immediately after a gap, or immediately before a pending bin."""
    target_rows = max(
        counts.sum() // (2 * get_shuffle_partitions(bins.sparkSession)), _MIN_RANGE_ROWS
    )
    n_ranges = np.maximum(-(-counts // min(target_rows, range_rows)), 1)
    range_id = _lookup(lengths_to_offsets(n_ranges), "slot") + pmod(
        xxhash64("key"), _lookup(n_ranges, "slot")
    )
    with_ranges = bins.withColumn("range", range_id.cast("int"))
    range_sizes = (
        counts
        if n_ranges.max() == 1
        else _count_by(with_ranges, col("range"), n_ranges.sum())
    )
    start_depth = _lookup(
        _range_start_depths(range_sizes, np.repeat(np.arange(len(counts)), n_ranges)),
        "range",
    )
    ranked = with_ranges.withColumn(
        "rank", row_number().over(Window.partitionBy("range").orderBy("key"))
    )
    return ranked.withColumn(
        "level", start_depth + expr("if(slot % 2 = 0, rank, 1 - rank)")
    )


def _merge_neighbours(
    bins: DataFrame, counts: np.ndarray, group_sizes: np.ndarray
) -> DataFrame:
    """Merge each gap with the next pending bin on its level, and merge unmatched bins in groups.

    A level has at most one row per slot. A pending bin is unmatched when the depth is at its running
    minimum, so unmatched bins have consecutive levels: 0, -1, -2 and so on.
    """
    has_match = col("level") > _lookup(
        np.minimum.accumulate(_range_start_depths(counts)), "slot"
    )
    grouped = bins.withColumn(
        "together", when(has_match, 0).otherwise(_lookup(group_sizes, "slot"))
    )
    members = flatten(collect_list("members")).alias("members")
    merge_window = Window.partitionBy("together", "lane").orderBy("slot")
    return (
        grouped.withColumn("lane", expr("if(together = 0, level, -level div together)"))
        .withColumn("gap", count_if(col("slot") % 2 == 0).over(merge_window))
        .groupBy("together", "lane", "gap")
        .agg(F.min("key").alias("key"), F.sum("fill").alias("fill"), members)
        .select("key", "fill", "members")
    )


def _group_sizes(counts: np.ndarray, capacity: int, stalled: bool) -> np.ndarray:
    """Return, per slot, how many unmatched bins to merge into each group in this step.

    The largest bins start new sequences with as many as fit, as in best-fit decreasing. Smaller ones stay unmerged
    to fill the resulting gaps. A gap accepts one bin per step, so bins are merged in pairs while the gaps have room
    for many more of them, and also once too few remain to fill sequences. This heuristic affects only packing
    density and the number of steps.
    """
    sizes = capacity - np.arange(len(counts)) // 2
    unmatched_counts = -np.diff(np.minimum.accumulate(_range_start_depths(counts)))
    n_unmatched = unmatched_counts.sum()
    if unmatched_counts @ sizes <= capacity:
        return np.full(len(counts), max(n_unmatched, 1))
    large_bin_size = sizes[np.argmax(np.cumsum(unmatched_counts) > n_unmatched // 16)]
    group_sizes = np.ones(len(counts), np.int64)
    for slot in np.flatnonzero(unmatched_counts):
        bins_per_sequence = capacity // sizes[slot]
        extra_per_gap = np.maximum(sizes[::2] // sizes[slot] - 1, 0)
        spare_capacity = counts[::2] @ extra_per_gap
        n_large_gaps = counts[::2] @ (extra_per_gap > 0)
        if stalled or n_unmatched < 2 * bins_per_sequence:
            group_sizes[slot] = 2
        elif 8 * spare_capacity > n_unmatched:
            group_sizes[slot] = 2 if spare_capacity > 4 * n_large_gaps else 1
        elif bins_per_sequence < 1.5 * (capacity // large_bin_size):
            group_sizes[slot] = bins_per_sequence
    return group_sizes


def _with_offsets(members: Column) -> Column:
    """Return the ``key`` and ``offset`` of each member when concatenated in key order."""

    def append_member(acc: Column, member: Column) -> Column:
        offsets = array_append(
            acc["placed"],
            struct(member["key"].alias("key"), acc["end"].alias("offset")),
        )
        return struct(
            offsets.alias("placed"), (acc["end"] + member["fill"]).alias("end")
        )

    empty_offsets = array().cast("array<struct<key: bigint, offset: bigint>>")
    initial = struct(empty_offsets.alias("placed"), lit(0).cast("bigint").alias("end"))
    return aggregate(sort_array(members), initial, append_member)["placed"]
