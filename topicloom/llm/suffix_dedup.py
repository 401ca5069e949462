"""Remove duplicate byte strings using suffix arrays built by prefix-free parsing (Boucher et al., 2019).

A rolling hash selects trigger strings, which split the text into phrases that overlap by one trigger. Phrase
suffixes that end in a trigger are prefix-free, so corpus suffixes sort first by their leading phrase suffix
and then by the parse suffix that follows. The dictionary of distinct phrases is suffix-sorted once, regardless
of how often each phrase occurs, which makes repetitive text cheap to process.

A string is a trigger if its minimum rolling hash is at the first or last position. This depends only on the
string itself, as the parsing requires, and guarantees that every window contains a complete trigger. Equal
phrase suffixes end in the same trigger, so Spark partitions the dictionary and the parse by trigger. Each task
builds both suffix arrays for its partition and combines them to sort its corpus suffixes, to a depth of one
window. Suffixes leading up to a trigger that occurs only once cannot be duplicates and are not sorted.
"""

from __future__ import annotations

from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame

from topicloom.llm.buffers import (
    BYTE_MASKS,
    GOLDEN_GAMMA,
    StringBuffer,
    factorize,
    sliding_uint64,
    expand_runs,
    hash_spans,
    lengths_to_offsets,
    run_start_mask,
    sliding_min,
)
from topicloom.llm.repeats import (
    Anchors,
    Layout,
    Units,
    has_earlier_occurrence,
    remove_repeats,
)

_SCAN_BATCH_SIZE = 2**16


def remove_repeated_bytes(
    docs: DataFrame,
    min_bytes: int = 100,
    layout: Layout = Layout(),
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Remove every substring of ``min_bytes`` UTF-8 bytes that also occurs earlier in the corpus.

    Earlier means in a document with a smaller id, or at a smaller offset in the same document. Substrings may
    overlap but never span documents, and are matched against the full original input. Returns each input row's
    integer id, ``n_bytes``, ``n_removed``, the maximal removed ``spans`` (byte offsets, end exclusive) and
    ``kept_bytes``. A span may split a multi-byte character, so use ``make_valid_utf8`` to convert back to text.

    Null text is treated as empty. Rows that share an id are ordered by a hash of id and text, so a duplicate
    row counts as a repeat. Null ids sort last. Other columns are ignored, and empty input returns no rows.
    """
    if min_bytes < 4:
        raise ValueError("min_bytes must be at least 4")
    deduped = remove_repeats(
        docs, PrefixFreeParsing(min_bytes), layout, id_col, text_col
    )
    return deduped.toDF(id_col, "n_bytes", "n_removed", "spans", "kept_bytes")


class Parse(NamedTuple):
    """Dictionary-encoded texts, where ``phrases`` holds indices into ``dictionary``.

    ``starts`` holds the byte offset of each entry, and the entries of text ``n`` begin at ``bounds[n]``.
    """

    dictionary: StringBuffer
    phrases: np.ndarray
    starts: np.ndarray
    bounds: np.ndarray

    def suffix_ranks(self, phrase_ranks: np.ndarray) -> np.ndarray:
        """Compute the lexicographic rank of the parse suffix at each entry, using prefix doubling."""
        text_idx, offsets = expand_runs(np.diff(self.bounds))
        remaining = np.diff(self.bounds)[text_idx] - offsets
        ranks = phrase_ranks[self.phrases]
        step = 1
        while step < remaining.max():
            next_ranks = np.where(step < remaining, np.roll(ranks, -step) + 1, 0)
            ranks = np.unique(
                ranks * (ranks.max() + 2) + next_ranks, return_inverse=True
            )[1]
            step = 2 * step
        return ranks


@dataclass(frozen=True)
class PrefixFreeParsing:
    """``Matcher`` implementation for byte windows. A window's anchor is the trigger that ends the phrase it starts in."""

    window: int
    within_document = True

    @property
    def rolling_bytes(self) -> int:
        return min(8, self.window // 2)

    @property
    def trigger_bytes(self) -> int:
        """The maximum trigger length that guarantees a complete trigger in every window."""
        return (self.window + self.rolling_bytes) // 2

    def units(self, texts: StringBuffer) -> Units:
        return Units(texts.data, texts.offsets)

    def anchors(self, units: Units) -> Anchors:
        triggers = self._triggers(units.data)
        text_idx = units.text_at(triggers)
        first_windows = np.maximum(
            np.append(-1, triggers)[:-1] + 1, units.bounds[text_idx]
        )
        n_windows = (
            np.minimum(triggers, units.bounds[text_idx + 1] - self.window)
            - first_windows
            + 1
        )
        triggers, first_windows, n_windows = (
            values[n_windows > 0] for values in (triggers, first_windows, n_windows)
        )
        return Anchors(
            hash_spans(units.data, triggers, triggers + self.trigger_bytes),
            triggers,
            first_windows,
            n_windows,
        )

    def repeated(
        self, units: Units, anchor_offsets: np.ndarray, order_keys: np.ndarray
    ) -> np.ndarray:
        """Return a mask of duplicate windows. Identical segments share a parse, so only the earliest is suffix-sorted."""
        segments = StringBuffer(units.data, units.bounds).to_arrow()
        is_first = ~has_earlier_occurrence(factorize(segments), order_keys)
        order, same_as_prev = self.suffix_order(
            self.units(StringBuffer.of(segments.filter(is_first)))
        )
        segment_idx, offsets = expand_runs(np.diff(units.bounds) - self.window + 1)
        windows = np.flatnonzero(is_first[segment_idx])[order]
        is_duplicate = np.ones(len(segment_idx), bool)
        is_duplicate[windows] = has_earlier_occurrence(
            np.cumsum(~same_as_prev) - 1,
            order_keys[segment_idx[windows]] + offsets[windows],
        )
        return is_duplicate

    def parse(self, units: Units) -> Parse:
        """Split texts into phrases, each from a text start or trigger to the end of the next trigger or of the text."""
        starts, ends = units.bounds[:-1], units.bounds[1:]
        triggers = self._triggers(units.data)
        triggers = triggers[
            triggers + self.trigger_bytes <= ends[units.text_at(triggers)]
        ]
        trigger_bounds = np.searchsorted(triggers, units.bounds)
        phrase_starts = np.insert(triggers, trigger_bounds[:-1], starts)
        bounds = trigger_bounds + np.arange(len(trigger_bounds))
        phrase_ends = np.roll(phrase_starts, -1) + self.trigger_bytes
        phrase_ends[bounds[1:] - 1] = ends
        phrases = units.excerpts(phrase_starts, phrase_ends).dictionary_encode()
        return Parse(
            StringBuffer.of(phrases.dictionary),
            phrases.indices.to_numpy(),
            phrase_starts,
            bounds,
        )

    def suffix_order(self, units: Units) -> tuple[np.ndarray, np.ndarray]:
        """Return the segments' window indices in lexicographic order, and a mask of windows equal to their predecessor.

        All windows of a segment start in its first phrase; later phrases are used only for comparison.
        """
        dictionary, phrases, starts, bounds = parse = self.parse(units)
        first_phrases = phrases[bounds[:-1]]
        second_entries = bounds[:-1] + 1
        ends = units.bounds[1:]

        # The dictionary's suffix array covers every full phrase, plus the proper suffixes at which windows start.
        n_suffixes = np.ones(len(dictionary), np.int64)
        n_suffixes[first_phrases] = (
            np.diff(dictionary.offsets)[first_phrases] - self.trigger_bytes + 1
        )
        (phrase_idx, shifts), full_phrase_idx = (
            expand_runs(n_suffixes),
            lengths_to_offsets(n_suffixes)[:-1],
        )
        dictionary_ranks = _rank_spans(
            dictionary.data,
            dictionary.offsets[phrase_idx] + shifts,
            dictionary.offsets[phrase_idx + 1],
        )

        parse_order = np.argsort(
            parse.suffix_ranks(dictionary_ranks[full_phrase_idx])[second_entries]
        )
        parse_ranks = np.argsort(parse_order)
        parse_lcp = _lcp_array(
            units.data, starts[second_entries][parse_order], ends[parse_order]
        )

        segment_idx, offsets = expand_runs(np.diff(units.bounds) - self.window + 1)
        head_ranks = dictionary_ranks[
            full_phrase_idx[first_phrases[segment_idx]] + offsets
        ]
        tail_ranks = parse_ranks[segment_idx]
        order = np.argsort(head_ranks * len(first_phrases) + tail_ranks)
        anchor_offsets = starts[second_entries] - units.bounds[:-1]
        tail_ranks = tail_ranks[order]
        required_lcp = (self.window - anchor_offsets[segment_idx] + offsets)[order]

        same_as_prev = ~run_start_mask(head_ranks[order])
        tied = np.flatnonzero(same_as_prev)
        same_as_prev[tied] = (
            _range_minima(parse_lcp, tail_ranks[tied - 1] + 1, tail_ranks[tied] + 1)
            >= required_lcp[tied]
        )
        return order, same_as_prev

    def _triggers(self, data: np.ndarray) -> np.ndarray:
        uint64_view = sliding_uint64(data)
        max_offset = self.trigger_bytes - self.rolling_bytes
        n_positions = len(data) - self.trigger_bytes + 1
        triggers = [np.empty(0, np.int64)]
        for start in range(0, n_positions, _SCAN_BATCH_SIZE):
            ngrams = (
                uint64_view[
                    start : min(start + _SCAN_BATCH_SIZE, n_positions) + max_offset
                ]
                & BYTE_MASKS[self.rolling_bytes]
            )
            hashes = ((ngrams * GOLDEN_GAMMA) >> np.uint64(32)).astype(np.uint32)
            min_hashes = sliding_min(hashes, max_offset + 1)
            triggers.append(
                start
                + np.flatnonzero(
                    (min_hashes == hashes[:-max_offset])
                    | (min_hashes == hashes[max_offset:])
                )
            )
        return np.concatenate(triggers)


def _rank_spans(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Rank each byte span by the number of spans that sort before it, comparing five more bytes per pass to break ties."""
    uint64_view = sliding_uint64(data)
    ranks = np.zeros(len(starts), np.int64)
    tied = np.arange(len(starts))
    depth = 0
    while len(tied):
        remaining = np.minimum(ends[tied] - starts[tied] - depth, 6)
        sort_keys = (
            uint64_view[starts[tied] + depth] & BYTE_MASKS[np.minimum(remaining, 5)]
        ).byteswap() >> np.uint64(21)
        sort_keys = sort_keys.view(np.int64) | remaining
        groups = np.cumsum(run_start_mask(ranks[tied]))
        order = (
            np.argsort(groups << 43 | sort_keys)
            if groups[-1] < 2**20
            else np.lexsort((sort_keys, groups))
        )
        tied, positions = tied[order], np.arange(len(tied))
        is_run_start = run_start_mask(groups, sort_keys[order])
        ranks[tied] += np.maximum.accumulate(
            positions * is_run_start
        ) - np.maximum.accumulate(positions * run_start_mask(groups))
        tied = tied[
            ~(is_run_start & np.roll(is_run_start, -1)) & (remaining[order] > 5)
        ]
        depth = depth + 5
    return ranks


def _lcp_array(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Compute the length of the longest common prefix (LCP) of each span and its predecessor."""
    uint64_view = sliding_uint64(data)
    lcp = np.zeros(len(starts), np.int64)
    max_lcp = np.minimum(ends - starts, np.roll(ends - starts, 1))
    active = np.arange(1, len(starts))
    while len(active):
        diff_bits = (
            uint64_view[starts[active] + lcp[active]]
            ^ uint64_view[starts[active - 1] + lcp[active]]
        )
        lcp[active] += np.bitwise_count(~diff_bits & (diff_bits - np.uint64(1))) // 8
        active = active[(diff_bits == 0) & (lcp[active] < max_lcp[active])]
    return np.minimum(lcp, max_lcp).astype(np.int32)


def _range_minima(
    values: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> np.ndarray:
    """Answer range minimum queries over ``values`` using a sparse table. Ranges must be non-empty."""
    table = np.tile(values, (len(values).bit_length(), 1))
    for level in range(1, len(table)):
        half = 2 ** (level - 1)
        table[level, :-half] = np.minimum(
            table[level - 1, :-half], table[level - 1, half:]
        )
    levels = np.frexp(ends - starts)[1] - 1
    return np.minimum(table[levels, starts], table[levels, ends - (1 << levels)])
