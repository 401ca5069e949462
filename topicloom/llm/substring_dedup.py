"""Remove passages that also appear in an earlier document, using seed-and-extend matching.

Winnowing (Schleimer et al., 2003) selects the n-gram with the smallest hash in each window of words as its
anchor, so two documents that share a window also share its anchor. Documents are joined on these anchors,
matches are extended word by word in both directions, and those that cover a full window are merged into
maximal repeats. All seeds of an anchor are extended together as equivalence classes, which avoids
materializing pairs.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, rtrim

from topicloom.llm.buffers import (
    StringBuffer,
    factorize,
    expand_runs,
    hash_rows,
    lengths_to_offsets,
    run_start_mask,
    sliding_min,
    split_words,
)
from topicloom.llm.repeats import (
    Anchors,
    Layout,
    Units,
    has_earlier_occurrence,
    remove_repeats,
)

_POSITION_MASK = np.uint64(2**32 - 1)


def remove_repeated_passages(
    docs: DataFrame,
    min_words: int = 13,
    anchor_words: int = 5,
    layout: Layout = Layout(),
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Remove every passage of at least ``min_words`` words that also appears in a document with a smaller id.

    Returns each input row's integer id, ``n_words``, ``n_removed``, the maximal removed ``spans`` (zero-based word
    offsets, end exclusive) and ``kept_text``, the remaining words joined by single spaces. Words are compared
    without normalization, against the full original texts rather than the deduplicated output. ``anchor_words``
    affects only performance.

    Null text is treated as empty. Rows that share an id are not deduplicated against each other, and null ids
    sort last. Other columns are ignored, and empty input returns no rows.
    """
    if min_words < 1 or anchor_words < 1:
        raise ValueError("min_words and anchor_words must be positive")
    deduped = remove_repeats(
        docs,
        SeedAndExtend(min_words, min(anchor_words, min_words)),
        layout,
        id_col,
        text_col,
    )
    return deduped.select(
        col("id").alias(id_col),
        col("n_units").alias("n_words"),
        "n_removed",
        "spans",
        rtrim(col("kept").cast("string")).alias("kept_text"),
    )


@dataclass(frozen=True)
class SeedAndExtend:
    """``Matcher`` implementation for word windows."""

    window: int
    anchor_words: int
    within_document = False

    def units(self, texts: StringBuffer) -> Units:
        words, bounds = split_words(texts)
        return Units(words.data, bounds, words.offsets)

    def anchors(self, units: Units) -> Anchors:
        word_hashes = StringBuffer(units.data, units.offsets).hashes()
        n_ngrams = max(len(word_hashes) - self.anchor_words + 1, 0)
        ngram_hashes = hash_rows(
            word_hashes[shift : shift + n_ngrams] for shift in range(self.anchor_words)
        )
        # Pack the position into the low bits so the minimum also gives the argmin, with ties going to the leftmost.
        packed = (ngram_hashes & ~_POSITION_MASK) | np.arange(n_ngrams, dtype=np.uint64)
        text_idx, offsets = expand_runs(
            np.maximum(np.diff(units.bounds) - self.window + 1, 0)
        )
        starts = units.bounds[text_idx] + offsets
        positions = (
            sliding_min(packed, self.window - self.anchor_words + 1)[starts]
            & _POSITION_MASK
        ).astype(np.int64)
        first_idx = np.flatnonzero(run_start_mask(positions))
        return Anchors(
            ngram_hashes[positions[first_idx]],
            positions[first_idx],
            starts[first_idx],
            np.diff(first_idx, append=len(starts)),
        )

    def repeated(
        self, units: Units, anchor_offsets: np.ndarray, order_keys: np.ndarray
    ) -> np.ndarray:
        word_ids = factorize(StringBuffer(units.data, units.offsets).to_arrow())
        anchors = units.bounds[:-1] + anchor_offsets
        max_extension = self.window - self.anchor_words

        def extend_matches(group_ids: np.ndarray, shift: int) -> np.ndarray:
            """Refine the seed groups by the word at offset ``shift`` from the start of each anchor."""
            return factorize(
                group_ids * len(word_ids) + word_ids.take(anchors + shift, mode="clip")
            )

        seed_groups = np.zeros(len(anchors), np.int64)
        for shift in range(self.anchor_words):
            seed_groups = extend_matches(seed_groups, shift)
        left_groups = [seed_groups]
        right_groups = [seed_groups]
        for step in range(max_extension):
            left_groups.append(extend_matches(left_groups[-1], -1 - step))
            right_groups.append(
                extend_matches(right_groups[-1], self.anchor_words + step)
            )

        # A window matches when the left extension reaches its start and the right extension reaches its end.
        n_windows = np.diff(units.bounds) - self.window + 1
        window_offsets = lengths_to_offsets(n_windows)
        is_duplicate = np.zeros(window_offsets[-1], bool)
        for left in range(max_extension + 1):
            rows = np.flatnonzero(
                (left <= anchor_offsets) & (anchor_offsets - left < n_windows)
            )
            group_ids = factorize(
                left_groups[left][rows] * len(anchors)
                + right_groups[max_extension - left][rows]
            )
            is_duplicate[window_offsets[rows] + anchor_offsets[rows] - left] = (
                has_earlier_occurrence(group_ids, order_keys[rows])
            )
        return is_duplicate
