"""Near-duplicate detection using SimHash (Charikar, 2002) and multi-index hashing (Norouzi et al., 2012).

By the pigeonhole principle, two fingerprints within a small Hamming distance are within a smaller one in at
least one segment. Each segment is indexed in its own table, every entry probes the Hamming ball around its
segment value, and candidates are verified on all 64 bits. There are no false negatives for any number of segments.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import partial
from itertools import combinations, islice, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_and,
    bitwise_not,
    ceil,
    coalesce,
    col,
    collect_list,
    explode,
    expr,
    lit,
    pmod,
    sequence,
    shiftright,
    shiftrightunsigned,
    spark_partition_id,
    struct,
    when,
    xxhash64,
)

from topicloom.llm.buffers import expand_runs, lengths_to_offsets, slice_by_size
from topicloom.llm.components import EDGE_SCHEMA, connected_components, spanning_edges
from topicloom.llm.frames import (
    AliasedFrame,
    long_array,
    look_up,
    ensure_min_parallelism,
    null_to_empty,
    stored,
)
from topicloom.operators.distribution import join_salted

# To limit skew, index cells with more fingerprints are split into pages of about this size and spread across tasks.
PAGE_SIZE = 256

_SHINGLE_BATCH_SIZE = 2**15
_COMPARISON_BATCH_SIZE = 2**19

# At this many fingerprints or more, false positives with three segments cost more than the larger Hamming balls with two.
_TWO_SEGMENT_THRESHOLD = 2**30


def find_near_duplicates(
    docs: DataFrame,
    shingle_words: int = 4,
    max_distance: int = 4,
    seed: int = 42,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Return the integer id, 64-bit ``fingerprint`` and ``component_id`` of each input row.

    Fingerprints within Hamming distance ``max_distance`` share an edge, and ``component_id`` is the smallest
    id in the connected component. Shingles are built from the full text after ASCII lowercasing. A text with
    fewer than ``shingle_words`` words is a single shingle; null or blank text has fingerprint zero, which
    matches like any other. Duplicate rows get the same result. A row with a null id adds no edges and has a
    component only if a row with an id shares its fingerprint. Other columns are ignored, and empty input
    returns no rows.
    """
    if shingle_words < 1 or not 0 <= max_distance <= 11:
        raise ValueError(
            "shingle_words must be positive, and max_distance from 0 to 11"
        )
    texts = ensure_min_parallelism(
        docs.select(
            col(id_col).cast("bigint").alias("id"),
            null_to_empty(text_col).alias("text"),
        )
    )
    fingerprints = stored(
        texts.mapInArrow(
            partial(_fingerprint_batches, shingle_words, seed),
            "id bigint, fingerprint bigint",
        )
    )
    nodes = stored(
        fingerprints.filter("id is not null")
        .groupBy("fingerprint")
        .agg(F.min("id").alias("node"))
    )
    components = nodes.join(
        connected_components(build_similarity_edges(nodes, max_distance)),
        "node",
        "left",
    ).select("fingerprint", coalesce("component", "node").alias("component_id"))
    labelled = join_salted(fingerprints, components, "fingerprint", "left")
    return labelled.select(col("id").alias(id_col), "fingerprint", "component_id")


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = 4,
    max_distance: int = 4,
    seed: int = 42,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Keep the document with the smallest id in each ``find_near_duplicates`` component, with all columns unchanged.

    Rows that share an id are kept or dropped together. Rows with a null id are always kept.
    """
    components = find_near_duplicates(
        docs, shingle_words, max_distance, seed, id_col, text_col
    )
    duplicate_ids = components.filter(col(id_col) != col("component_id")).select(
        col(id_col).alias("copy")
    )
    aliased = AliasedFrame(docs)
    # Null ids never match. Use the partition id as their join key so they are not all shuffled to one task.
    keyed = aliased.rows.withColumn(
        "key", coalesce(aliased[id_col].cast("bigint"), spark_partition_id())
    )
    is_duplicate = (col("key") == col("copy")) & aliased[id_col].isNotNull()
    return aliased.restore(keyed.join(duplicate_ids, is_duplicate, "left_anti"))


def build_similarity_edges(
    fingerprints: DataFrame,
    max_distance: int,
    n_segments: int | None = None,
    page_size: int = PAGE_SIZE,
) -> DataFrame:
    """Build edges between the ``node`` ids of distinct ``fingerprint`` rows.

    The edges produce the same connected components as the full set of pairs within ``max_distance``.
    """
    n_segments = n_segments or (
        3 if fingerprints.count() < _TWO_SEGMENT_THRESHOLD else 2
    )
    cells, masks_by_segment = zip(*_segment_tables(n_segments, max_distance))
    entries = fingerprints.withColumn("cell", explode(array(*cells)))
    n_pages = ceil(F.count("*") / page_size).alias("n_pages")
    hot_cells = stored(entries.groupBy("cell").agg(n_pages).filter("n_pages > 1"))
    pages_per_cell = coalesce("n_pages", lit(1))
    pages = stored(
        look_up(entries, hot_cells, "cell")
        .groupBy("cell", pmod(xxhash64("fingerprint"), pages_per_cell).alias("page"))
        .agg(
            collect_list(struct("node", "fingerprint")).alias("members"),
            bit_and("fingerprint").alias("ones"),
            bit_and(bitwise_not("fingerprint")).alias("zeros"),
        )
    )

    # Hamming distance is symmetric, so each page probes only itself and earlier pages.
    probe_masks = array(*map(long_array, masks_by_segment))[
        shiftright("own_cell", 32).cast("int")
    ]
    neighbor_cells = (
        pages.toDF(*(f"own_{name}" for name in pages.columns))
        .withColumn("flipped", explode(probe_masks))
        .withColumn("cell", col("own_cell").bitwiseXOR(col("flipped")))
        .filter("cell <= own_cell")
    )
    last_page = when(col("flipped") == 0, col("own_page")).otherwise(pages_per_cell - 1)
    probes = (
        look_up(neighbor_cells, hot_cells, "cell")
        .withColumn("page", explode(sequence(lit(0), last_page)))
        .filter("flipped != 0 or page != own_page or size(own_members) > 1")
    )

    # Prune page pairs by a lower bound: the bits that differ for every pair of members. It is exact for single-entry pages.
    distance_lower_bound = expr("bit_count(own_ones & zeros | own_zeros & ones)")
    candidates = probes.join(pages, ["cell", "page"]).filter(
        distance_lower_bound <= max_distance
    )
    return candidates.select("own_members", "members").mapInArrow(
        lambda batches: spanning_edges(_verify_candidate_pairs(batches, max_distance)),
        EDGE_SCHEMA,
    )


def _segment_tables(
    n_segments: int, max_distance: int
) -> Iterator[tuple[Column, list[int]]]:
    """Yield the index cell expression and the Hamming ball's XOR masks for each segment that must be searched."""
    radius, remainder = divmod(max_distance, n_segments)
    for segment in range(n_segments if radius else remainder + 1):
        low, high = 64 * segment // n_segments, 64 * (segment + 1) // n_segments
        value = shiftrightunsigned("fingerprint", low).bitwiseAND(2 ** (high - low) - 1)
        segment_radius = radius if segment <= remainder else radius - 1
        bit_flips = (
            bits
            for count in range(segment_radius + 1)
            for bits in combinations(range(high - low), count)
        )
        yield value + (segment << 32), [
            sum(1 << bit for bit in bits) for bits in bit_flips
        ]


def _verify_candidate_pairs(
    batches: Iterable[pa.RecordBatch], max_distance: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the node pairs from candidate pages whose full fingerprints are within ``max_distance``."""
    for batch in batches:
        sizes = [
            pages.value_lengths().to_numpy().astype(np.int64) for pages in batch.columns
        ]
        starts = [lengths_to_offsets(page_sizes) for page_sizes in sizes]
        nodes, fingerprints = (
            [pages.flatten().field(name).to_numpy() for pages in batch.columns]
            for name in ("node", "fingerprint")
        )
        n_comparisons = sizes[0] * sizes[1]
        for rows in slice_by_size(n_comparisons, _COMPARISON_BATCH_SIZE):
            row_idx, pair_idx = expand_runs(n_comparisons[rows])
            left, right = np.divmod(pair_idx, sizes[1][rows][row_idx])
            left = left + starts[0][rows][row_idx]
            right = right + starts[1][rows][row_idx]
            is_match = (
                np.bitwise_count(
                    (fingerprints[0][left] ^ fingerprints[1][right]).view(np.uint64)
                )
                <= max_distance
            )
            yield nodes[0][left[is_match]], nodes[1][right[is_match]]


def _fingerprint_batches(
    shingle_words: int, seed: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        fingerprints = b"".join(
            _fingerprint(text.as_py(), shingle_words, seed)
            for text in batch["text"].cast(pa.binary())
        )
        yield pa.record_batch(
            {"id": batch["id"], "fingerprint": np.frombuffer(fingerprints, np.int64)}
        )


def _fingerprint(text: bytes, shingle_words: int, seed: int) -> bytes:
    """Compute the 8-byte SimHash: each bit is set if it is set in more than half of the shingle hashes."""
    words = text.lower().split()
    width = min(shingle_words, len(words))
    shingles = map(
        b" ".join, zip(*(islice(words, start, None) for start in range(width)))
    )
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, shingles, repeat(seed)), np.uint64)
    bit_counts = np.zeros(64, np.int64)
    for start in range(0, len(hashes), _SHINGLE_BATCH_SIZE):
        bits = np.unpackbits(hashes[start : start + _SHINGLE_BATCH_SIZE].view(np.uint8))
        bit_counts += bits.reshape(-1, 64).sum(axis=0, dtype=np.uint16)
    return np.packbits(2 * bit_counts > len(hashes)).tobytes()
