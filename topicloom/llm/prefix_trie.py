"""Build a prefix trie of conversation turns and compute the potential savings from prefix caching.

1. Dictionary-encode each distinct turn by its digest to avoid shuffling text.
2. Split each encoded conversation into segments, one per depth band. Most conversations have a single segment. Later
   segments are anchored by a digest of the preceding turns, so each band is an independent forest.
3. Range-partition and sort the segments, then split each partition into shards of bounded size. The sort key includes
   the conversation id, so duplicate conversations can also be split across shards.
4. Build a ternary search tree per shard to compute its nodes and their aggregates.
5. Merge the boundary nodes in Spark. Only nodes on a shard's first or last path can also appear in other shards.

A deeper node belongs to a subtree if and only if its smallest conversation id passes through the subtree's root. Later
bands are therefore built first, and each conversation carries its nodes' totals up, regardless of the number of bands.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Iterable, Iterator
from functools import partial
from itertools import batched, groupby
from operator import attrgetter, itemgetter
from typing import NamedTuple

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    base64,
    bit_xor,
    coalesce,
    col,
    collect_list,
    concat,
    conv,
    count_if,
    desc,
    explode,
    expr,
    lit,
    monotonically_increasing_id,
    octet_length,
    row_number,
    sha2,
    sort_array,
    struct,
    substring,
    to_json,
    unhex,
    when,
    zeroifnull,
)
from pyspark.sql.pandas.types import from_arrow_schema

from topicloom.llm.frames import (
    AliasedFrame,
    look_up,
    null_to_empty,
    get_shuffle_partitions,
    stored,
)
from topicloom.llm.numbering import add_row_number_by_key
from topicloom.llm.ternary_tree import ROOT, TernaryTree

SHARD_TURNS = 100_000
BAND_TURNS = 4_096

_SHARDS_PER_TASK = 32
_DIGEST_BATCH_SIZE = 10_000

# Number of anchor symbols before the turns in a segment's path: the band and the two halves of a digest.
_ANCHOR_LENGTH = 3

# Contributions from later bands to ``n_leaves`` and ``saved_tokens`` of the nodes on a segment's path.
_DESCENDANT_COLUMNS = ("leaves_below", "saved_below")

_TOTAL_COLUMNS = ("n_convs", "n_children", "n_leaves", "saved_tokens", "n_ends")
_NUMERIC_COLUMNS = (
    "conv_id",
    "depth",
    "parent_conv_id",
    *_TOTAL_COLUMNS,
    "size",
    "band",
    "shard",
)
_RESULT_COLUMNS = (
    "conv_id",
    "depth",
    "parent_conv_id",
    *_TOTAL_COLUMNS[:-1],
    "ends_sha256",
    "n_ends",
    "size",
)

# Shard boundary nodes have a ``prefix`` digest and store the ids of conversations ending there as unhashed text.
_NODE_SCHEMA = pa.schema(
    dict.fromkeys(_NUMERIC_COLUMNS, pa.int64())
    | dict.fromkeys(("ends_sha256", "ends", "prefix", "parent_prefix"), pa.string())
)


class _Segment(NamedTuple):
    path: list[int]
    id: int
    sizes: list[int]
    leaves_below: int
    saved_below: int


def build_prefix_trie(
    turns: DataFrame,
    conversations: DataFrame | None = None,
    size_col: str | None = None,
    shard_turns: int = SHARD_TURNS,
    band_turns: int = BAND_TURNS,
    id_col: str = "conv_id",
    turn_col: str = "turn",
    role_col: str = "role",
    text_col: str = "text",
) -> DataFrame:
    """Return one row per distinct conversation prefix, including the empty root. Turns are compared by role and text.

    A node is keyed by its ``depth`` and ``conv_id``, the smallest integer id among the conversations sharing its
    prefix. The other columns are ``parent_conv_id`` (null for the root), ``n_convs`` (conversations sharing the prefix),
    ``n_children``, ``n_leaves`` (leaves in the subtree, including the node itself), ``saved_tokens`` (the subtree's sum
    of ``size * (n_convs - 1)``), ``ends_sha256`` (hash of the ascending, comma-separated ids of conversations ending
    here), ``n_ends`` (their count) and ``size`` (the UTF-8 byte length of the last turn's text, or the maximum
    ``size_col`` value for that turn, such as a token count).

    Turns are ordered by turn number (nulls first), then role and text. A null role or text is treated as empty and a
    null size as 0. Text is never truncated, and duplicate rows count as separate turns. Rows with a null conversation
    id are dropped. ``conversations`` may supply additional ids, which have no turns and end at the root. Other columns
    are ignored, and the result is empty if there are no conversations. Each task buffers about ``shard_turns`` turn ids
    and processes conversations of any length in chunks of ``band_turns``. Neither setting affects the result.
    """
    if min(shard_turns, band_turns) < 1:
        raise ValueError("shard_turns and band_turns must be positive")
    aliased = AliasedFrame(turns)
    text = null_to_empty(aliased[text_col])
    size = (
        octet_length(text) if size_col is None else coalesce(aliased[size_col], lit(0))
    )
    normalized_df = aliased.rows.select(
        aliased[id_col].cast("bigint").alias("id"),
        aliased[turn_col].alias("turn"),
        null_to_empty(aliased[role_col]).alias("role"),
        text.alias("text"),
        size.cast("bigint").alias("size"),
    )
    digests = stored(_with_digests(normalized_df.dropna(subset="id")))
    numbered_turns = add_row_number_by_key(
        _encoded(digests), "id", ["turn", "tie_break"], shard_turns * _SHARDS_PER_TASK
    )
    extra_ids = (
        None
        if conversations is None
        else conversations.select(col(id_col).cast("bigint").alias("id"))
    )
    segments = stored(_build_segments(numbered_turns, extra_ids, band_turns))
    n_turns, max_band = segments.agg(
        F.sum(F.size("path") + _ANCHOR_LENGTH), F.max("band")
    ).first()
    n_partitions = max(
        math.ceil((n_turns or 0) / (shard_turns * _SHARDS_PER_TASK)),
        get_shuffle_partitions(turns.sparkSession),
    )

    anchored_df = _with_anchors(segments, band_turns).withColumns(
        dict.fromkeys(_DESCENDANT_COLUMNS, lit(0))
    )
    if max_band:
        descendant_nodes = _build_nodes(
            anchored_df.where("band > 0"), n_partitions, shard_turns
        )
        anchored_df = anchored_df.drop(*_DESCENDANT_COLUMNS).join(
            _descendant_totals(segments, descendant_nodes), ["id", "band"]
        )
    band_depth = col("depth") - _ANCHOR_LENGTH
    is_in_band = band_depth.between(1, band_turns) | (
        (band_depth == 0) & (col("band") == 0)
    )
    position_cols = {
        "depth": col("band") * band_turns + band_depth,
        "parent_conv_id": when(band_depth > 0, col("parent_conv_id")),
    }
    return (
        _build_nodes(anchored_df, n_partitions, shard_turns)
        .where(is_in_band)
        .withColumns(position_cols)
        .select(*_RESULT_COLUMNS)
    )


def _with_digests(turns: DataFrame) -> DataFrame:
    """Replace each turn's content with a ``digest``, retaining role and text only where needed as a sort tiebreaker."""
    ids_with_ties = (
        turns.groupBy("id", "turn")
        .count()
        .where("count > 1")
        .select("id", lit(True).alias("has_ties"))
        .distinct()
    )
    content = concat(octet_length("role").cast("string"), lit(":"), "role", "text")
    digest = base64(unhex(sha2(content, 256))).alias("digest")
    tie_break = when(col("has_ties"), struct("role", "text")).alias("tie_break")
    return look_up(turns, stored(ids_with_ties), "id").select(
        "id", "turn", tie_break, digest, "size"
    )


def _encoded(digests: DataFrame) -> DataFrame:
    """Dictionary-encode the turns, replacing each digest with its ``symbol`` and maximum ``size``."""
    distinct_digests = digests.groupBy("digest").agg(F.max("size").alias("size"))
    dictionary = stored(
        distinct_digests.withColumn("symbol", monotonically_increasing_id())
    )
    return stored(look_up(digests.drop("size"), dictionary, "digest").drop("digest"))


def _build_segments(
    numbered_turns: DataFrame, extra_ids: DataFrame | None, band_turns: int
) -> DataFrame:
    """Collect the ordered turn symbols (``path``) and their ``sizes`` per conversation ``id`` and ``band``.

    Each segment overlaps the next by one turn so that its last node's children are counted. A conversation that exactly
    fills a band gets an empty segment in the next one, so that band's root includes all of its conversations.
    """
    bands = expr(
        f"sequence(greatest((number - 2) div {band_turns}, 0), number div {band_turns})"
    )
    step = when(
        col("number") > col("band") * band_turns, struct("number", "symbol", "size")
    )
    banded_df = numbered_turns.withColumn("band", explode(bands)).select(
        "id", "band", step.alias("step")
    )
    if extra_ids is not None:
        banded_df = banded_df.unionByName(
            extra_ids.dropna().withColumn("band", lit(0)), allowMissingColumns=True
        )
    grouped_df = banded_df.groupBy("id", "band").agg(
        sort_array(collect_list("step")).alias("steps")
    )
    return grouped_df.select(
        "id",
        "band",
        col("steps.symbol").alias("path"),
        col("steps.size").alias("sizes"),
    )


def _with_anchors(segments: DataFrame, band_turns: int) -> DataFrame:
    """Prepend an anchor to each segment. Its digest is the cumulative XOR of the preceding segments' 120-bit hashes."""
    digest = sha2(to_json(struct("band", F.slice("path", 1, band_turns))), 256)
    full_segment_digests = segments.where(F.size("path") >= band_turns).select(
        "id", col("band") + 1, digest
    )
    digest_halves = (
        conv(substring("digest", start, 15), 16, 10).cast("bigint") for start in (1, 16)
    )
    cumulative_window = Window.partitionBy("id").orderBy("band")
    anchor = array(
        "band", *(bit_xor(half).over(cumulative_window) for half in digest_halves)
    )
    anchors = full_segment_digests.toDF("id", "band", "digest").select(
        "id", "band", anchor.alias("anchor")
    )

    zeros = lit([0] * _ANCHOR_LENGTH).cast("array<bigint>")
    first_band_df = segments.where("band = 0").withColumn("anchor", zeros)
    anchored_df = first_band_df.unionByName(
        segments.where("band > 0").join(anchors, ["id", "band"])
    )
    return anchored_df.withColumns(
        {"path": concat("anchor", "path"), "sizes": concat(zeros, "sizes")}
    ).drop("anchor")


def _descendant_totals(segments: DataFrame, descendant_nodes: DataFrame) -> DataFrame:
    """For each segment, sum the contributions of its conversation's nodes in all later bands.

    A segment's first node is subtracted because the previous band has already counted it, as a leaf.
    """
    node_savings = (col("n_convs") - 1) * col("size")
    first_nodes = descendant_nodes.where(col("depth") == _ANCHOR_LENGTH + 1)
    deltas = first_nodes.select(
        "conv_id",
        col("band") - 1,
        col("n_leaves") - 1,
        col("saved_tokens") - node_savings,
    )
    segment_deltas = segments.select("id", "band").join(
        deltas.toDF("id", "band", *_DESCENDANT_COLUMNS), ["id", "band"], "left"
    )
    bottom_up_window = Window.partitionBy("id").orderBy(desc("band"))
    return segment_deltas.withColumns(
        {
            name: F.sum(zeroifnull(name)).over(bottom_up_window)
            for name in _DESCENDANT_COLUMNS
        }
    )


def _build_nodes(segments: DataFrame, n_partitions: int, shard_turns: int) -> DataFrame:
    """Build the trie from anchored segments, returning one row per node."""
    sorted_segments = segments.repartitionByRange(
        n_partitions, "path", "id"
    ).sortWithinPartitions("path", "id")
    nodes = stored(
        sorted_segments.mapInArrow(
            partial(_build_partition_nodes, shard_turns),
            from_arrow_schema(_NODE_SCHEMA),
        )
    )
    merged_nodes = stored(_merge_boundary_nodes(nodes.where(col("prefix").isNotNull())))
    parents = merged_nodes.select(
        col("prefix").alias("parent_prefix"), col("conv_id").alias("merged_parent")
    )
    all_nodes = nodes.where(col("prefix").isNull()).unionByName(
        merged_nodes, allowMissingColumns=True
    )
    parent_id = coalesce("merged_parent", "parent_conv_id")
    return look_up(all_nodes, parents, "parent_prefix").withColumn(
        "parent_conv_id", parent_id
    )


def _build_partition_nodes(
    shard_turns: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Split a partition into shards and yield their nodes. Shard ids follow the global sort order across partitions."""
    shard_id = TaskContext.get().partitionId() << 32
    buffer = []
    n_turns = 0
    for batch in batches:
        for segment in map(
            _Segment, *(batch[name].to_pylist() for name in _Segment._fields)
        ):
            buffer.append(segment)
            n_turns += len(segment.path)
            if n_turns >= shard_turns:
                yield _build_shard_nodes(shard_id, buffer)
                shard_id, buffer, n_turns = shard_id + 1, [], 0
    if buffer:
        yield _build_shard_nodes(shard_id, buffer)


def _build_shard_nodes(shard_id: int, segments: list[_Segment]) -> pa.RecordBatch:
    """Build a local trie from one shard's sorted segments, ignoring all other shards."""
    path_groups = [list(group) for _, group in groupby(segments, attrgetter("path"))]
    tree = TernaryTree([group[0].path for group in path_groups])
    source_segments = [path_groups[path_index][0] for path_index in tree.makers]
    n_convs, n_children, n_leaves, saved_tokens, n_ends, sizes, depths, parents = (
        [0] * len(tree) for _ in range(8)
    )
    min_ids = [math.inf] * len(tree)
    end_ids = [""] * len(tree)
    for node, group in zip(tree.ends, path_groups):
        min_ids[node], end_ids[node] = group[0].id, ",".join(
            str(segment.id) for segment in group
        )
        n_convs[node] = n_ends[node] = len(group)
        n_leaves[node] = sum(segment.leaves_below for segment in group)
        saved_tokens[node] = sum(segment.saved_below for segment in group)

    for node, parent, depth in reversed(list(tree.walk())):
        parents[node], depths[node], sizes[node] = (
            parent,
            depth,
            source_segments[node].sizes[depth - 1],
        )
        n_leaves[node] += n_children[node] == 0
        saved_tokens[node] += (n_convs[node] - 1) * sizes[node]
        min_ids[parent] = min(min_ids[parent], min_ids[node])
        n_children[parent] += 1
        for total in (n_convs, n_leaves, saved_tokens):
            total[parent] += total[node]

    prefixes = _prefix_digests(tree.ends[0], tree, parents) | _prefix_digests(
        tree.ends[-1], tree, parents
    )
    totals = (n_convs, n_children, n_leaves, saved_tokens, n_ends)
    numeric_cols = [
        min_ids,
        depths,
        [None, *(min_ids[parent] for parent in parents[1:])],
        *totals,
        sizes,
    ]
    string_cols = [
        [
            None if node in prefixes else hashlib.sha256(ids.encode()).hexdigest()
            for node, ids in enumerate(end_ids)
        ],
        [ids if ids and node in prefixes else None for node, ids in enumerate(end_ids)],
        [prefixes.get(node) for node in range(len(tree))],
        [None, *map(prefixes.get, parents[1:])],
    ]
    bands = [segment.path[0] for segment in source_segments]
    return pa.record_batch(
        [*numeric_cols, bands, [shard_id] * len(tree), *string_cols], _NODE_SCHEMA
    )


def _prefix_digests(
    end_node: int, tree: TernaryTree, parents: list[int]
) -> dict[int, str]:
    """Map a node and each of its ancestors to a digest of its path from the root, which identifies it across shards."""
    path_nodes, hasher = [end_node], hashlib.sha256()
    while path_nodes[-1] != ROOT:
        path_nodes.append(parents[path_nodes[-1]])
    digests = {}
    for node in reversed(path_nodes):
        hasher.update(tree.symbols[node].to_bytes(8))
        digests[node] = hasher.hexdigest()
    return digests


def _merge_boundary_nodes(partial_nodes: DataFrame) -> DataFrame:
    """Merge the per-shard partial aggregates of each boundary node.

    A shard treats a node as complete even if it continues in a later shard: it is counted as a child, possibly as a
    leaf, and one conversation is excluded from its savings. These nodes form a path from the shard's root, so
    cumulative sums along that path correct all three totals.
    """
    last_shards = partial_nodes.groupBy("prefix").agg(
        F.max("shard").alias("last_shard")
    )
    continued_nodes = (
        partial_nodes.drop("ends")
        .join(last_shards, "prefix")
        .where("shard < last_shard")
    )
    bottom_up_window = Window.partitionBy("shard").orderBy(desc("depth"))
    corrections = continued_nodes.select(
        "prefix",
        (-(row_number().over(bottom_up_window) > 1).cast("bigint")).alias("n_children"),
        (-count_if(col("n_children") == 0).over(bottom_up_window)).alias("n_leaves"),
        F.sum("size").over(bottom_up_window).alias("saved_tokens"),
    )
    min_aggs = [
        F.min(name).alias(name)
        for name in ("conv_id", "depth", "size", "band", "parent_prefix")
    ]
    by_prefix = partial_nodes.unionByName(
        corrections, allowMissingColumns=True
    ).groupBy("prefix")
    merged_nodes = by_prefix.agg(
        *min_aggs, *(F.sum(name).alias(name) for name in _TOTAL_COLUMNS)
    )

    # The ids must be hashed in order. Each shard's ids arrive as one string, and a task holds only a few at a time.
    end_ids = (
        partial_nodes.dropna(subset="ends")
        .repartition("prefix")
        .sortWithinPartitions("prefix", "shard")
    )
    digests = end_ids.select("prefix", "ends").mapInArrow(
        _digest_ends, "prefix string, ends_sha256 string"
    )
    return merged_nodes.join(digests, "prefix", "left").fillna(
        hashlib.sha256().hexdigest(), "ends_sha256"
    )


def _digest_ends(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    def iter_digests() -> Iterator[tuple[str, str]]:
        rows = (
            row
            for batch in batches
            for row in zip(batch["prefix"].to_pylist(), batch["ends"])
        )
        for prefix, group in groupby(rows, itemgetter(0)):
            hasher = hashlib.sha256()
            for index, (_, ids) in enumerate(group):
                hasher.update(b"," * (index > 0) + ids.as_buffer().to_pybytes())
            yield prefix, hasher.hexdigest()

    for chunk in batched(iter_digests(), _DIGEST_BATCH_SIZE):
        yield pa.record_batch(list(zip(*chunk)), ["prefix", "ends_sha256"])
