"""Render logged conversations for training, dropping snapshots that are prefixes of longer conversations.

Chat logs often store a new snapshot of a conversation after every turn. Each turn gets a 128-bit hash of its rank
and content, and the cumulative XOR of these gives a rolling hash of every prefix. A conversation whose full hash
matches a proper prefix of another is a snapshot, and an anti-join removes it. Deduplication shuffles only hashes,
in segments of bounded size; the texts are shuffled once, for rendering.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    approx_count_distinct,
    array,
    array_append,
    array_contains,
    array_remove,
    bit_xor,
    ceil,
    coalesce,
    col,
    collect_set,
    concat,
    concat_ws,
    count,
    expr,
    floor,
    greatest,
    length,
    lit,
    regexp_replace,
    replace,
    row_number,
    size,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
    zeroifnull,
)

from topicloom.llm.frames import look_up, null_to_empty, stored
from topicloom.llm.ranges import sortable_hex

_HASH_HALVES = ("high", "low")

# Approximate turns per segment when ranking and hashing long conversations. Does not affect the output.
SEGMENT_TURNS = 512


@dataclass(frozen=True)
class ChatTemplate:
    """Turn format: ``before_role + role + before_text + text + after_text``. Defaults to ChatML."""

    before_role: str = "<|im_start|>"
    before_text: str = "\n"
    after_text: str = "<|im_end|>\n"
    trained_roles: tuple[str, ...] = ("assistant",)

    @property
    def markers(self) -> list[str]:
        """Delimiters that mark turn boundaries for the model. Single characters and whitespace do not qualify."""
        parts = (self.before_role, self.before_text, self.after_text)
        return [part.strip() for part in parts if len(part.strip()) > 1]


def format_chats(
    turns: DataFrame,
    template: ChatTemplate = ChatTemplate(),
    part_turns: int | None = None,
    id_col: str = "conv_id",
    turn_col: str = "turn",
    role_col: str = "role",
    text_col: str = "text",
) -> DataFrame:
    """Render conversations that are not a prefix of another, keeping the smallest id among duplicates.

    Returns the id, ``part``, ``n_parts``, ``n_turns`` (per conversation), ``n_copies`` (identical conversations,
    including this one), the rendered ``text``, ``trained_spans`` (zero-based, end-exclusive character ranges to
    train on) and ``n_escaped``. By default each conversation is one row, regardless of turn count or text length.
    Set ``part_turns`` to split it into parts of that many turns, so that no task has to hold all of it.

    Turn numbers are only used for ordering: turns are compared by role and text. Duplicate rows count once.
    Distinct turns that share a number are all kept and ordered by hash; turns with a null number sort first.
    To prevent content from injecting a turn, template markers in a text or role are escaped with a backslash, and
    ``before_text`` in a role is replaced by one; ``n_escaped`` counts the affected turns. Null roles become ``unknown``
    and null texts become empty. Rows with a null id are dropped. Other columns are ignored, and empty input returns no rows.
    """
    if part_turns is not None and part_turns < 1:
        raise ValueError("part_turns must be positive")
    normalized = turns.select(
        col(id_col).alias("id"),
        col(turn_col).cast("bigint").alias("turn"),
        coalesce(role_col, lit("unknown")).alias("role"),
        null_to_empty(text_col).alias("text"),
    )
    segmented = _with_segments(
        normalized.filter("id is not null").select("*", *_hash_columns("role", "text"))
    )
    hashes = stored(segmented.select("id", "segment", "turn", *_HASH_HALVES).distinct())
    segment_sizes = hashes.groupBy("id", "segment").count()
    segment_offsets = stored(
        segment_sizes.select(
            "id",
            "segment",
            zeroifnull(F.sum("count").over(_preceding_segments_window())).alias(
                "first_rank"
            ),
        )
    )

    sorted_turns = sort_array(
        collect_set(struct("turn", *_HASH_HALVES, "role", "text", "is_escaped"))
    ).alias("turns")
    if part_turns is None:
        parts = (
            _escape_markers(segmented, template)
            .groupBy("id")
            .agg(lit(0).cast("bigint").alias("part"), sorted_turns)
        )
    else:
        ranked = _escape_markers(
            _rank_turns(segmented.distinct(), segment_offsets), template
        )
        parts = ranked.groupBy("id", expr(f"rank div {part_turns}").alias("part")).agg(
            sorted_turns
        )
    return parts.join(
        _find_maximal_conversations(_rank_turns(hashes, segment_offsets)), "id"
    ).select(
        col("id").alias(id_col),
        "part",
        ceil(col("n_turns") / (part_turns or col("n_turns"))).alias("n_parts"),
        "n_turns",
        "n_copies",
        concat_ws(
            "", transform("turns", lambda turn: concat(*_render_turn(turn, template)))
        ).alias("text"),
        _trained_spans(col("turns"), template).alias("trained_spans"),
        size(array_remove("turns.is_escaped", False)).alias("n_escaped"),
    )


def _hash_columns(*columns: str) -> list[Column]:
    return [xxhash64(lit(half), *columns).alias(half) for half in _HASH_HALVES]


def _preceding_segments_window() -> WindowSpec:
    """Return a window over all earlier segments of the same conversation."""
    return (
        Window.partitionBy("id")
        .orderBy("segment")
        .rowsBetween(Window.unboundedPreceding, -1)
    )


def _with_segments(turns: DataFrame) -> DataFrame:
    """Add a ``segment`` key that preserves turn order and covers a bounded number of a conversation's turns.

    A segment is a range of turn numbers. When many turns share a number, it is one number plus a hash range.
    """
    span = greatest(expr(f"turn div {SEGMENT_TURNS}"), lit(0))
    with_spans = turns.withColumn("span", xxhash64("id", span))
    n_buckets = ceil(
        approx_count_distinct(xxhash64("turn", "high"), 0.1) / SEGMENT_TURNS
    ).alias("lanes")
    skewed_spans = stored(with_spans.groupBy("span").agg(n_buckets).filter("lanes > 2"))
    bucket = floor((col("high") / 2.0**64 + 0.5) * col("lanes"))
    turn_key = coalesce(concat(lit("1"), sortable_hex(col("turn"))), lit("0"))
    segment = concat(
        sortable_hex(span), null_to_empty(concat(turn_key, sortable_hex(bucket)))
    )
    return look_up(with_spans, skewed_spans, "span").withColumn("segment", segment)


def _rank_turns(turns: DataFrame, segment_offsets: DataFrame) -> DataFrame:
    """Add each turn's zero-based ``rank`` within its conversation. Expects deduplicated turns."""
    rank_in_segment = row_number().over(
        Window.partitionBy("id", "segment").orderBy("turn", *_HASH_HALVES)
    )
    return turns.join(segment_offsets, ["id", "segment"]).withColumn(
        "rank", col("first_rank") + rank_in_segment - 1
    )


def _find_maximal_conversations(ranked: DataFrame) -> DataFrame:
    """Return ``id``, ``n_turns`` and ``n_copies`` for each distinct conversation that is not a prefix of another."""
    hashes = ranked.select(
        "id", "segment", "rank", *_hash_columns("rank", *_HASH_HALVES)
    )
    conversation_window = Window.partitionBy("id")
    segments = stored(
        hashes.groupBy("id", "segment")
        .agg(
            count("*").alias("size"),
            *(bit_xor(half).alias(half) for half in _HASH_HALVES),
        )
        .select(
            "id",
            "segment",
            (count("*").over(_preceding_segments_window()) == 0).alias("is_first"),
            F.sum("size").over(conversation_window).alias("n_turns"),
            struct(
                *(
                    zeroifnull(bit_xor(half).over(_preceding_segments_window())).alias(
                        half
                    )
                    for half in _HASH_HALVES
                )
            ).alias("carry"),
            struct(
                *(
                    bit_xor(half).over(conversation_window).alias(half)
                    for half in _HASH_HALVES
                )
            ).alias("whole"),
        )
    )

    running_window = Window.partitionBy("id", "segment").orderBy("rank")
    rolling_hash = struct(
        *(
            bit_xor(half)
            .over(running_window)
            .bitwiseXOR(col("carry")[half])
            .alias(half)
            for half in _HASH_HALVES
        )
    )
    prefixes = hashes.join(segments, ["id", "segment"]).select(
        "whole", rolling_hash.alias("prefix")
    )
    proper_prefixes = (
        prefixes.filter("prefix != whole")
        .select(col("prefix").alias("whole"))
        .distinct()
    )
    duplicate_groups = segments.filter("is_first").groupBy("whole", "n_turns")
    deduplicated = duplicate_groups.agg(
        F.min("id").alias("id"), count("*").alias("n_copies")
    )
    return deduplicated.join(proper_prefixes, "whole", "left_anti").drop("whole")


def _escape_markers(turns: DataFrame, template: ChatTemplate) -> DataFrame:
    """Escape template markers in ``role`` and ``text``, and flag modified turns with ``is_escaped``."""

    def escape(content: Column) -> Column:
        # The lookahead also matches overlapping markers; the substring check skips the regex for most texts.
        pattern = "|".join(rf"\Q{marker}\E" for marker in template.markers)
        has_marker = array_contains(
            array(lit(False), *map(content.contains, template.markers)), True
        )
        return when(
            has_marker, regexp_replace(content, f"(?={pattern})(.)", r"$1\\")
        ).otherwise(content)

    role = escape(replace("role", lit(template.before_text), lit("\\")))
    text = escape(col("text"))
    escaped = turns.withColumns({"safe_role": role, "safe_text": text})
    is_escaped = expr("safe_role != role or safe_text != text")
    return escaped.withColumns(
        {"role": col("safe_role"), "text": col("safe_text"), "is_escaped": is_escaped}
    )


def _render_turn(turn: Column, template: ChatTemplate) -> tuple[Column, Column]:
    """Return a turn's role header and its body, including the closing delimiter."""
    header = concat(lit(template.before_role), turn["role"], lit(template.before_text))
    return header, concat(turn["text"], lit(template.after_text))


def _trained_spans(turns: Column, template: ChatTemplate) -> Column:
    def add_turn(acc: Column, turn: Column) -> Column:
        header, body = _render_turn(turn, template)
        start = acc["length"] + length(header)
        end = start + length(body)
        extended_spans = array_append(
            acc["spans"], struct(start.alias("start"), end.alias("end"))
        )
        spans = when(
            turn["role"].isin(*template.trained_roles), extended_spans
        ).otherwise(acc["spans"])
        return struct(spans.alias("spans"), end.alias("length"))

    empty_spans = array().cast("array<struct<start: int, end: int>>")
    return aggregate(
        turns, struct(empty_spans.alias("spans"), lit(0).alias("length")), add_turn
    )["spans"]
