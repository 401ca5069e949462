"""Sort-based exact deduplication using only built-in Spark functions.

Normalized texts are range-partitioned on sampled boundaries, Spark's external sort makes duplicates adjacent,
and each text is compared in full with the previous one. A boundary may fall inside a duplicate group, which
spreads a large group over many tasks; runs that touch a boundary are merged afterwards.
"""

from __future__ import annotations

from collections.abc import Callable
from typing import Literal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    broadcast,
    coalesce,
    col,
    concat,
    count,
    count_if,
    desc_nulls_last,
    first,
    lag,
    lit,
    lower,
    regexp_replace,
    row_number,
    rpad,
    sha2,
    spark_partition_id,
    struct,
    substring,
    trim,
    when,
    xxhash64,
)

from topicloom.llm.frames import AliasedFrame, null_to_empty, stored
from topicloom.llm.ranges import RangeBoundaries, sortable_hex

Normalizer = Callable[[Column], Column]
KeepPolicy = Literal["smallest", "largest"]

_LEADING_BYTES = 24


def unchanged(text: Column) -> Column:
    """Return the text as is, so that only identical texts match."""
    return text


def normalize_case_and_whitespace(text: Column) -> Column:
    """Lowercase the text, collapse whitespace to single spaces and trim it."""
    return trim(regexp_replace(lower(text), r"\s+", " "))


def find_exact_duplicates(
    docs: DataFrame,
    normalize: Normalizer = unchanged,
    keep: KeepPolicy = "smallest",
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Return each input row's id, ``keep_id``, ``group_size``, ``kept`` and the normalized text's ``text_sha256``.

    Null texts are treated as empty, and texts are compared in full regardless of length. Exactly one row
    per group is kept, even among identical rows; null ids have the lowest priority. Other columns are
    ignored, and empty input returns no rows.
    """
    aliased = AliasedFrame(docs.select(id_col, text_col))
    digest = sha2(col("content"), 256).alias("text_sha256")
    marked = _mark_duplicates(aliased, normalize, keep, id_col, text_col, digest)
    return marked.select(
        col("id").alias(id_col), "keep_id", "group_size", "kept", "text_sha256"
    )


def drop_exact_duplicates(
    docs: DataFrame,
    normalize: Normalizer = unchanged,
    keep: KeepPolicy = "smallest",
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Return the rows that ``find_exact_duplicates`` keeps, with all columns unchanged. Texts are shuffled once."""
    aliased = AliasedFrame(docs)
    row = when(col("leads"), struct(*aliased.columns)).alias("row")
    return aliased.restore(
        _mark_duplicates(aliased, normalize, keep, id_col, text_col, row)
        .filter("kept")
        .select("row.*")
    )


def _mark_duplicates(
    aliased: AliasedFrame,
    normalize: Normalizer,
    keep: KeepPolicy,
    id_col: str,
    text_col: str,
    extra_expr: Column,
) -> DataFrame:
    """Compute each row's ``id``, ``keep_id``, ``group_size`` and ``kept``, and evaluate ``extra_expr`` on the sorted rows."""
    if keep not in ("smallest", "largest"):
        raise ValueError('keep must be "smallest" or "largest"')
    keep_order = asc_nulls_last if keep == "smallest" else desc_nulls_last
    content = normalize(null_to_empty(aliased[text_col]))

    # Keep boundary keys short: a content hash orders texts with the same prefix, and a salt orders their duplicates.
    content_key = concat(
        rpad(
            F.hex(substring(content.cast("binary"), 1, _LEADING_BYTES)),
            2 * _LEADING_BYTES,
            "0",
        ),
        sortable_hex(xxhash64(content)),
    )
    salted = aliased.rows.withColumn(
        "copy", xxhash64(aliased[id_col], spark_partition_id())
    )
    partition_key = concat(content_key, sortable_hex(col("copy")))
    boundaries = RangeBoundaries.sample(salted, partition_key)
    at_boundary = boundaries.at(col("range") - 1).startswith(
        content_key
    ) | boundaries.at(col("range")).startswith(content_key)

    range_window = Window.partitionBy("range").orderBy("content", keep_order("id"))
    running_window = range_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    runs = stored(
        boundaries.deal(salted, partition_key)
        .withColumns(
            {"id": aliased[id_col], "content": content, "at_splitter": at_boundary}
        )
        .withColumn(
            "leads", ~lag("content").over(range_window).eqNullSafe(col("content"))
        )
        .select(
            "id",
            "range",
            "leads",
            count_if("leads").over(running_window).alias("run"),
            when(col("leads") & col("at_splitter"), col("content")).alias(
                "split_content"
            ),
            extra_expr,
        )
        .withColumns(
            {
                "run_id": F.max(when(col("leads"), col("id"))).over(
                    Window.partitionBy("range", "run")
                ),
                "run_size": count("*").over(Window.partitionBy("range", "run")),
            }
        )
    )

    # A range has one boundary run at each end, so this table scales with the partition count, not the row count.
    content_window = Window.partitionBy("split_content")
    priority_window = content_window.orderBy(keep_order("run_id"), "range")
    merged_runs = runs.filter(col("split_content").isNotNull()).select(
        "range",
        "run",
        first("run_id").over(priority_window).alias("group_id"),
        F.sum("run_size").over(content_window).alias("total"),
        (row_number().over(priority_window) == 1).alias("wins"),
    )
    return runs.join(broadcast(merged_runs), ["range", "run"], "left").withColumns(
        {
            "keep_id": coalesce("group_id", "run_id"),
            "group_size": coalesce("total", "run_size"),
            "kept": col("leads") & coalesce("wins", lit(True)),
        }
    )
