"""Splittable, element-by-element reader for files that each contain a single JSON array of any size.

A task that starts mid-file knows neither its nesting depth nor whether it is inside a string. It therefore splits
its input into chunks and computes a structural summary (an outline) of each for both quote states. Running sums over
a file's outlines then determine the actual state, which commas delimit array elements, and how many elements precede
each chunk. Only the outlines and the two elements that cross each chunk's boundaries are shuffled.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_size,
    arrow_udf,
    broadcast,
    coalesce,
    col,
    collect_list,
    concat,
    element_at,
    explode,
    inline,
    lit,
    monotonically_increasing_id,
    posexplode_outer,
    raise_error,
    row_number,
    shiftleft,
    size,
    sort_array,
    struct,
    substr,
    transform,
    when,
    xxhash64,
)
from pyspark.sql.pandas.types import from_arrow_schema

from topicloom.functions.parsing import parse_json
from topicloom.functions.reuse import let
from topicloom.operators.distribution import is_broadcastable
from topicloom.sources.files import list_files
from topicloom.sources.scratch import materialize

# Spark buffers about a hundred rows in memory when reading them back, so chunks must be small.
CHUNK_BYTES = 2**17

# A chunk's net change in nesting depth, plus the relative depth and byte offsets of its shallowest commas.
_OUTLINE_TYPE = pa.struct(
    {"rise": pa.int64(), "level": pa.int64(), "commas": pa.list_(pa.int32())}
)
_CHUNK_SCHEMA = pa.schema(
    {
        "file": pa.int64(),
        "split": pa.int64(),
        "chunk": pa.int64(),
        "data": pa.binary(),
        "n_quotes": pa.int64(),
        "outlines": pa.list_(_OUTLINE_TYPE),
    }
)

_IS_STRUCTURAL_CHAR = np.isin(np.arange(256), list(b'",[]{}'))
_DEPTH_DELTA = np.isin(np.arange(256), list(b"[{")).astype(np.int64) - np.isin(
    np.arange(256), list(b"]}")
)


def read_json_array(
    spark: SparkSession, path: str, element_type: str, chunk_bytes: int = CHUNK_BYTES
) -> DataFrame:
    """Read JSON array files into ``position`` and ``element`` rows, failing on any file that is not a single array.

    With files sorted by name, positions start at 0 in the first, 2**32 in the second, etc. Empty files are skipped.
    """
    # Spark can split a file after any separator, and there is one between every two consecutive elements.
    separator = "}" if element_type.startswith("struct") else ","
    fragments = spark.read.text(
        path, lineSep=separator, recursiveFileLookup=True
    ).select(
        xxhash64("_metadata.file_path").alias("file"),
        col("_metadata.file_block_start").alias("split"),
        monotonically_increasing_id().alias("chunk"),
        col("value").cast("binary"),
    )
    build_chunks = partial(_build_outlined_chunks, separator.encode(), chunk_bytes)
    chunks = materialize(
        fragments.mapInArrow(build_chunks, from_arrow_schema(_CHUNK_SCHEMA))
    )
    starts = materialize(
        _resolve_chunk_starts(chunks, _list_numbered_files(spark, path))
    )
    texts = _extract_element_texts(
        chunks.join(broadcast(starts) if is_broadcastable(starts) else starts, "chunk")
    )

    def validate(parsed: Column) -> Column:
        return when(
            (array_size(parsed) == 1) | (col("alone") & parsed.isNotNull()), parsed
        ).otherwise(error)

    error = _invalid_array_error(f" of {element_type}")
    parsed = let(
        parse_json(col("text").cast("string"), f"array<{element_type}>"), validate
    )
    return texts.select("position", explode(parsed).alias("element"))


def read_json_records(
    spark: SparkSession, path: str, schema: str | None = None
) -> DataFrame:
    """Read records from files that each contain one JSON array of objects. Schema inference takes an extra pass."""
    schema = (
        schema or spark.read.json(path, multiLine=True, mode="FAILFAST").schema.toDDL()
    )
    return read_json_array(spark, path, f"struct<{schema}>").select("element.*")


def _invalid_array_error(detail: str = "") -> Column:
    return raise_error(concat("path", lit(f" does not hold one JSON array{detail}")))


def _list_numbered_files(spark: SparkSession, path: str) -> DataFrame:
    files = list_files(spark, path).select(col("_metadata.file_path").alias("path"))
    file_index = row_number().over(Window.partitionBy(lit(0)).orderBy("path")) - 1
    return files.withColumns(
        {"file": xxhash64("path"), "origin": shiftleft(file_index.cast("bigint"), 32)}
    )


def _build_outlined_chunks(
    separator: bytes, chunk_bytes: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Concatenate each split's fragments into outlined chunks, restoring the separator that preceded each fragment."""
    last_split = None
    for batch in batches:
        files, splits, chunk_ids = (
            batch[name].to_numpy() for name in ("file", "split", "chunk")
        )
        size_buckets = (
            np.cumsum(pc.binary_length(batch["value"]).to_numpy() + 1) // chunk_bytes
        )
        boundaries = (
            np.flatnonzero(np.diff(files) | np.diff(splits) | np.diff(size_buckets)) + 1
        )
        for start, end in pairwise([0, *boundaries, len(batch)]):
            is_file_start = splits[start] == 0 and last_split != (files[start], 0)
            data = separator.join(
                [b""] * (not is_file_start) + batch["value"][start:end].to_pylist()
            )
            last_split = (files[start], splits[start])
            yield pa.record_batch(
                [
                    [value]
                    for value in (
                        *last_split,
                        chunk_ids[start],
                        data,
                        *_outline_chunk(data),
                    )
                ],
                _CHUNK_SCHEMA,
            )


def _outline_chunk(data: bytes) -> tuple[int, list[tuple]]:
    """Return a chunk's unescaped quote count and its outlines for starting outside and inside a string."""
    masked = np.frombuffer(
        data.replace(b"\\\\", b"__").replace(b'\\"', b"__"), np.uint8
    )
    offsets = np.flatnonzero(_IS_STRUCTURAL_CHAR[masked])
    tokens, outlines = masked[offsets], []
    is_quote = tokens == ord('"')
    for is_unquoted in (np.cumsum(is_quote) % 2 == 0, np.cumsum(is_quote) % 2 == 1):
        depth_deltas = _DEPTH_DELTA[tokens] * is_unquoted
        is_comma = is_unquoted & (tokens == ord(","))
        depths = np.cumsum(depth_deltas)
        min_depth = depths[is_comma].min(initial=len(data))
        outlines.append(
            (depth_deltas.sum(), min_depth, offsets[is_comma & (depths == min_depth)])
        )
    return is_quote.sum(), outlines


def _resolve_chunk_starts(chunks: DataFrame, files: DataFrame) -> DataFrame:
    """Compute each chunk's starting ``position``, quote state (``case``) and whether its commas delimit elements."""
    file_window = Window.partitionBy("file")
    preceding_window = file_window.orderBy("split", "chunk").rowsBetween(
        Window.unboundedPreceding, -1
    )

    def sum_preceding(value: Column | str) -> Column:
        return coalesce(F.sum(value).over(preceding_window), lit(0))

    outline_counts = transform(
        "outlines", lambda outline: outline.withField("commas", size(outline["commas"]))
    )
    opens_array = col("data").cast("string").rlike(r"\A\s*\[").alias("opens_array")
    outline = col("outlines")[col("case")]
    n_delimiters = when(col("parts_elements"), outline["commas"]).otherwise(0)
    return (
        chunks.select(
            "file",
            "split",
            "chunk",
            "n_quotes",
            outline_counts.alias("outlines"),
            opens_array,
        )
        .join(files, "file")
        .withColumns(
            {
                "case": (sum_preceding("n_quotes") % 2).cast("int"),
                "is_first": sum_preceding(lit(1)) == 0,
            }
        )
        .withColumn(
            "parts_elements", sum_preceding(outline["rise"]) + outline["level"] == 1
        )
        .select(
            "chunk",
            # A non-array file could be one huge element, so reject it before elements are reassembled.
            when(col("is_first") & ~col("opens_array"), _invalid_array_error())
            .otherwise(col("path"))
            .alias("path"),
            "case",
            "parts_elements",
            (col("origin") + sum_preceding(n_delimiters)).alias("position"),
            (F.sum(n_delimiters).over(file_window) == 0).alias("alone"),
        )
    )


def _extract_element_texts(chunks: DataFrame) -> DataFrame:
    """Extract each element's ``text`` as a single-element JSON array by replacing delimiting commas with brackets."""

    @arrow_udf("array<binary>")
    def slice_elements(data: pa.Array, offsets: pa.Array) -> pa.Array:
        pairs = zip(data.to_pylist(), offsets.to_pylist())
        texts = [
            [b"[%b]" % chunk[start + 1 : end] for start, end in pairwise(bounds)]
            for chunk, bounds in pairs
        ]
        return pa.array(texts, pa.list_(pa.binary()))

    commas = col("outlines")[col("case")]["commas"]
    position = col("position")
    exploded = posexplode_outer(slice_elements("data", commas)).alias("place", "text")
    slices = (
        chunks.where("parts_elements")
        .select("path", "alone", position, exploded)
        .dropna(subset="text")
    )
    complete_elements = slices.select(
        "path", "alone", (position + col("place") + 1).alias("position"), "text"
    )

    def build_fragment(element_offset: Column, *parts: Column) -> Column:
        return struct(
            (position + element_offset).alias("position"), concat(*parts).alias("text")
        )

    head = build_fragment(lit(0), substr("data", lit(1), commas[0]), lit(b"]"))
    tail = build_fragment(
        size(commas), lit(b"["), substr("data", element_at(commas, -1) + 2)
    )
    has_delimiter = col("parts_elements") & (size(commas) > 0)
    edges = when(has_delimiter, array(head, tail)).otherwise(
        array(build_fragment(lit(0), col("data")))
    )
    sorted_texts = sort_array(collect_list(struct("split", "chunk", "text")))["text"]
    reassembled = aggregate(
        sorted_texts, lit(b""), lambda acc, text: concat(acc, text)
    ).alias("text")
    fragments = chunks.select("path", "alone", "split", "chunk", inline(edges))
    return (
        fragments.groupBy("path", "alone", "position")
        .agg(reassembled)
        .unionByName(complete_elements)
    )
