"""Data quality checks on delivered files before a run. The input has one ``path`` and ``content`` row per file."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_remove,
    array_size,
    coalesce,
    col,
    count,
    count_distinct,
    explode,
    get,
    greatest,
    inline,
    lit,
    octet_length,
    regexp_replace,
    size,
    split,
    struct,
    transform,
    when,
)

from topicloom.functions.parsing import json_field_types, parse_json
from topicloom.functions.reuse import pushdown_barrier, let
from topicloom.sources import deliveries
from topicloom.sources.files import QUOTED_FIELD
from topicloom.sources.news import HEADLINE_SOURCES, WEB_STORIES
from topicloom.sources.raw_folder import split_non_blank_lines, is_in_folders

# Missing fields are allowed, so a struct with one placeholder field parses any JSON object.
_ANY_OBJECT = "struct<_: string>"


def _record_counts(n_records: Column | int, n_bad: Column | int) -> Column:
    return struct(
        lit(n_records).cast("bigint").alias("n_records"),
        lit(n_bad).cast("bigint").alias("n_bad"),
    )


def _count_json_lines_records(content: Column) -> Column:
    is_valid = transform(
        split_non_blank_lines(content),
        lambda line: parse_json(line, _ANY_OBJECT).isNotNull(),
    )
    return let(
        is_valid,
        lambda ok: _record_counts(
            size(array_remove(ok, False)), size(array_remove(ok, True))
        ),
    )


def _count_csv_records(content: Column) -> Column:
    records = array_remove(
        split(regexp_replace(content, QUOTED_FIELD, "_"), r"\r?\n"), ""
    )
    return let(
        transform(records, lambda record: size(split(record, ","))),
        lambda n_fields: _record_counts(
            greatest(size(n_fields) - 1, lit(0)),
            size(F.filter(n_fields, lambda n: n != get(n_fields, 0))),
        ),
    )


def _count_json_array_records(content: Column) -> Column:
    return let(
        array_size(parse_json(content, "array<string>")),
        lambda length: _record_counts(coalesce(length, lit(0)), length.isNull()),
    )


def audit_files(files: DataFrame) -> DataFrame:
    """Report each file's ``kind``, size and record counts. A CSV record is bad unless it has the header's field count."""
    path, content = col("path"), col("content")
    is_json_lines = is_in_folders(path, [WEB_STORIES.name, deliveries.POSTS_FOLDER])
    kind = (
        when(
            is_json_lines
            | deliveries.is_corpus_file(path, f"{deliveries.CORPUS_FOLDER}/"),
            "json_lines",
        )
        .when(is_in_folders(path, [source.name for source in HEADLINE_SOURCES]), "csv")
        .when(
            is_in_folders(
                path, [deliveries.ACCOUNTS_FOLDER, deliveries.CATALOG_FOLDER]
            ),
            "json_array",
        )
        .otherwise("ignored")
    )
    record_counts = (
        when(col("kind") == "json_lines", _count_json_lines_records(content))
        .when(col("kind") == "csv", _count_csv_records(content))
        .when(col("kind") == "json_array", _count_json_array_records(content))
        .otherwise(_record_counts(0, 0))
    )
    audited = files.withColumn("kind", kind).withColumn(
        "tally", pushdown_barrier(record_counts)
    )
    return audited.select(
        "path", "kind", octet_length(content).cast("bigint").alias("n_bytes"), "tally.*"
    )


def profile_json_fields(files: DataFrame) -> DataFrame:
    """Count the records and files of a JSON Lines source by top-level ``field`` and JSON type (``kind``)."""
    lines = files.select(
        "path", explode(split_non_blank_lines("content")).alias("line")
    )
    return (
        lines.select("path", inline(array_distinct(json_field_types(col("line")))))
        .groupBy("field", "kind")
        .agg(count("*").alias("n_records"), count_distinct("path").alias("n_files"))
    )
