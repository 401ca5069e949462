"""Parsers that convert each type of landing file into typed rows.

The JSON parsers take the ``path`` and ``line`` rows of a ``RawFolder``, batch or streaming. A malformed line
is kept as a row, with ``ok`` set to false and the original text in ``raw_line``, until a job quarantines it.
"""

from __future__ import annotations

import re
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    explode,
    explode_outer,
    forall,
    from_json,
    lit,
    posexplode,
    transform,
    try_variant_get,
    when,
)

from topicloom.functions.parsing import (
    json_integer,
    json_string,
    parse_id,
    parse_instant,
    parse_json,
)
from topicloom.functions.reuse import pushdown_barrier
from topicloom.sources.news import HEADLINE_SOURCES, WEB_STORIES
from topicloom.sources.raw_folder import RawFolder

# Layout of the landing folder, which also has one subfolder per news source.
POSTS_FOLDER = "posts"
ACCOUNTS_FOLDER = "accounts"
CORPUS_FOLDER = "corpus"
CATALOG_FOLDER = "catalog"
CATALOG_FILE = f"{CATALOG_FOLDER}/topics.json"

# Fields are declared as string or variant so that a type mismatch does not invalidate the rest of the record.
_STORY_SCHEMA = "struct<title: string, summary: string, site: string>"
_CORPUS_RECORD_SCHEMA = "struct<article: variant>"
_POLL_RESPONSE_SCHEMA = "struct<account_id: string, fetched_at: string>"
_POLL_DATA_SCHEMA = "struct<data: array<string>>"
_POLLED_POST_SCHEMA = "struct<id: string, created_at: string, text: string>"
_ACCOUNT_ENTRY_SCHEMA = "struct<handle: string, id: variant>"


def _parse_records(lines: DataFrame, schema: str) -> DataFrame:
    return lines.withColumn("record", pushdown_barrier(parse_json(col("line"), schema)))


def _with_parse_status(
    records: DataFrame, is_valid: Column, *columns: Column | str
) -> DataFrame:
    return records.select(
        "path",
        is_valid.alias("ok"),
        *columns,
        when(~is_valid, col("line")).alias("raw_line"),
    )


def unreadable(records: DataFrame) -> DataFrame:
    """Return the ``path`` and ``raw_line`` of records that failed to parse."""
    return records.filter(~col("ok")).select("path", "raw_line")


def parse_story_records(lines: DataFrame) -> DataFrame:
    """Parse web stories into ``title``, ``summary`` and ``site``. Non-string values are kept as JSON text."""
    return _with_parse_status(
        _parse_records(lines, _STORY_SCHEMA), col("record").isNotNull(), "record.*"
    )


def story_articles(stories: DataFrame) -> DataFrame:
    """Return the ``path`` and ``article`` of each story record that has text."""
    return stories.select(
        "path", coalesce(*WEB_STORIES.text_columns).alias("article")
    ).dropna(subset="article")


def read_headline_records(landing: RawFolder) -> DataFrame:
    """Read and union all CSV sources as ``source``, ``path``, ``published`` and ``headline``."""
    source_dfs = [
        landing.child(source.name)
        .csv_records(source.columns)
        .select(
            lit(source.name).alias("source"),
            "path",
            "published",
            coalesce(*source.text_columns).alias("headline"),
        )
        for source in HEADLINE_SOURCES
    ]
    return reduce(DataFrame.unionByName, source_dfs)


def is_corpus_file(path: Column, prefix: str) -> Column:
    """Check whether ``path`` is a ``.json`` file directly under the folder ``prefix``."""
    return path.rlike(rf"\A{re.escape(prefix)}[^/]*\.json\z")


def read_corpus_records(
    folder: RawFolder, with_line_numbers: bool = False
) -> DataFrame:
    """Read the ``article`` from each line in a corpus folder, adding ``line_no`` if ``with_line_numbers`` is set.

    ``ok`` is false for lines whose article is missing or not a string.
    """
    lines = folder.numbered_lines() if with_line_numbers else folder.lines()
    lines = lines.filter(is_corpus_file(col("path"), folder.prefix))
    records = _parse_records(lines, _CORPUS_RECORD_SCHEMA).withColumn(
        "article", json_string(col("record.article"))
    )
    return _with_parse_status(
        records, col("article").isNotNull(), "article", *["line_no"] * with_line_numbers
    )


def parse_poll_responses(lines: DataFrame) -> DataFrame:
    """Parse account poll responses into ``account_id``, ``fetched_at`` and ``data`` (the raw JSON of each post)."""
    return _with_parse_status(
        _parse_records(lines, _POLL_RESPONSE_SCHEMA),
        col("record").isNotNull(),
        parse_id(col("record.account_id"), signed=True).alias("account_id"),
        parse_instant(col("record.fetched_at")).alias("fetched_at"),
        from_json("line", _POLL_DATA_SCHEMA)["data"].alias("data"),
    )


def explode_polled_posts(responses: DataFrame) -> DataFrame:
    """Explode responses into one row per post, dropping rows missing ``post_id``, ``account_id`` or ``fetched_at``."""
    parsed = transform("data", lambda post: from_json(post, _POLLED_POST_SCHEMA))
    posts = responses.withColumn("post", explode_outer(parsed)).select(
        "path",
        parse_id(col("post.id")).alias("post_id"),
        "account_id",
        parse_instant(col("post.created_at")).alias("created_at"),
        "fetched_at",
        "post.text",
    )
    return posts.dropna(subset=["post_id", "account_id", "fetched_at"])


def parse_array_files(files: DataFrame) -> DataFrame:
    """Parse each file's content into ``elements``, which is null unless the file is a single complete JSON array."""
    return files.withColumn(
        "elements", pushdown_barrier(parse_json(col("content"), "array<variant>"))
    )


def filter_malformed_files(parsed_files: DataFrame) -> DataFrame:
    """Return the ``path`` and ``content`` of the files that ``parse_array_files`` could not parse."""
    return parsed_files.filter(col("elements").isNull()).select("path", "content")


def parse_account_entries(parsed_files: DataFrame) -> DataFrame:
    """Extract ``path``, ``account_id`` and ``handle`` from each ``parse_array_files`` entry with an integer id."""
    elements = parsed_files.select("path", explode("elements").alias("element"))
    entry = try_variant_get("element", "$", _ACCOUNT_ENTRY_SCHEMA)
    entries = elements.select(
        "path", json_integer(entry.id).alias("account_id"), entry.handle.alias("handle")
    )
    return entries.dropna(subset="account_id")


def parse_catalog(files: DataFrame) -> DataFrame:
    """Parse the revised topic catalog into ``topic_idx`` and ``topic``; empty unless it is an array of strings."""
    catalog = parse_array_files(files.filter(col("path") == CATALOG_FILE))
    names = catalog.select(transform("elements", json_string).alias("names"))
    valid = names.filter(forall("names", lambda name: name.isNotNull()))
    return valid.select(posexplode("names").alias("topic_idx", "topic"))
