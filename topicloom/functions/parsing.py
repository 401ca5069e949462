"""Strict parsers for raw text. Each returns null for invalid input."""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    concat,
    forall,
    from_json,
    get,
    left,
    lit,
    map_entries,
    map_keys,
    map_values,
    md5,
    regexp_extract_all,
    regexp_replace,
    schema_of_variant,
    size,
    struct,
    substr,
    transform,
    when,
)

from topicloom.functions.reuse import let

_NUMBER_CHARACTERS = "-+.eE0123456789"
_NUMBER_SEPARATORS = r" \t\n\x0B\f\r,\[\]"

_JSON_STRING = r'"((?:[^"\\]++|\\.)*+")'

# JSON types keyed by the first character of the value. Strings are tagged with an "s" prefix.
_JSON_TYPES_BY_PREFIX = {
    "s": "string",
    "t": "boolean",
    "f": "boolean",
    "[": "array",
    "{": "object",
}

_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "unreadable",
}


def parse_json(text: Column, schema: str) -> Column:
    """Parse text that contains exactly one JSON value matching ``schema``.

    ``from_json`` alone accepts trailing garbage and returns partial results for truncated input. To detect both,
    the text is wrapped in an envelope whose only other key is a sentinel: the hash of the text. The text cannot
    contain its own hash, so the parser reaches the sentinel only if the value is complete and nothing follows it.
    """
    sentinel = md5(text)
    envelope = from_json(
        concat(lit('{"members":{"found":['), text, lit('],"'), sentinel, lit('":[]}}')),
        f"members map<string, array<{schema}>>, unreadable string",
        _STRICT_JSON_OPTIONS,
    )

    def extract_value(parsed: Column) -> Column:
        values = get(map_values(parsed.members), 0)
        has_expected_keys = map_keys(parsed.members) == array(lit("found"), sentinel)
        return when(
            has_expected_keys & parsed.unreadable.isNull() & (size(values) == 1),
            get(values, 0),
        )

    return let(envelope, extract_value)


def json_field_types(text: Column) -> Column:
    """Return the name (``field``) and JSON type (``kind``) of each top-level field of a single JSON object.

    Values are parsed as text. Strings are prefixed beforehand so that the first character identifies the type.
    """

    def infer_field_type(entry: Column) -> Column:
        first_char = left(entry.value, lit(1))
        json_type = when(first_char.isNull(), "null")
        for prefix, type_name in _JSON_TYPES_BY_PREFIX.items():
            json_type = json_type.when(first_char == prefix, type_name)
        return struct(
            substr(entry.key, lit(2)).alias("field"),
            json_type.otherwise("number").alias("kind"),
        )

    tagged_json = regexp_replace(text, _JSON_STRING, '"s$1')
    return let(
        tagged_json,
        lambda col: transform(
            map_entries(parse_json(col, "map<string, string>")), infer_field_type
        ),
    )


def json_string(value: Column) -> Column:
    """Extract a string from a variant, returning null for numbers and other types."""
    return when(schema_of_variant(value) == "STRING", value.cast("string"))


def json_integer(value: Column) -> Column:
    """Extract an integer from a variant, returning null for numeric strings and fractional numbers."""
    return when(schema_of_variant(value) == "BIGINT", value.try_cast("bigint"))


def parse_id(text: Column, signed: bool = False) -> Column:
    """Parse a digit string as an exact 64-bit integer. A leading minus is allowed only if ``signed`` is true."""
    return when(
        text.rlike(r"\A-?[0-9]+\z" if signed else r"\A[0-9]+\z"),
        text.try_cast("bigint"),
    )


def parse_instant(text: Column) -> Column:
    """Parse an ISO 8601 UTC timestamp such as ``2024-03-08T22:14:18Z``, with optional fractional seconds."""
    return when(
        text.rlike(r"\A\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d(\.\d+)?Z\z"),
        text.try_cast("timestamp"),
    )


def parse_vector(text: Column, dim: int) -> Column:
    """Parse a vector of exactly ``dim`` finite floats delimited by whitespace, commas or brackets."""
    numbers = regexp_extract_all(text, lit(f"[{_NUMBER_CHARACTERS}]+"), 0).try_cast(
        "array<float>"
    )
    vector = let(
        numbers,
        lambda values: when(
            (size(values) == dim)
            & forall(values, lambda value: F.abs(value) < math.inf),
            values,
        ),
    )
    return when(text.rlike(rf"\A[{_NUMBER_CHARACTERS}{_NUMBER_SEPARATORS}]*\z"), vector)
