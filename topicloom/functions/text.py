"""Building blocks for the text cleaning pipelines. All run in the JVM and propagate nulls."""

from __future__ import annotations

import re
import string
from collections.abc import Collection

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_remove,
    length,
    lit,
    lower,
    regexp_count,
    regexp_extract_all,
    regexp_replace,
    split,
    transform,
)

# Java versions differ in how \b treats non-ASCII text, so define the word boundary explicitly.
_WORD_CHARACTER = r"[\p{L}\p{N}_]"
_WORD_BOUNDARY = rf"(?:(?<={_WORD_CHARACTER})(?!{_WORD_CHARACTER})|(?<!{_WORD_CHARACTER})(?={_WORD_CHARACTER}))"

# Matches a URL: lowercase scheme, dotted host, then any path and query characters.
LINK_PATTERN = r"https?://(?:www\.)?[-a-zA-Z0-9@:%._+~#=]{1,256}\.[a-zA-Z0-9()]{1,6}\b[-a-zA-Z0-9()@:%_+.~#?&/=]*"
_LINK = LINK_PATTERN.replace(r"\b", _WORD_BOUNDARY)

# A token is a run of alphanumeric characters, or a run of other characters excluding space, tab, LF and CR.
_TOKEN_CHARACTERS = (r"[\p{L}\p{N}]", r"[^\p{L}\p{N} \t\n\r]")


def strip_links(text: Column | str) -> Column:
    """Remove URLs, including any period that directly follows one."""
    return regexp_replace(text, _LINK, "")


def count_links(text: Column | str) -> Column:
    """Count the URLs that ``strip_links`` would remove."""
    return regexp_count(text, lit(_LINK))


def keep_ascii_letters(text: Column | str) -> Column:
    """Keep only ASCII letters and spaces. Words separated only by a line break are concatenated."""
    # The equivalent range-based character class is ten times slower on Java 17 with concurrent tasks.
    return regexp_replace(text, r"[^\p{Alpha} ]+", "")


def strip_punctuation(text: Column | str) -> Column:
    """Remove the 32 ASCII punctuation characters, preserving non-ASCII punctuation."""
    return regexp_replace(text, r"\p{Punct}+", "")


def tokenize(text: Column | str, min_length: int = 1) -> Column:
    """Split text into word and punctuation tokens, skipping those shorter than ``min_length`` code points."""
    pattern = "|".join(
        f"{char_class}{{{min_length},}}" for char_class in _TOKEN_CHARACTERS
    )
    return regexp_extract_all(text, lit(pattern), 0)


def split_on_spaces(text: Column | str) -> Column:
    """Split on spaces and drop empty tokens. Cheaper than ``tokenize`` for text that is already space-delimited."""
    return array_remove(split(text, " "), "")


def fold_case(tokens: Column | str) -> Column:
    """Lowercase each token."""
    return transform(tokens, lambda token: lower(token))


def remove_stopwords(
    tokens: Column | str, stopwords: Collection[str], case_sensitive: bool = True
) -> Column:
    """Remove stopwords, preserving token order and duplicates."""
    if case_sensitive:
        return F.filter(tokens, lambda token: ~token.isin(list(stopwords)))
    return F.filter(
        tokens, lambda token: ~lower(token).isin([word.lower() for word in stopwords])
    )


def drop_short_tokens(tokens: Column | str, min_length: int = 3) -> Column:
    """Keep tokens of at least ``min_length`` code points."""
    return F.filter(tokens, lambda token: length(token) >= min_length)


def drop_punct_tokens(tokens: Column | str) -> Column:
    """Drop tokens that are substrings of ``string.punctuation``: ``()*`` is dropped, but ``...`` is kept."""
    return F.filter(tokens, lambda token: ~lit(string.punctuation).contains(token))


def join_tokens(tokens: Column | str, separator: str = ",") -> Column:
    """Join tokens into a delimited string."""
    return array_join(tokens, separator)


def split_tokens(text: Column | str, separator: str = ",") -> Column:
    """Split on ``separator`` and keep empty tokens, so an empty string yields one empty token."""
    return split(text, re.escape(separator))
