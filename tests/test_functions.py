"""Tests for column expressions against hand-computed results. The links and malformed JSON are synthetic."""

from datetime import date

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import lit

from tests.by_hand import LINK, TOKEN
from tests.comparing import assert_rows
from topicloom.functions import dates, parsing, text
from topicloom.sources.files import create_local_dataframe


@pytest.mark.parametrize(
    ("step", "value", "expected"),
    [
        (text.strip_links, "see https://example.com/a1. ok", "see  ok"),
        (text.count_links, "HTTP://example.com www.example.com http://localhost", 0),
        (text.keep_ascii_letters, "Café 24\nopen one\ntwo", "Caf open onetwo"),
        (text.strip_punctuation, "U.S. isn’t", "US isn’t"),
        (text.tokenize, "K.v. 1,000?!", ["K", ".", "v", ".", "1", ",", "000", "?!"]),
        (text.fold_case, ["The", "ÉTÉ"], ["the", "été"]),
        (text.drop_short_tokens, ["ox", "cat", "🔥🔥"], ["cat"]),
        (text.drop_punct_tokens, ["!", "()*", "..."], ["..."]),
        (
            lambda tokens: text.remove_stopwords(tokens, {"the"}),
            ["The", "a", "the", "a"],
            ["The", "a", "a"],
        ),
        (
            lambda tokens: text.remove_stopwords(tokens, {"THE"}, case_sensitive=False),
            ["The", "a"],
            ["a"],
        ),
        (lambda tokens: text.remove_stopwords(tokens, []), ["the"], ["the"]),
        (text.join_tokens, ["a", "b"], "a,b"),
        (text.split_tokens, "", [""]),
        (text.split_tokens, "1,000,,", ["1", "000", "", ""]),
        (
            lambda vector_str: parsing.parse_vector(vector_str, 3),
            "[ 0.5  -1.\n  25e-02]",
            [0.5, -1.0, 0.25],
        ),
        (lambda vector_str: parsing.parse_vector(vector_str, 3), "[0.5 ... 1]", None),
        (lambda line: parsing.parse_json(line, "array<int>"), " [1, 2]\n", [1, 2]),
        (lambda line: parsing.parse_json(line, "array<int>"), "[1, 2] [3]", None),
        (lambda line: parsing.parse_json(line, "array<int>"), "[1, 2", None),
        (parsing.parse_id, "9223372036854775807", 2**63 - 1),
        (parsing.parse_id, "1.0", None),
        (
            lambda time: dates.utc_date(parsing.parse_instant(time)),
            "1969-12-31T23:59:59.5Z",
            date(1969, 12, 31),
        ),
        (parsing.parse_instant, "2024-03-08", None),
        (dates.leading_year, "20210317", "2021"),
        (dates.leading_year, " 2021", "unknown"),
    ],
)
def test_column_expression_returns_expected_value(spark, step, value, expected):
    assert spark.range(1).select(step(lit(value))).first()[0] == expected


TEXT_FRAGMENTS = [
    "http://",
    "https://",
    "www.",
    "a",
    "B",
    "9",
    ".",
    ".test",
    "/",
    "(",
    ")",
    "_",
    "é",
    "́",
    "²",
    " ",
    "\n",
    "🔥",
]


@settings(max_examples=10, deadline=None, database=None, derandomize=True)
@given(
    st.lists(
        st.lists(st.sampled_from(TEXT_FRAGMENTS), max_size=12).map("".join),
        min_size=50,
        max_size=50,
    )
)
def test_strip_links_and_tokenize_match_python_regex(spark, texts):
    df = create_local_dataframe(spark, [(raw,) for raw in texts], "text string")
    expected = [
        (
            raw,
            LINK.sub("", raw),
            [token for token in TOKEN.findall(raw) if len(token) > 2],
        )
        for raw in texts
    ]
    assert_rows(
        df.select("text", text.strip_links("text"), text.tokenize("text", 3)), expected
    )
