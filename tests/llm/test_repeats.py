"""Test passage-level and byte-level deduplication against a brute-force sliding-window reference."""

import hashlib
import random
from itertools import groupby, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
import xxhash
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import spark_partition_id

from tests.comparing import assert_rows, physical_plan
from tests.llm.documents import (
    create_docs_df,
    edge_case_documents,
    generate_text,
    with_conflicting_columns,
    split_into_words,
)
from topicloom.llm import queries
from topicloom.llm.buffers import StringBuffer
from topicloom.llm.repeats import Layout
from topicloom.llm.substring_dedup import SeedAndExtend, remove_repeated_passages
from topicloom.llm.suffix_dedup import PrefixFreeParsing, remove_repeated_bytes

LAYOUTS = pytest.mark.parametrize(
    "layout",
    [Layout(), Layout(block_bytes=40_000, crowded_from=3)],
    ids=["ordinary", "crowded"],
)


def corpus():
    rng = random.Random(3)
    low_entropy_docs = [
        (100 + i, " ".join(rng.choices(["yes!", "no"], [9, 1], k=80)))
        for i in range(30)
    ]
    duplicate_id_docs = [
        (doc_id, f"{generate_text(i, 9)} {generate_text(21, 30)}")
        for doc_id in (150, None)
        for i in range(30, 38)
    ]
    return [
        *edge_case_documents(),
        *low_entropy_docs,
        *duplicate_id_docs,
        (200, generate_text(20, 50)),
        (200, generate_text(20, 50)),
        (None, generate_text(1, 90)),
    ]


def place_in_corpus(doc):
    doc_id, text = doc[0], (doc[1] or "").encode()
    seed = (
        42
        if doc_id is None
        else xxhash.xxh64_intdigest(doc_id.to_bytes(8, "little", signed=True), 42)
    )
    return doc_id is None, doc_id, xxhash.xxh64_intdigest(text, seed) >> 32, text


def reference_remove_repeats(docs, split_units, window_size, within_document):
    """Yield each document's ID, units, removed spans and retained units."""
    first_seen = {}
    for row_index, (doc_id, text) in enumerate(sorted(docs, key=place_in_corpus)):
        units = split_units(text)
        removal_mask = [False] * len(units)
        for start in range(len(units) - window_size + 1):
            location = (row_index, start) if within_document else doc_id
            if (
                first_seen.setdefault(units[start : start + window_size], location)
                != location
            ):
                removal_mask[start : start + window_size] = [True] * window_size
        runs = [
            list(run)
            for is_removed, run in groupby(range(len(units)), removal_mask.__getitem__)
            if is_removed
        ]
        retained = [
            unit for unit, is_removed in zip(units, removal_mask) if not is_removed
        ]
        yield doc_id, units, [
            {"start": run[0], "end": run[-1] + 1} for run in runs
        ], retained


def reference_passage_dedup(docs):
    results = reference_remove_repeats(
        docs, lambda text: tuple(split_into_words(text)), 13, within_document=False
    )
    return [
        (
            doc_id,
            len(units),
            len(units) - len(retained),
            spans,
            b" ".join(retained).decode(),
        )
        for doc_id, units, spans, retained in results
    ]


def reference_byte_dedup(docs):
    results = reference_remove_repeats(
        docs, lambda text: (text or "").encode(), 100, within_document=True
    )
    return [
        (doc_id, len(units), len(units) - len(retained), spans, bytes(retained))
        for doc_id, units, spans, retained in results
    ]


@LAYOUTS
def test_passage_dedup_matches_reference(spark, layout):
    docs_df = with_conflicting_columns(
        create_docs_df(spark, corpus()), "spans", "n_words"
    )
    assert_rows(
        remove_repeated_passages(docs_df, layout=layout),
        reference_passage_dedup(corpus()),
    )


@LAYOUTS
def test_byte_dedup_matches_reference(spark, layout):
    docs_df = with_conflicting_columns(
        create_docs_df(spark, corpus()), "spans", "n_bytes"
    )
    assert_rows(
        remove_repeated_bytes(docs_df, layout=layout), reference_byte_dedup(corpus())
    )


def test_null_ids_do_not_cause_partition_skew(spark, request):
    request.getfixturevalue("settings")(
        {"spark.sql.adaptive.coalescePartitions.enabled": False}
    )
    docs_df = create_docs_df(
        spark, [(None, generate_text(seed, 20)) for seed in range(600)]
    )
    deduped_df = remove_repeated_passages(docs_df, layout=Layout(block_bytes=4_000))
    assert (
        max(
            count
            for _, count in deduped_df.groupBy(spark_partition_id()).count().collect()
        )
        < 350
    )


@pytest.mark.parametrize("remove", [remove_repeated_passages, remove_repeated_bytes])
def test_empty_table(spark, remove):
    assert remove(create_docs_df(spark, [])).collect() == []


def test_queries_hash_retained_text_and_shuffle_texts_once(spark, tiny_tables):
    docs = [
        (row["doc_id"], row["text"])
        for row in pq.read_table(f"{tiny_tables}/documents.parquet").to_pylist()
    ]
    substring_df = queries.substring_dedup(spark, tiny_tables)
    assert_rows(
        substring_df,
        [
            (*row[:3], hashlib.sha256(row[4].encode()).hexdigest(), row[3])
            for row in reference_passage_dedup(docs)
        ],
    )
    suffix_df = queries.suffix_dedup(spark, tiny_tables)
    expected = {
        (*row[:3], len(row[3]), hashlib.sha256(row[4]).hexdigest())
        for row in reference_byte_dedup(docs)
    }
    assert {row[:5] for row in suffix_df.collect()} == expected
    assert physical_plan(suffix_df).partition("Initial Plan")[0].count("FileScan") == 1


@settings(deadline=None, max_examples=150)
@given(
    st.lists(st.text("ab \0", max_size=70), min_size=1, max_size=4), st.integers(4, 24)
)
def test_dictionary_and_parse_combine_into_suffix_order(texts, window_size):
    parser = PrefixFreeParsing(window_size)
    units = parser.units(StringBuffer.of(pa.array(texts)))
    anchors = parser.anchors(units)
    starts = [
        first + offset
        for first, count in zip(anchors.first_windows, anchors.n_windows)
        for offset in range(count)
    ]
    windows = [units.data[start : start + window_size].tobytes() for start in starts]
    assert windows == [
        text[i : i + window_size].encode()
        for text in texts
        for i in range(len(text) - window_size + 1)
    ]
    if windows:
        excerpts = units.excerpts(
            anchors.first_windows,
            anchors.first_windows + anchors.n_windows + window_size - 1,
        )
        order, equals_previous = parser.suffix_order(
            parser.units(StringBuffer.of(excerpts))
        )
        sorted_windows = [windows[index] for index in order]
        assert sorted_windows == sorted(windows)
        assert equals_previous.tolist() == [
            current == previous
            for current, previous in zip(sorted_windows, [None, *sorted_windows])
        ]


@settings(deadline=None, max_examples=150)
@given(
    st.lists(st.text("ab \0", min_size=24, max_size=70), min_size=1, max_size=4),
    st.integers(4, 24),
)
def test_parse_suffix_array_matches_text_suffix_order(texts, window_size):
    parser = PrefixFreeParsing(window_size)
    units = parser.units(StringBuffer.of(pa.array(texts)))
    parse = parser.parse(units)
    phrases, suffixes = parse.dictionary.to_arrow().to_pylist(), []
    for text, text_offset, (first, last) in zip(
        texts, units.bounds, pairwise(parse.bounds)
    ):
        first_phrase, *remaining_phrases = (
            phrases[phrase_id] for phrase_id in parse.phrases[first:last]
        )
        assert (
            first_phrase
            + b"".join(phrase[parser.trigger_bytes :] for phrase in remaining_phrases)
            == text.encode()
        )
        suffixes += [
            text[start - text_offset :] for start in parse.starts[first + 1 : last]
        ]
    ranks = parse.suffix_ranks(
        np.array([sorted(phrases).index(phrase) for phrase in phrases])
    )
    trigger_ranks = np.unique(np.delete(ranks, parse.bounds[:-1]), return_inverse=True)[
        1
    ]
    assert trigger_ranks.tolist() == [
        sorted(set(suffixes)).index(suffix) for suffix in suffixes
    ]


@settings(deadline=None)
@given(
    st.lists(st.text("ab  \n", max_size=60), min_size=1, max_size=4),
    st.integers(1, 3),
    st.integers(0, 4),
)
def test_identical_windows_select_the_same_anchor(texts, anchor_words, extra_words):
    matcher = SeedAndExtend(anchor_words + extra_words, anchor_words)
    anchors = matcher.anchors(matcher.units(StringBuffer.of(pa.array(texts))))
    words = [word for text in texts for word in text.split()]
    anchor_by_window = {}
    assert (
        anchors.n_windows.sum()
        == np.maximum(
            [len(text.split()) - matcher.window + 1 for text in texts], 0
        ).sum()
    )
    for key, position, first, count in zip(*anchors):
        for start in range(first, first + count):
            anchor = (key, position - start)
            assert (
                anchor_by_window.setdefault(
                    tuple(words[start : start + matcher.window]), anchor
                )
                == anchor
            )
