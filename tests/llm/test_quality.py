import math
from collections import Counter

import pytest
import regex

from tests.comparing import assert_rows, collect_rows, physical_plan
from tests.llm.documents import (
    edge_case_documents,
    generate_text,
    with_conflicting_columns,
    split_into_words,
)
from topicloom.llm import queries
from topicloom.llm.quality import (
    METRIC_COLUMNS,
    drop_low_quality,
    fit_references,
    evaluate_quality,
)

SCHEMA = "doc_id bigint, text string, lang string"
TRUSTED_TEXTS = [f"Intro {seed}: {generate_text(seed, 300)}." for seed in range(10)]


@pytest.fixture(scope="module")
def references(spark):
    return fit_references(
        spark.createDataFrame([(0, text, "xx") for text in TRUSTED_TEXTS], SCHEMA),
        n_common=3,
    )


def test_common_words_break_frequency_ties_alphabetically(spark):
    docs_df = spark.createDataFrame([(0, "zu zu mir ka lo 12 12 12", "xx")], SCHEMA)
    assert fit_references(
        docs_df, n_common=3, min_words=1
    ).table.first().common_words == ["zu", "ka", "lo"]


def reference_metrics(text):
    words = [word.decode() for word in split_into_words(text)]
    lines = [line for line in (text or "").split("\n") if split_into_words(line)]
    ngrams = [tuple(words[start : start + 5]) for start in range(len(words) - 4)]
    counts = Counter(ngrams)
    repeated_positions = {
        start + offset
        for start, ngram in enumerate(ngrams)
        if counts[ngram] > 1
        for offset in range(5)
    }
    n_symbols = sum(character in "#*$%&|<>" for character in text or "")
    base_failed = len(words) < 10 or 100 * len(repeated_positions) > 20 * len(words)
    return (
        len(words),
        sum(map(len, words)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeated_positions),
        base_failed,
    )


def reference_histograms(text):
    class_patterns = [r"\p{Lu}", r"\d", r"[.,:]", r"[!?]", r"[#|]", r"\p{Ll}", r"\S+"]
    common_counts = [text.split().count(word) for word in ("the", "of", "and")]
    return [len(regex.findall(pattern, text)) for pattern in class_patterns], [
        *common_counts,
        len(text.split()) - sum(common_counts),
    ]


def distance_by_hand(first, second):
    pairs = [(a / sum(first), b / sum(second)) for a, b in zip(first, second)]
    return math.sqrt(
        sum(
            prob * math.log2(2 * prob / sum(pair))
            for pair in pairs
            for prob in pair
            if prob
        )
        / 2
    )


def test_metrics_match_reference(spark, references):
    docs = [
        *edge_case_documents(),
        (None, "a b c d e a b c d e <f> 1|2"),
        *[(60, "a a a a a a")] * 2,
    ]
    docs_df = spark.createDataFrame(
        [(*doc, ["xx", None, "zz"][i % 3]) for i, doc in enumerate(docs)], SCHEMA
    )
    evaluated_df = evaluate_quality(
        with_conflicting_columns(docs_df, "n_words", "language", "spaced"), references
    )
    assert "Python" not in physical_plan(evaluated_df)
    expected = [(doc_id, "extra", *reference_metrics(text)) for doc_id, text in docs]
    assert_rows(
        evaluated_df.select("doc_id", "language", *METRIC_COLUMNS, "base_failed"),
        expected,
    )


def test_distances_and_rejection_reasons(spark, references):
    text = generate_text(40, 200)
    keywords = " | ".join(word for word in text.split() if len(word) > 3)
    cases = [
        (text, "xx", None),
        (text.upper(), "xx", "unusual characters"),
        (text.replace(" ", "#### "), None, "unusual characters"),
        (keywords.replace("| ", ""), "xx", "unusual words"),
        (keywords.replace("| ", ""), "no reference", None),
        ("CALL 555 0100 OR 555 0199 NOW, OR AT 9 OR 10!", "xx", None),
        (f"{text} {text}", "xx", "repetitive"),
        (None, "xx", "too short"),
    ]
    docs_df = spark.createDataFrame(
        [(doc_id, *case[:2]) for doc_id, case in enumerate(cases)], SCHEMA
    )
    results = sorted(
        collect_rows(evaluate_quality(docs_df, references)), key=lambda row: row.doc_id
    )
    assert [(row.reason, row.kept) for row in results] == [
        (reason, reason is None) for _, _, reason in cases
    ]
    assert results[5].class_distance is None and results[4].word_distance is None
    for row in results[:2]:
        expected = map(
            distance_by_hand,
            reference_histograms(row.text),
            reference_histograms(" ".join(TRUSTED_TEXTS)),
        )
        assert [row.class_distance, row.word_distance] == pytest.approx(list(expected))
    filtered_df = drop_low_quality(
        with_conflicting_columns(docs_df, "kept"), references
    )
    assert sorted((row.doc_id, row.kept) for row in collect_rows(filtered_df)) == [
        (0, "extra"),
        (4, "extra"),
        (5, "extra"),
    ]


def test_quality_predictions_match_labels(spark, labelled_tables):
    labels_df = queries.read_table(spark, labelled_tables, "labels")
    rows = collect_rows(
        queries.quality_rules(spark, labelled_tables)
        .filter("not base_failed")
        .join(labels_df, "doc_id")
    )
    confusion_matrix = Counter((row.quality, row.kept) for row in rows)
    assert confusion_matrix[1, False] <= 0.005 * confusion_matrix[1, True]
    assert confusion_matrix[0, False] >= 3 * confusion_matrix[0, True]


def test_empty_table(spark):
    assert drop_low_quality(spark.createDataFrame([], SCHEMA)).collect() == []
