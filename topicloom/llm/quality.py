"""Quality filters that compare a document's character and word distributions with references for its language.

Uses only built-in Spark functions. Fitting the references shuffles word counts; evaluating a document is row-local.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce
from operator import or_
from string import ascii_lowercase

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_distinct,
    array_join,
    arrays_zip,
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    desc,
    explode,
    get,
    least,
    length,
    lit,
    log,
    log2,
    octet_length,
    regexp_extract_all,
    regexp_replace,
    replace,
    row_number,
    sequence,
    size,
    sort_array,
    split,
    sqrt,
    struct,
    transform,
    try_divide,
    when,
    zip_with,
)

from topicloom.functions.reuse import pushdown_barrier, let
from topicloom.llm.frames import (
    AliasedFrame,
    long_array,
    look_up,
    ensure_min_parallelism,
    null_to_empty,
    stored,
)

# Word delimiters in addition to space and line feed.
_RARE_WHITESPACE = "\t\v\f\r"
_SYMBOLS = "#*$%&|<>"

# Character classes. Histograms have a bin for each, followed by other special characters, plain letters and word gaps.
_SPECIAL_CHAR_CLASSES = (
    r"\p{Lu}\p{Lt}",
    r"\p{N}",
    r".,;:'\"()\-\p{Pi}\p{Pf}、。，",
    "!?",
)
_PLAIN_LETTERS = r"\p{Ll}\p{Lo}\p{Lm}\p{M}"
_N_CLASSES = len(_SPECIAL_CHAR_CLASSES) + 3

METRIC_COLUMNS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
DECISION_COLUMNS = ("base_failed", "kept", "class_distance", "word_distance", "reason")


@dataclass(frozen=True)
class QualityRules:
    """Quality thresholds. Distances are base-2 Jensen-Shannon distances, from 0 (identical) to 1 (disjoint)."""

    min_words: int = 10
    repeat_window: int = 5
    max_repeat_percent: int = 20
    max_class_distance: float = 0.25
    max_word_distance: float = 0.18
    # Below these lengths, a histogram is too noisy to justify rejecting the document.
    min_chars_for_classes: int = 200
    min_words_for_common_words: int = 50
    # Sampling noise inflates a short document's squared distance; tolerate this multiple of the expected noise.
    noise_allowance: float = 2.0


@dataclass(frozen=True)
class LanguageReferences:
    """Per-language ``class_reference``, ``common_words`` and ``word_reference``, plus pooled character class counts."""

    table: DataFrame
    pooled_classes: list[int]


def fit_references(
    docs: DataFrame,
    n_common: int = 16,
    min_words: int = 1000,
    text_col: str = "text",
    lang_col: str = "lang",
) -> LanguageReferences:
    """Count the character classes and the ``n_common`` most frequent words per language across ``docs``.

    ``docs`` may be trusted text or the corpus itself, provided most of it is prose. Common words must be
    alphabetic, and frequency ties are broken alphabetically. A language that is null or has fewer than
    ``min_words`` words gets no reference and contributes only to the pooled character class counts.
    """
    texts = ensure_min_parallelism(
        docs.select(
            col(lang_col).cast("string").alias("language"), col(text_col).alias("text")
        )
    )
    words = texts.select(
        "language", explode(_split_on_whitespace(null_to_empty("text"))).alias("word")
    )
    vocabulary = stored(
        words.groupBy("language", "word").count().filter(col("word") != "")
    )

    # Words that differ only in plain letters share a histogram, so compute it once per group.
    word_groups = vocabulary.groupBy(
        "language",
        _extract_special_chars(col("word")).alias("marked"),
        length("word").alias("length"),
    )
    histogram = _class_histogram(col("marked"), col("length"), lit(1))
    class_counts = stored(
        word_groups.agg(F.sum("count").alias("count"))
        .select("language", "count", pushdown_barrier(histogram).alias("classes"))
        .groupBy("language")
        .agg(
            _sum_histograms(col("classes"), col("count")).alias("class_reference"),
            F.sum("count").alias("total"),
        )
    )
    pooled_counts = class_counts.agg(
        _sum_histograms(col("class_reference"), lit(1))
    ).first()[0]

    frequency_window = Window.partitionBy("language").orderBy(desc("count"), "word")
    common_words = (
        vocabulary.filter(col("word").rlike(r"\A[\p{L}\p{M}]{1,40}\z"))
        .withColumn("rank", row_number().over(frequency_window))
        .filter(col("rank") <= n_common)
        .groupBy("language")
        .agg(
            sort_array(collect_list(struct("rank", "word", "count"))).alias("top"),
            F.sum("count").alias("used"),
        )
    )
    reference_df = common_words.join(
        class_counts.filter(col("total") >= min_words), "language"
    ).select(
        "language",
        "class_reference",
        col("top.word").alias("common_words"),
        array_append("top.count", col("total") - col("used")).alias("word_reference"),
    )
    return LanguageReferences(
        stored(reference_df), [count or 0 for count in pooled_counts]
    )


def evaluate_quality(
    docs: DataFrame,
    references: LanguageReferences | None = None,
    rules: QualityRules = QualityRules(),
    text_col: str = "text",
    lang_col: str = "lang",
) -> DataFrame:
    """Add ``METRIC_COLUMNS`` and ``DECISION_COLUMNS`` to every row, overwriting input columns with the same names.

    ``n_dup_lines`` counts non-blank lines that duplicate an earlier line, and ``n_repeat_words`` counts words
    covered by n-grams that occur more than once. ``base_failed`` flags documents that are too short or too
    repetitive. The rest are ``kept`` unless a histogram is too far from its reference; ``reason`` names
    the first failed rule. By default, the references are fitted on ``docs``.

    A distance is null, and its rule is skipped, if the document is too short for it. Languages without a
    reference, including null, are compared only with the pooled character classes. Null text has no words and
    fails. Text is never truncated, duplicate rows get identical results, and empty input returns no rows.
    """
    references = references or fit_references(
        docs, text_col=text_col, lang_col=lang_col
    )
    aliased = AliasedFrame(docs)
    text = null_to_empty(aliased[text_col])
    padded_text = col("spaced")
    n_words = col("n_words")
    input_df = ensure_min_parallelism(aliased.rows).withColumn(
        "language", aliased[lang_col].cast("string")
    )
    ngrams = col("windows")
    ngram_size = rules.repeat_window
    word_count = when(size(ngrams) > 0, size(ngrams) + ngram_size - 1).otherwise(
        size(split(padded_text, " ")) - 2
    )
    metrics_df = (
        look_up(input_df, references.table, "language")
        .withColumn("marked", _extract_special_chars(text))
        .withColumn(
            "spaced",
            _normalize_and_pad_spaces(
                text, col("marked").rlike(f"[{_RARE_WHITESPACE}]")
            ),
        )
        .withColumn("marked", regexp_replace("marked", f"[{_RARE_WHITESPACE}]+", ""))
        .withColumn(
            "windows",
            regexp_extract_all(
                padded_text, lit(f" (?=({'[^ ]++ ' * ngram_size}))[^ ]++")
            ),
        )
        .withColumns(
            {
                "n_words": word_count.cast("bigint"),
                "ordered": _sort_windows_if_duplicated(ngrams),
            }
        )
        .withColumn("word_chars", length(padded_text) - n_words - 1)
        .withColumns(
            {
                "n_symbols": _count_chars(_SYMBOLS, col("marked")).cast("bigint"),
                "n_dup_lines": _count_duplicate_lines(text).cast("bigint"),
                "n_repeat_words": _count_words_in_repeated_windows(
                    col("ordered"), ngram_size
                ).cast("bigint"),
                "classes": _class_histogram(col("marked"), col("word_chars"), n_words),
                "common": _word_histogram(padded_text, n_words, col("common_words")),
            }
        )
    )
    class_reference = coalesce("class_reference", long_array(references.pooled_classes))
    class_distance = when(
        col("word_chars") >= rules.min_chars_for_classes,
        jensen_shannon(col("classes"), class_reference),
    )
    word_distance = when(
        n_words >= rules.min_words_for_common_words,
        jensen_shannon(col("common"), col("word_reference")),
    )
    metrics_struct = struct(
        *METRIC_COLUMNS,
        class_distance.alias("class_distance"),
        word_distance.alias("word_distance"),
        size("word_reference").alias("word_bins"),
    )
    distances_df = metrics_df.select(
        *aliased.columns, pushdown_barrier(metrics_struct).alias("found")
    ).select(*aliased.columns, "found.*")
    return aliased.restore(
        distances_df.withColumns(_decision_columns(rules)),
        *METRIC_COLUMNS,
        *DECISION_COLUMNS,
    )


def drop_low_quality(
    docs: DataFrame,
    references: LanguageReferences | None = None,
    rules: QualityRules = QualityRules(),
    text_col: str = "text",
    lang_col: str = "lang",
) -> DataFrame:
    """Return the rows that pass ``evaluate_quality``, with their original columns unchanged."""
    aliased = AliasedFrame(docs)
    input_df = aliased.rows.withColumns(
        {"text": aliased[text_col], "lang": aliased[lang_col]}
    )
    return aliased.restore(evaluate_quality(input_df, references, rules).filter("kept"))


def jensen_shannon(p_counts: Column, q_counts: Column) -> Column:
    """Return the Jensen-Shannon distance between two count arrays, or null if either sums to zero."""

    def normalize(counts: Column) -> Column:
        return let(
            _array_sum(counts),
            lambda total: transform(counts, lambda count: try_divide(count, total)),
        )

    def kl_term(p: Column, q: Column) -> Column:
        return when(p == 0, 0.0).otherwise(p * log2(2 * p / (p + q)))

    divergence = (
        _array_sum(
            zip_with(
                normalize(p_counts),
                normalize(q_counts),
                lambda p, q: kl_term(p, q) + kl_term(q, p),
            )
        )
        / 2
    )
    return sqrt(F.abs(divergence))


def _decision_columns(rules: QualityRules) -> dict[str, Column]:
    def exceeds_threshold(
        distance_col: str, threshold: float, n_bins: Column, sample_size: Column
    ) -> Column:
        expected_noise = try_divide(n_bins - 1, 8 * log(lit(2.0)) * sample_size)
        return (
            F.pow(distance_col, 2)
            > threshold**2 + rules.noise_allowance * expected_noise
        )

    n_words = col("n_words")
    is_too_short = n_words < rules.min_words
    is_repetitive = 100 * col("n_repeat_words") > rules.max_repeat_percent * n_words
    # Character classes are correlated within a word (e.g. a long number), so both sample sizes are the word count.
    reason = (
        when(is_too_short, "too short")
        .when(is_repetitive, "repetitive")
        .when(
            exceeds_threshold(
                "class_distance", rules.max_class_distance, lit(_N_CLASSES), n_words
            ),
            "unusual characters",
        )
        .when(
            exceeds_threshold(
                "word_distance", rules.max_word_distance, col("word_bins"), n_words
            ),
            "unusual words",
        )
    )
    return {
        "base_failed": is_too_short | is_repetitive,
        "kept": reason.isNull(),
        "reason": reason,
    }


def _array_sum(values: Column) -> Column:
    return aggregate(values, lit(0.0), lambda acc, x: acc + x)


def _sum_histograms(histogram: Column, weight: Column) -> Column:
    return array(*(F.sum(histogram[index] * weight) for index in range(_N_CLASSES)))


def _split_on_whitespace(text: Column) -> Column:
    """Split text into words, keeping empty strings. Most text can be split on a single character, avoiding a regex."""
    has_rare_whitespace = reduce(or_, map(text.contains, _RARE_WHITESPACE))
    single_line = replace(text, lit("\n"), lit(" "))
    return when(
        has_rare_whitespace, split(single_line, f"[ {_RARE_WHITESPACE}]")
    ).otherwise(split(single_line, " "))


def _normalize_and_pad_spaces(text: Column, has_rare_whitespace: Column) -> Column:
    """Collapse whitespace and pad both ends with a space. Searching this string is cheaper than iterating an array."""
    normalized = when(
        has_rare_whitespace, regexp_replace(text, f"[{_RARE_WHITESPACE}]", " ")
    ).otherwise(text)
    padded = concat(lit(" "), replace(normalized, lit("\n"), lit(" ")), lit(" "))
    return let(
        padded,
        lambda value: when(
            value.contains("  "), regexp_replace(value, "  +", " ")
        ).otherwise(value),
    )


def _extract_special_chars(text: Column) -> Column:
    """Remove plain letters, spaces and line feeds. For prose, the result is short and cheap to search."""
    # Java regexes match enumerated characters with a single table lookup, but test ranges separately.
    return regexp_replace(
        regexp_replace(text, f"[{ascii_lowercase} \n]+", ""), f"[{_PLAIN_LETTERS}]+", ""
    )


def _count_chars(char_class: str, text: Column) -> Column:
    return length(regexp_replace(text, f"[^{char_class}]+", ""))


def _class_histogram(
    special_chars: Column, word_chars: Column, n_words: Column
) -> Column:
    def append_remaining_bins(counts: Column) -> Column:
        n_other = length(special_chars) - _array_sum(counts).cast("bigint")
        return concat(
            counts.cast("array<bigint>"),
            array(n_other, word_chars - length(special_chars), n_words),
        )

    return let(
        array(
            *(
                _count_chars(char_class, special_chars)
                for char_class in _SPECIAL_CHAR_CLASSES
            )
        ),
        append_remaining_bins,
    )


def _word_histogram(
    padded_text: Column, n_words: Column, common_words: Column
) -> Column:
    """Count the occurrences of each of ``common_words``, with a final bin for all other words."""

    def count_common_words(matched_text: Column) -> Column:
        def count_occurrences(word: Column) -> Column:
            remainder = replace(matched_text, concat(lit(" "), word, lit(" ")))
            return (octet_length(matched_text) - octet_length(remainder)) / (
                octet_length(word) + 2
            )

        return transform(common_words, count_occurrences)

    matches = regexp_extract_all(
        padded_text, concat(lit(" ("), array_join(common_words, "|"), lit(")(?= )"))
    )
    counts = let(
        concat(lit(" "), concat_ws("  ", matches), lit(" ")), count_common_words
    )
    return let(
        counts, lambda values: array_append(values, n_words - _array_sum(values))
    )


def _count_duplicate_lines(text: Column) -> Column:
    def count_duplicates(lines: Column) -> Column:
        return size(lines) - size(array_distinct(lines))

    def count_non_blank_duplicates(lines: Column) -> Column:
        non_blank_lines = F.filter(
            lines, lambda line: line.rlike(f"[^ {_RARE_WHITESPACE}]")
        )
        return when(
            count_duplicates(lines) > 0, let(non_blank_lines, count_duplicates)
        ).otherwise(0)

    return let(split(text, "\n"), count_non_blank_duplicates)


def _sort_windows_if_duplicated(ngrams: Column) -> Column:
    """Return ``(window, start)`` structs sorted so duplicate n-grams are adjacent, or null if there are no duplicates.

    As a separate column this benefits from codegen, whereas Spark interprets the inputs of higher-order functions.
    """
    indexed_ngrams = arrays_zip(
        ngrams.alias("window"), sequence(lit(1), size(ngrams)).alias("start")
    )
    return when(size(array_distinct(ngrams)) < size(ngrams), sort_array(indexed_ngrams))


def _count_words_in_repeated_windows(sorted_ngrams: Column, ngram_size: int) -> Column:
    def is_duplicate(ngram: Column, index: Column) -> Column:
        return ngram["window"].isin(
            get(sorted_ngrams, index - 1)["window"],
            get(sorted_ngrams, index + 1)["window"],
        )

    def count_covered_words(starts: Column) -> Column:
        return _array_sum(
            transform(
                starts,
                lambda start, index: least(
                    get(starts, index + 1) - start, lit(ngram_size)
                ),
            )
        )

    return coalesce(
        let(
            sort_array(F.filter(sorted_ngrams, is_duplicate)["start"]),
            count_covered_words,
        ),
        lit(0),
    )
