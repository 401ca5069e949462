"""Filter URLs with allow/block rules, falling back to a gradient-boosted tree classifier when no rule matches.

Features use built-in expressions, and MLlib trains and scores in the JVM, so no Python runs on the executors.
The model combines lexical URL features with target encodings of the host's words and suffixes.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from typing import Literal, NamedTuple

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    approx_count_distinct,
    array,
    array_distinct,
    array_remove,
    arrays_overlap,
    avg,
    coalesce,
    col,
    concat,
    concat_ws,
    explode,
    get,
    greatest,
    length,
    lit,
    log1p,
    log2,
    pmod,
    regexp_count,
    regexp_extract,
    regexp_extract_all,
    replace,
    split,
    struct,
    substring_index,
    translate,
    when,
    xxhash64,
)

from topicloom.functions.reuse import pushdown_barrier, let
from topicloom.llm.frames import AliasedFrame, look_up, null_to_empty, stored

# Hostname keywords that indicate gambling, online pharmacies, adult sites, advertising and spam.
BLOCKED_HOST_WORDS = (
    "casino",
    "poker",
    "bet",
    "bets",
    "betting",
    "slots",
    "lottery",
    "pills",
    "viagra",
    "pharma",
    "adult",
    "porn",
    "sex",
    "xxx",
    "escort",
    "ads",
    "adserver",
    "track",
    "tracker",
    "spam",
    "warez",
)

# Lengths, in DNS labels, of the host suffixes used as features.
_SUFFIX_LABELS = (1, 2)

# Training features use out-of-fold statistics to prevent target leakage.
_FOLDS = 5

# Pseudo-count of URLs used to smooth each word's or suffix's block rate towards the global rate.
_SMOOTHING = 20

_ROWS_PER_TRAINING_TASK = 25_000


class UrlRule(NamedTuple):
    """A rule matching URLs on ``host`` or any of its subdomains whose path starts with ``path``."""

    verdict: Literal["allow", "block"]
    host: str
    path: str = ""


@dataclass(frozen=True)
class UrlModel:
    """Gradient-boosted trees and per-fold ``seen`` and ``blocked`` URL counts for each host word and suffix.

    If ``trees`` is None, URLs are blocked only when all labelled URLs were blocked.
    """

    trees: PipelineModel | None
    statistics: DataFrame
    blocked_share: float

    def features(self, urls: DataFrame) -> DataFrame:
        """Add ``host``, ``path`` and a ``features`` struct. The ``url`` column must not contain nulls."""
        return _with_features(
            urls.withColumn("fold", lit(None).cast("int")),
            self.statistics,
            self.blocked_share,
        )

    def judge(self, urls: DataFrame) -> DataFrame:
        """Score URLs, adding ``block_probability`` to the output of ``features``."""
        if self.trees is None:
            return self.features(urls).withColumn(
                "block_probability", lit(float(self.blocked_share == 1))
            )
        scored = self.trees.transform(self.features(urls).select("*", "features.*"))
        return scored.withColumn(
            "block_probability", vector_to_array(col("probability"))[1]
        )


def extract_host(url: Column) -> Column:
    """Extract the ASCII-lowercased host between the first ``://`` and ``/``, ``?`` or ``#``; empty if missing."""
    host = regexp_extract(null_to_empty(url), r"://([^/?#]*)", 1)
    return translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def extract_path(url: Column) -> Column:
    """Extract the URL path, excluding the query string and fragment."""
    return regexp_extract(null_to_empty(url), r"://[^/?#]*([^?#]*)", 1)


def label_by_host_words(
    urls: DataFrame, words: Sequence[str] = BLOCKED_HOST_WORDS, url_col: str = "url"
) -> DataFrame:
    """Generate weak labels for unreviewed data: ``url`` and ``blocked``, true if any host word is in ``words``.

    Null URLs and URLs without a host are not blocked. Duplicate rows are preserved, and other columns are dropped.
    """
    blocklist = lit(list(words)).cast("array<string>")
    blocked = arrays_overlap(_words_of(extract_host(col(url_col))), blocklist)
    return urls.select(col(url_col).alias("url"), blocked.alias("blocked"))


def fit_url_model(
    labelled: DataFrame,
    max_examples: int = 50_000,
    n_trees: int = 12,
    max_depth: int = 4,
    seed: int = 0,
    for_new_hosts: bool = False,
    url_col: str = "url",
    label_col: str = "blocked",
) -> UrlModel:
    """Train a classifier that predicts whether a URL should be blocked.

    Statistics are computed over all labelled rows; the trees are trained on a hash-based sample of at most
    ``max_examples`` distinct URLs. Each example's statistics exclude its own URL, or its entire host if
    ``for_new_hosts`` is set. The trees then rely on the statistics only as far as they generalize to unseen hosts,
    which requires labels for many hosts. Rows with a null URL or label are ignored. If the sample has fewer than two
    classes, the model has no trees.
    """
    spark = labelled.sparkSession
    df = labelled.select(
        col(url_col).alias("url"),
        col(label_col).cast("boolean").cast("int").alias("label"),
    )
    host = extract_host(col("url"))
    fold = pmod(xxhash64(host if for_new_hosts else "url"), lit(_FOLDS)).cast("int")
    df = df.dropna().withColumn("fold", fold)
    n_urls, base_rate = df.agg(
        approx_count_distinct("url"), coalesce(avg("label"), lit(0.0))
    ).first()

    def sum_by_fold(value: Column) -> Column:
        return array(
            *(
                F.sum(when(col("fold") == fold, value).otherwise(0))
                for fold in range(_FOLDS)
            )
        )

    statistics = stored(
        df.withColumn("host", host)
        .withColumn(
            "part",
            explode(
                concat(
                    _words_of(col("host")), array(*map(_host_suffix, _SUFFIX_LABELS))
                )
            ),
        )
        .groupBy("part")
        .agg(
            sum_by_fold(lit(1)).alias("seen"),
            sum_by_fold(col("label")).alias("blocked"),
        )
    )
    sample_hash = pmod(xxhash64(lit(seed), "url"), lit(2**40)).alias("draw")
    candidates = df.filter(
        sample_hash < 2.0**40 * 1.25 * max_examples / max(n_urls, 1)
    ).distinct()
    sample = stored(candidates.orderBy(sample_hash, "url", "label").limit(max_examples))
    train_df = stored(
        _with_features(sample, statistics, base_rate).select(
            "url", "label", "features.*"
        )
    )
    min_label, max_label = train_df.agg(F.min("label"), F.max("label")).first()
    if min_label == max_label:
        return UrlModel(None, statistics, base_rate)

    assembler = VectorAssembler(inputCols=train_df.columns[2:], outputCol="vector")
    gbt = GBTClassifier(
        featuresCol="vector",
        maxIter=n_trees,
        maxDepth=max_depth,
        stepSize=0.3,
        seed=seed,
    )
    n_partitions = min(
        max_examples // _ROWS_PER_TRAINING_TASK + 1,
        spark.sparkContext.defaultParallelism,
    )
    return UrlModel(
        Pipeline(stages=[assembler, gbt]).fit(train_df.coalesce(n_partitions)),
        statistics,
        base_rate,
    )


def filter_urls(
    pages: DataFrame,
    model: UrlModel,
    rules: Sequence[UrlRule] = (),
    threshold: float = 0.5,
    url_col: str = "url",
) -> DataFrame:
    """Add ``host``, ``path``, ``rule``, ``verdict`` and ``block_probability``, replacing input columns of those names.

    The longest matching rule takes precedence, with ties broken by list order. If no rule matches, a URL is
    blocked when its probability exceeds ``threshold``. URLs that are null or lack ``://`` get an empty host
    and path and are classified by the model. URLs are never truncated. Duplicate rows get the same verdict,
    and empty input returns no rows.
    """
    if any(rule.verdict not in ("allow", "block") for rule in rules):
        raise ValueError('a verdict must be "allow" or "block"')
    aliased = AliasedFrame(pages)
    urls = aliased.rows.withColumn("url", null_to_empty(aliased[url_col]))
    host, path = col("host"), col("path")

    def match_rule(rule: UrlRule) -> Column:
        cond = concat(lit("."), host).endswith(
            f".{rule.host.lower()}"
        ) & path.startswith(rule.path)
        return when(
            cond,
            struct(
                lit(rule.host + rule.path).alias("rule"),
                lit(rule.verdict).alias("verdict"),
            ),
        )

    sorted_rules = sorted(rules, key=lambda rule: -len(rule.host + rule.path))
    no_match = lit(None).cast("struct<rule: string, verdict: string>")
    model_verdict = when(col("block_probability") > threshold, "block").otherwise(
        "allow"
    )
    classified = (
        model.judge(urls)
        .withColumn("fitting", coalesce(*map(match_rule, sorted_rules), no_match))
        .withColumns(
            {
                "rule": col("fitting.rule"),
                "verdict": coalesce("fitting.verdict", model_verdict),
            }
        )
    )
    return aliased.restore(
        classified, "host", "path", "rule", "verdict", "block_probability"
    )


def _words_of(host: Column) -> Column:
    return array_distinct(regexp_extract_all(host, lit("[a-z]+"), 0))


def _host_suffix(n_labels: int) -> Column:
    """Return the last ``n_labels`` DNS labels of ``host``, prefixed to avoid collisions with host words."""
    return concat(lit(f"{n_labels}:"), substring_index("host", ".", -n_labels))


def _with_features(
    urls: DataFrame, statistics: DataFrame, base_rate: float
) -> DataFrame:
    """Add ``host``, ``path`` and ``features`` from the ``url`` and ``fold`` columns. ``fold`` is null at inference."""
    url = col("url")
    host = col("host")
    path = col("path")
    query = regexp_extract(url, r"\A[^?#]*\?([^#]*)", 1)

    def count_matches(text: Column, pattern: str) -> Column:
        return regexp_count(text, lit(pattern))

    def count_out_of_fold(counts_col: str) -> Column:
        total = sum(col(counts_col)[fold] for fold in range(_FOLDS))
        out_of_fold = (total - get(counts_col, col("fold"))) * _FOLDS / (_FOLDS - 1)
        return coalesce(out_of_fold, total, lit(0))

    block_rate = (count_out_of_fold("blocked") + _SMOOTHING * base_rate) / (
        count_out_of_fold("seen") + _SMOOTHING
    )
    urls = urls.withColumns({"host": extract_host(url), "path": extract_path(url)})
    urls = urls.withColumn("host_in_fold", concat_ws("/", "host", "fold"))
    words = (
        urls.select("host_in_fold", "host", "fold")
        .distinct()
        .withColumn("part", explode(_words_of(host)))
    )
    max_rates = (
        look_up(words, statistics, "part")
        .groupBy("host_in_fold")
        .agg(F.max(block_rate).alias("worst_word"))
    )
    urls = look_up(urls, stored(max_rates), "host_in_fold")

    # Trees break ties between equally good splits by feature order, so the host word block rate goes first.
    features = {
        "host_word_blocked": coalesce("worst_word", lit(base_rate)),
        "length": length(url),
        "host_length": length(host),
        "path_length": length(path),
        "query_length": length(query),
        "host_depth": count_matches(host, r"[^.]+"),
        "path_depth": count_matches(path, r"[^/]+"),
        "host_hyphens": count_matches(host, "-"),
        "digit_ratio": count_matches(url, "[0-9]") / greatest(length(url), lit(1)),
        "host_digit_ratio": count_matches(host, "[0-9]")
        / greatest(length(host), lit(1)),
        "entropy": _entropy(url),
        "host_entropy": _entropy(host),
        "parameters": count_matches(query, r"[^&]+"),
        "extension_length": length(regexp_extract(path, r"\.([^./]*)\z", 1)),
    }
    for n_labels in _SUFFIX_LABELS:
        encoded = struct(
            (-F.round(log1p(count_out_of_fold("seen")))).alias("rarity"),
            block_rate.alias("blocked"),
        )
        joined = look_up(
            urls.withColumn("part", _host_suffix(n_labels)), statistics, "part"
        )
        urls = joined.withColumn(f"suffix{n_labels}", encoded).drop(
            "part", "seen", "blocked"
        )
        features |= {
            f"suffix{n_labels}_{name}": col(f"suffix{n_labels}.{name}")
            for name in ("rarity", "blocked")
        }
    feature_struct = struct(
        *(value.cast("double").alias(name) for name, value in features.items())
    )
    return urls.withColumn("features", pushdown_barrier(feature_struct))


def _entropy(text: Column) -> Column:
    """Compute the character-level Shannon entropy in bits."""

    def add_entropy_term(acc: Column, char: Column) -> Column:
        probability = 1 - length(replace(text, char)) / length(text)
        return acc - let(probability, lambda p: p * log2(p))

    return aggregate(
        array_remove(array_distinct(split(text, "")), ""), lit(0.0), add_entropy_term
    )
