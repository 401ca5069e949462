"""Vocabulary statistics over cleaned documents. Every count is partially aggregated before the shuffle."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_distinct,
    asc_nulls_first,
    coalesce,
    col,
    concat,
    count,
    count_distinct,
    count_if,
    desc,
    explode,
    explode_outer,
    expr,
    floor,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    lit,
    posexplode,
    posexplode_outer,
    size,
    spark_partition_id,
    when,
)

from topicloom.functions.numbers import distinct_sketch, percent
from topicloom.operators.distribution import FAN_IN
from topicloom.operators.ranking import top_per_group, top_rows
from topicloom.operators.word_tables import WordMap
from topicloom.sources.files import create_local_dataframe


def explode_lemmas(documents: DataFrame, *keep_cols: str) -> DataFrame:
    """Explode documents to one row per ``lemma``. A document without lemmas yields one row with a null lemma.

    A plain ``explode`` would make Catalyst clean every text twice, the first time to filter out empty arrays.
    """
    return documents.select(*keep_cols, explode_outer("lemmas").alias("lemma"))


def _lemma_counts(
    documents: DataFrame, doc_count_col: str, *extra_aggs: Column
) -> DataFrame:
    """Count the ``occurrences`` and the document frequency (named ``doc_count_col``) of each ``lemma``.

    Prepending each array's distinct lemmas to it gives both counts without shuffling document keys.
    """
    with_distinct = documents.withColumn(
        "_distinct", array_distinct("lemmas")
    ).withColumn("_held", size("_distinct"))
    exploded = with_distinct.select(
        "*", posexplode(concat("_distinct", "lemmas")).alias("_position", "lemma")
    )
    in_distinct_prefix = col("_position") < col("_held")
    return exploded.groupBy("lemma").agg(
        count_if(~in_distinct_prefix).alias("occurrences"),
        count_if(in_distinct_prefix).alias(doc_count_col),
        *extra_aggs,
    )


def lemma_frequencies(articles: DataFrame, words_with_vector: DataFrame) -> DataFrame:
    """Count occurrences, articles and sources per lemma, and flag whether it has a pretrained vector."""
    counts = _lemma_counts(
        articles, "n_articles", count_distinct("source").cast("int").alias("n_sources")
    )
    known = words_with_vector.select(
        col("word").alias("lemma"), lit(True).alias("has_vector")
    )
    return counts.join(known, "lemma", "left").fillna({"has_vector": False})


def unknown_lemmas(posts: DataFrame, articles: DataFrame, n: int) -> DataFrame:
    """Return the ``n`` most frequent post lemmas that do not appear in any article."""
    unknown = _lemma_counts(posts, "n_posts").join(
        explode_lemmas(articles).distinct(), "lemma", "left_anti"
    )
    return top_rows(unknown, [-col("occurrences"), "lemma"], n).select(
        "place", "lemma", "occurrences", "n_posts"
    )


def top_lemmas_by_document_frequency(
    documents: DataFrame, group_col: str, n: int
) -> DataFrame:
    """Return each group's top ``n`` lemmas by document frequency, with ``n_documents``, ``place`` and ``lift``.

    ``lift`` is the lemma's relative document frequency in the group divided by that in all documents. A null
    sentinel lemma is appended to every document, so its count equals the group size and it ranks first.
    """
    document_lemmas = documents.select(
        group_col, explode(array_append(array_distinct("lemmas"), None)).alias("lemma")
    )
    counts = document_lemmas.groupBy(group_col, "lemma").agg(
        count("*").alias("n_documents")
    )
    counts = counts.withColumn(
        "n_anywhere", F.sum("n_documents").over(Window.partitionBy("lemma"))
    )
    ranked = top_per_group(
        counts, [group_col], [desc("n_documents"), asc_nulls_first("lemma")], n + 1
    )
    group_share = col("n_documents") / col("n_anywhere")
    lift = group_share / F.max(when(col("lemma").isNull(), group_share)).over(
        Window.partitionBy(group_col)
    )
    with_lift = ranked.select(
        group_col,
        (col("place") - 1).alias("place"),
        "lemma",
        "n_documents",
        lift.alias("lift"),
    )
    return with_lift.filter(col("place") > 0)


def vocabulary_coverage(articles: DataFrame, words_with_vector: DataFrame) -> DataFrame:
    """Count, per source, the article ``tokens`` that have a vector and the distinct out-of-vocabulary words."""
    known_word_filter = WordMap(
        words_with_vector.withColumn("replacement", lit(None).cast("string"))
    )
    unknown = known_word_filter.rewrite(articles, "tokens").withColumn(
        "n_known", col("n_tokens") - size("tokens")
    )
    words = unknown.select(
        "source",
        "n_tokens",
        "n_known",
        posexplode_outer("tokens").alias("position", "word"),
    )
    first_row_flag = (coalesce("position", lit(0)) == 0).cast("int")
    metrics = {
        "n_articles": first_row_flag,
        "n_tokens": first_row_flag * col("n_tokens"),
        "n_known": first_row_flag * col("n_known"),
        "n_blind": first_row_flag * (col("n_known") == 0).cast("int"),
    }
    totals = words.groupBy("source").agg(
        *(F.sum(metric).alias(name) for name, metric in metrics.items()),
        count_distinct("word").alias("n_unknown_words"),
    )
    known_percent = percent(col("n_known"), col("n_tokens")).alias("known_percent")
    return totals.select(
        "source",
        "n_articles",
        "n_tokens",
        "n_known",
        known_percent,
        "n_blind",
        "n_unknown_words",
    )


def estimate_vocabulary_sizes(articles: DataFrame) -> DataFrame:
    """Count occurrences and estimate distinct lemmas, per source and in ``total``. Only sketches are shuffled."""
    source_sketches = (
        explode_lemmas(articles, "source")
        .groupBy("source")
        .agg(
            count("lemma").alias("occurrences"),
            distinct_sketch("lemma").alias("sketch"),
        )
        .withColumn("source", explode(array("source", lit("total"))))
    )
    schema = "source string, occurrences bigint, sketch binary"
    default_total = create_local_dataframe(
        articles.sparkSession, [("total", 0, None)], schema
    )
    return (
        source_sketches.unionByName(default_total)
        .groupBy("source")
        .agg(
            F.sum("occurrences").alias("occurrences"),
            hll_sketch_estimate(hll_union_agg("sketch", True)).alias("distinct_lemmas"),
        )
    )


def frequent_lemmas(articles: DataFrame, min_share: float) -> DataFrame:
    """Find heavy hitters: every lemma with at least ``min_share`` of all occurrences, and none below half of that.

    The long tail is never shuffled: each task builds a frequent-items sketch whose error is less
    than a quarter of ``min_share``, and the sketches are merged in two stages.
    """
    if not 0 < min_share <= 1:
        raise ValueError(f"min_share must lie above 0 and not above 1, not {min_share}")
    max_items_tracked = math.ceil(16 / min_share)
    top_k = math.ceil(2 / min_share)
    partial_sketches = (
        explode_lemmas(articles)
        .withColumn("group", floor(spark_partition_id() / FAN_IN))
        .groupBy("group")
        .agg(
            count("lemma").alias("n"),
            expr(f"approx_top_k_accumulate(lemma, {max_items_tracked})").alias(
                "sketch"
            ),
        )
    )
    # Without a grouping key, an empty partition would yield an empty sketch, which Spark cannot merge.
    merged = partial_sketches.groupBy(lit("all")).agg(
        F.sum("n").alias("total_occurrences"),
        expr(f"approx_top_k_combine(sketch, {max_items_tracked})").alias("sketch"),
    )
    return (
        merged.select(
            inline(expr(f"approx_top_k_estimate(sketch, {top_k})")), "total_occurrences"
        )
        .toDF("lemma", "estimated_occurrences", "total_occurrences")
        .filter(col("lemma").isNotNull())
        .filter(
            col("estimated_occurrences") >= 0.75 * min_share * col("total_occurrences")
        )
    )
