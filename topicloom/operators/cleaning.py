"""Four text preprocessing pipelines that convert articles and posts to lemmas or mean word vectors.

Trained models depend on the order of the steps in each pipeline.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import lower, size

from topicloom.functions import text as steps
from topicloom.operators.lexicon import Lexicon

MIN_TOKEN_LENGTH = 3


def _with_lemmas(documents: DataFrame, tokens: Column, lexicon: Lexicon) -> DataFrame:
    filtered = lexicon.lemma_stops.remove(
        documents.withColumn("lemmas", tokens), "lemmas"
    )
    return lexicon.lemmas.rewrite(
        filtered.withColumn("lemmas", steps.fold_case("lemmas")), "lemmas"
    )


def article_lemmas(
    articles: DataFrame, lexicon: Lexicon, text_col: str = "article"
) -> DataFrame:
    """Add ``lemmas``: drop short tokens, punctuation and stop words, then lowercase and lemmatize.

    Stop words are matched before lowercasing, so capitalized ones are kept.
    """
    return _with_lemmas(
        articles,
        steps.drop_punct_tokens(steps.tokenize(text_col, MIN_TOKEN_LENGTH)),
        lexicon,
    )


def post_lemmas(
    posts: DataFrame, lexicon: Lexicon, text_col: str = "text"
) -> DataFrame:
    """Add ``lemmas`` as for articles, after stripping links and keeping only ASCII letters and spaces."""
    tokens = steps.split_tokens(
        steps.keep_ascii_letters(steps.strip_links(text_col)), " "
    )
    return _with_lemmas(
        posts, steps.drop_short_tokens(tokens, MIN_TOKEN_LENGTH), lexicon
    )


def content_tokens(
    documents: DataFrame, lexicon: Lexicon, text_col: Column | str = "article"
) -> DataFrame:
    """Add ``tokens`` and ``n_tokens``: lowercase, drop short tokens and stop words, then strip punctuation."""
    tokenized = documents.withColumn(
        "tokens", steps.tokenize(lower(text_col), MIN_TOKEN_LENGTH)
    )
    stripped_tokens = steps.split_on_spaces(
        steps.strip_punctuation(steps.join_tokens("tokens", " "))
    )
    filtered = lexicon.vector_stops.remove(tokenized, "tokens")
    return filtered.withColumn("tokens", stripped_tokens).withColumn(
        "n_tokens", size("tokens")
    )


def article_vectors(
    articles: DataFrame, lexicon: Lexicon, text_col: Column | str = "article"
) -> DataFrame:
    """Add ``n_tokens``, ``n_known`` and ``vector``, the mean pretrained vector of the content tokens."""
    return lexicon.word_vectors.average(
        content_tokens(articles, lexicon, text_col), "tokens"
    ).drop("tokens")


def post_vectors(
    posts: DataFrame, lexicon: Lexicon, text_col: str = "text"
) -> DataFrame:
    """Strip links, then apply ``article_vectors``."""
    return article_vectors(posts, lexicon, steps.strip_links(text_col))
