from collections import Counter

import pytest

from tests.by_hand import group_by, percent, top_n_by_count
from tests.comparing import assert_rows, collect_rows
from topicloom.plans import vocabulary


def occurrences(articles) -> Counter:
    return Counter(lemma for article in articles for lemma in article.lemmas)


def test_vocabulary(spark, world):
    postings = group_by(
        ((lemma, a.source) for a in world.articles for lemma in set(a.lemmas)),
        lambda pair: pair[0],
    )
    expected = [
        (
            lemma,
            count,
            len(postings[lemma]),
            len(set(postings[lemma])),
            lemma in world.lexicon.vectors,
        )
        for lemma, count in occurrences(world.articles).items()
    ]
    schema = "lemma string, occurrences bigint, n_articles bigint, n_sources int, has_vector boolean"
    assert_rows(vocabulary.lemma_vocabulary(spark, world.folder), expected, schema)


def test_vector_coverage(spark, world):
    expected = []
    for source, articles in group_by(
        world.articles, lambda article: article.source
    ).items():
        token_lists = [world.content_tokens(article.text) for article in articles]
        known_counts = [
            sum(token in world.lexicon.vectors for token in tokens)
            for tokens in token_lists
        ]
        n_tokens = sum(map(len, token_lists))
        oov_words = set().union(*token_lists) - set(world.lexicon.vectors)
        coverage = percent(sum(known_counts), n_tokens)
        expected.append(
            (
                source,
                len(articles),
                n_tokens,
                sum(known_counts),
                coverage,
                known_counts.count(0),
                len(oov_words),
            )
        )
    assert_rows(
        vocabulary.vector_coverage(spark, world.folder),
        expected,
        "source string, n_articles bigint, n_tokens bigint, n_known bigint, known_percent double, n_blind bigint,"
        " n_unknown_words bigint",
    )


def test_unknown_post_words(spark, world):
    vocab = occurrences(world.articles)
    oov_lists = [
        [lemma for lemma in world.post_lemmas(post.text) if lemma not in vocab]
        for post in world.followed
    ]
    doc_freq = Counter(lemma for lemmas in oov_lists for lemma in set(lemmas))
    top_lemmas = top_n_by_count(
        Counter(lemma for lemmas in oov_lists for lemma in lemmas), 100
    )
    assert_rows(
        vocabulary.unknown_post_words(spark, world.folder),
        [(rank, lemma, count, doc_freq[lemma]) for rank, lemma, count in top_lemmas],
        "place int, lemma string, occurrences bigint, n_posts bigint",
    )


def test_estimated_vocabulary_size(spark, world):
    articles_by_source = group_by(world.articles, lambda article: article.source) | {
        "total": world.articles
    }
    schema = "source string, occurrences bigint, distinct_lemmas bigint"
    rows = collect_rows(vocabulary.approx_vocabulary_size(spark, world.folder), schema)
    assert sorted(row.source for row in rows) == sorted(articles_by_source)
    for row in rows:
        counts = occurrences(articles_by_source[row.source])
        assert row.occurrences == counts.total()
        assert row.distinct_lemmas == pytest.approx(len(counts), rel=0.05, abs=2)


def check_frequent_lemmas(spark, dataset, min_share):
    counts = occurrences(dataset.articles)
    threshold = min_share * counts.total()
    schema = "lemma string, estimated_occurrences bigint, total_occurrences bigint"
    rows = collect_rows(
        vocabulary.approx_frequent_lemmas(spark, dataset.folder, min_share), schema
    )
    assert {row.lemma for row in rows} >= {
        lemma for lemma, count in counts.items() if count >= threshold
    }
    for row in rows:
        assert counts[row.lemma] >= threshold / 2
        assert abs(row.estimated_occurrences - counts[row.lemma]) <= threshold / 2
        assert row.total_occurrences == counts.total()


def test_frequent_lemmas(spark, world):
    check_frequent_lemmas(spark, world, 0.001)


def test_frequent_lemmas_when_vocabulary_exceeds_sketch_capacity(spark, learnable):
    check_frequent_lemmas(spark, learnable, 0.01)
