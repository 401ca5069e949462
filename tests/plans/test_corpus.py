import gzip
import json

import pytest

from tests.by_hand import TEXT_COLUMNS, TOKEN, read_json
from tests.comparing import assert_rows
from topicloom.plans import corpus
from topicloom.sources.stage_folders import read_feature_vectors

KEY_SCHEMA = "source string, record_id bigint"


def test_build_corpus_preserves_articles_and_overwrites_on_rerun(
    spark, world, tmp_path
):
    corpus.build_corpus(spark, world.folder, str(tmp_path))
    rebuilt_df = corpus.build_corpus(spark, world.folder, str(tmp_path))
    assert_rows(
        rebuilt_df,
        [(*article.key, article.text) for article in world.articles],
        f"{KEY_SCHEMA}, article string",
    )


def test_corpus_row_counts(spark, world):
    sources = [article.source for article in world.articles]
    counts = [
        (source, len(world.table(source)), sources.count(source))
        for source in TEXT_COLUMNS
    ]
    counts.append(("total", sum(n_records for _, n_records, _ in counts), len(sources)))
    assert_rows(
        corpus.corpus_row_counts(spark, world.folder),
        [
            (source, n_records, n_articles, n_records - n_articles)
            for source, n_records, n_articles in counts
        ],
        "source string, n_records bigint, n_articles bigint, n_dropped bigint",
    )


def test_tokenize_articles(spark, world):
    expected = [
        (*article.key, tokens := TOKEN.findall(article.text), len(tokens))
        for article in world.articles
    ]
    assert_rows(
        corpus.tokenize_articles(spark, world.folder),
        expected,
        f"{KEY_SCHEMA}, tokens array<string>, n_tokens int",
    )


def test_lemmatize_corpus_preserves_lemma_lists(spark, world):
    expected = [
        (*article.key, article.lemmas, ",".join(article.lemmas))
        for article in world.articles
    ]
    schema = f"{KEY_SCHEMA}, lemmas array<string>, lemma_text string"
    assert_rows(corpus.lemmatize_corpus(spark, world.folder), expected, schema)


def test_reload_flags_lemma_lists_altered_by_comma_splitting(spark, world):
    expected = [
        (
            *article.key,
            tokens := ",".join(article.lemmas).split(","),
            tokens == article.lemmas,
        )
        for article in world.articles
    ]
    schema = f"{KEY_SCHEMA}, tokens array<string>, intact boolean"
    assert_rows(corpus.reload_lemma_folder(spark, world.folder), expected, schema)


@pytest.mark.parametrize("from_end", [45, 2])
def test_preview_cleaning(spark, world, from_end):
    offset = len(world.articles) - from_end
    rows = [
        (n, *article.key, article.text, ",".join(article.lemmas))
        for n, article in enumerate(world.articles)
    ]
    assert_rows(
        corpus.preview_cleaning(spark, world.folder, offset, 8),
        rows[offset : offset + 8],
        f"position bigint, {KEY_SCHEMA}, article string, lemma_text string",
    )


def test_embed_corpus_writes_feature_vectors(spark, world, tmp_path):
    expected = [
        (*article.key, *world.mean_vector(world.content_tokens(article.text)))
        for article in world.articles
    ]
    schema = f"{KEY_SCHEMA}, n_tokens int, n_known int, vector array<double>"
    assert_rows(
        corpus.embed_corpus(spark, world.folder, str(tmp_path)), expected, schema
    )
    assert_rows(read_feature_vectors(spark, f"{tmp_path}/features"), expected, schema)


def test_feature_files_are_compressed_without_precision_loss(spark, small, tmp_path):
    features = corpus.embed_corpus(spark, small.folder, str(tmp_path)).collect()
    compressed_parts = [file.read_bytes() for file in tmp_path.glob("features/part-*")]
    text = b"".join(map(gzip.decompress, compressed_parts))
    assert sum(map(len, compressed_parts)) < len(text) / 3
    assert sorted(
        tuple(json.loads(line).values()) for line in text.splitlines()
    ) == sorted(map(tuple, features))


def test_unkeyed_articles_get_consistent_keys_across_stages(spark, world, tmp_path):
    expected = [
        (
            file.path,
            line_no,
            text,
            world.lemmas(text),
            world.mean_vector(world.content_tokens(text))[2],
        )
        for file in world.files(r"corpus/[^/]*\.json")
        for line_no, line in enumerate(file.content.split("\n"), start=1)
        if isinstance(text := (read_json(line, dict) or {}).get("article"), str)
    ]
    schema = "path string, line_no bigint, article string, lemmas array<string>, vector array<double>"
    assert_rows(
        corpus.prepare_corpus_folder(spark, world.folder, output=str(tmp_path)),
        expected,
        schema,
    )
    vocabulary_df = spark.read.parquet(f"{tmp_path}/word_model").select("lemma")
    assert_rows(vocabulary_df, {(lemma,) for row in expected for lemma in row[3]})
