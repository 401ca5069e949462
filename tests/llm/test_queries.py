from collections import defaultdict

import duckdb
import pyarrow.parquet as pq
import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from tests.comparing import assert_rows, collect_rows
from tests.llm.documents import (
    edge_case_documents,
    generate_text,
    with_conflicting_columns,
)
from tests.llm.test_packing import tokenizer_file
from topicloom.llm import queries, sql
from topicloom.llm.frames import stored
from topicloom.llm.packing import assemble_sequences

DOCUMENTS_SCHEMA = "doc_id bigint, text string, lang string, source string"


@pytest.mark.parametrize(
    ("query", "statement"),
    [
        (queries.exact_dedup, sql.EXACT_GROUPS),
        (queries.url_filter, sql.URL_RULE_MATCHES),
        (queries.perplexity_scores, sql.WORD_FREQUENCY_SCORES),
    ],
    ids=["exact groups", "url rules", "word frequencies"],
)
def test_queries_match_reference_sql(spark, tiny_tables, query, statement):
    connection = duckdb.connect()
    for name in ("documents", "pages"):
        connection.read_parquet(f"{tiny_tables}/{name}.parquet").create_view(name)
    expected = connection.sql(statement)
    assert_rows(
        query(spark, tiny_tables).select(*expected.columns), expected.fetchall()
    )


def test_each_stage_consumes_previous_stage_output(spark):
    long_text = generate_text(50, 5000)
    clean_docs = [(100 + i, generate_text(100 + i, 150)) for i in range(30)]
    injected_docs = [
        (200, long_text),
        (201, long_text),
        (202, f"{long_text} the"),
        (203, generate_text(51, 300).upper()),
        clean_docs[0],
    ]
    rows = [
        (doc_id, text, "xx", ["a", "b", None][doc_id % 3])
        for doc_id, text in [*edge_case_documents(), *clean_docs, *injected_docs]
    ]
    docs_df = spark.createDataFrame(rows, DOCUMENTS_SCHEMA)
    docs_df, ids_by_stage = with_conflicting_columns(docs_df, "kept", "copy"), []
    columns = docs_df.columns
    for _, stage in corpus_pipeline.STAGES:
        assert docs_df.columns == columns
        docs_df = stored(stage(spark, docs_df, "unused"))
        doc_ids = [
            row.doc_id for row in collect_rows(docs_df) if not getattr(row, "piece", 0)
        ]
        ids_by_stage.append(sorted(doc_id for doc_id in doc_ids if 100 <= doc_id < 300))
    clean_ids = [doc_id for doc_id, _ in clean_docs]
    assert ids_by_stage[:3] == [
        [100, *clean_ids, 200, 201, 202],
        [*clean_ids, 201, 202],
        [*clean_ids, 201],
    ]
    assert set(ids_by_stage[3]) < set(ids_by_stage[2]) and len(
        set(ids_by_stage[3])
    ) < len(ids_by_stage[3])
    assert ids_by_stage[4] == ids_by_stage[3]


def test_each_stage_handles_nulls_and_duplicate_rows(spark):
    docs = [
        (1, None),
        (2, ""),
        *[(3, generate_text(60, 80))] * 2,
        (None, generate_text(60, 80)),
        (None, None),
    ]
    docs_df = spark.createDataFrame(
        [(*doc, None, None) for doc in docs], DOCUMENTS_SCHEMA
    )
    for stage, expected_ids in [
        (corpus_pipeline.filter_quality, [3, 3, None]),
        (corpus_pipeline.remove_exact_copies, [2, 3]),
        (corpus_pipeline.remove_near_copies, [1, 3, 3, None, None]),
        (corpus_pipeline.pack, [1, 2, 3, 3, None, None]),
    ]:
        assert_rows(
            stage(spark, docs_df, "unused").select("doc_id"),
            [(doc_id,) for doc_id in expected_ids],
        )
    mixed_docs = [
        (row.doc_id, row.text)
        for row in collect_rows(
            corpus_pipeline.mix(spark, docs_df, "unused"), DOCUMENTS_SCHEMA
        )
    ]
    assert (
        mixed_docs
        and set(mixed_docs) <= set(docs)
        and mixed_docs.count(docs[2]) % 2 == 0
    )


def test_packed_sequences_preserve_all_tokens_of_each_copy(spark, tiny_tables):
    packed_df = corpus_pipeline.run(spark, tiny_tables)
    chunks = sorted(collect_rows(packed_df), key=lambda row: row.piece)
    assert len({(row.doc_id, row.copy, row.piece) for row in chunks}) == len(chunks)
    sequences = {
        row.sequence_id: row.ids for row in collect_rows(assemble_sequences(packed_df))
    }
    tokens_by_copy = defaultdict(list)
    for row in chunks:
        tokens_by_copy[row.doc_id, row.copy, row.shuffle_key] += sequences[
            row.sequence_id
        ][row.offset :][: row.length]
    assert (
        max(map(len, sequences.values())) == 1024
        and max(copy for _, copy, _ in tokens_by_copy) > 1
    )
    texts = {
        doc["doc_id"]: doc["text"]
        for doc in pq.read_table(f"{tiny_tables}/documents.parquet").to_pylist()
    }
    tokenizer = Tokenizer.from_file(tokenizer_file())
    for (doc_id, *_), token_ids in tokens_by_copy.items():
        assert token_ids == [
            *tokenizer.encode(texts[doc_id], add_special_tokens=False).ids,
            2,
        ]


def test_pipeline_handles_empty_table(spark, tmp_path):
    spark.createDataFrame([], DOCUMENTS_SCHEMA).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []
