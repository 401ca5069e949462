import zlib
from dataclasses import replace
from itertools import accumulate
from pathlib import Path

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import expr
from tokenizers import Tokenizer

from tests.comparing import assert_rows, collect_rows, physical_plan
from tests.llm.documents import (
    create_docs_df,
    edge_case_documents,
    generate_text,
    with_conflicting_columns,
)
from tests.llm.test_packing import tokenizer_file
from topicloom.llm import queries
from topicloom.llm.token_files import FileLayout, TokenFiles, write_token_files

SMALL_LAYOUT = FileLayout(row_group_bytes=100_000, page_bytes=4_000, page_rows=16)
WORD_TOKENIZER = "word_bpe_49k.json"


def encode_texts(texts):
    encodings = Tokenizer.from_file(tokenizer_file(WORD_TOKENIZER)).encode_batch(
        [text or "" for text in texts], False, False
    )
    return [[*encoding.ids, 2] for encoding in encodings]


def write(docs_df, output_dir, **options):
    return write_token_files(
        docs_df, str(output_dir), tokenizer_file(WORD_TOKENIZER), end_id=2, **options
    )


def count_scanned_rows(df):
    """Return the number of rows the Parquet scan emits before Spark applies its own filter."""
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .collectLeaves()
        .head()
        .metrics()
        .apply("numOutputRows")
        .value()
    )


@pytest.fixture(scope="module", params=["dictionary", "delta"])
def corpus(request, spark, tmp_path_factory):
    texts = [generate_text(i, 20 + i % 60) for i in range(4_000)]
    output_dir = tmp_path_factory.mktemp("tokens")
    docs_df = create_docs_df(spark, list(enumerate(texts))[::-1]).withColumn(
        "lang", expr("if(doc_id % 2 = 0, 'even', 'odd')")
    )
    write(
        docs_df,
        output_dir,
        metadata=["lang"],
        layout=replace(SMALL_LAYOUT, encoding=request.param),
    )
    return TokenFiles.open(spark, str(output_dir)), encode_texts(texts), request.param


def test_pyarrow_reads_token_ids_in_order_with_requested_layout(corpus):
    files, token_ids, encoding = corpus
    shards = [
        pq.ParquetFile(Path(files.folder, "shards", file.name)) for file in files.files
    ]
    assert (
        len(shards) > 1
        and [
            doc_tokens
            for shard in shards
            for doc_tokens in shard.read()["ids"].to_pylist()
        ]
        == token_ids
    )
    row_groups = [
        shard.metadata.row_group(i)
        for shard in shards
        for i in range(shard.num_row_groups)
    ]
    assert len(row_groups) > len(shards)
    for row_group in row_groups:
        doc_id_column = row_group.column(0)
        token_column = row_group.column(4)
        assert (
            "RLE_DICTIONARY" if encoding == "dictionary" else "DELTA_BINARY_PACKED"
        ) in token_column.encodings
        assert doc_id_column.has_column_index and token_column.has_offset_index
        assert token_column.total_compressed_size < 1.1 * SMALL_LAYOUT.row_group_bytes


def test_document_range_read_prunes_files_and_pages(corpus):
    files, token_ids, _ = corpus
    offsets = list(accumulate(map(len, token_ids), initial=0))
    result_df = files.documents_between(1_500, 1_502)
    expected = [
        (
            i,
            offsets[i],
            len(token_ids[i]),
            token_ids[i],
            {"lang": ["even", "odd"][i % 2]},
        )
        for i in range(1_500, 1_503)
    ]
    assert (
        len(result_df.inputFiles()) == 1
        and count_scanned_rows(result_df) <= 2 * SMALL_LAYOUT.page_rows
    )
    assert_rows(result_df, expected)


def test_token_range_read_prunes_pages(corpus):
    files, token_ids, _ = corpus
    all_tokens = [token for doc_tokens in token_ids for token in doc_tokens]
    boundary = files.files[0].end
    for start, end in [
        (-5, 3),
        (boundary - 700, boundary + 300),
        (boundary, boundary + 1),
        (len(all_tokens) - 2, 10**12),
        (9, 9),
    ]:
        result_df = files.tokens(start, end)
        assert count_scanned_rows(result_df) <= 4 * SMALL_LAYOUT.page_rows
        rows = sorted(collect_rows(result_df), key=lambda row: row.start)
        assert [token for row in rows for token in row.ids] == all_tokens[
            max(start, 0) : end
        ]
        assert all(
            row.ids == all_tokens[row.start : row.start + row.n_tokens] for row in rows
        )


def test_metadata_query_prunes_ids_column(corpus):
    files, token_ids, _ = corpus
    token_counts_df = files.documents().groupBy("metadata.lang").sum("n_tokens")
    assert "ids" not in physical_plan(token_counts_df)
    assert_rows(
        token_counts_df,
        [
            ("even", sum(map(len, token_ids[::2]))),
            ("odd", sum(map(len, token_ids[1::2]))),
        ],
    )


def test_edge_case_rows_round_trip(spark, tmp_path):
    docs = [
        *edge_case_documents(),
        (None, "no id"),
        (None, None),
        (7, "twice"),
        (7, "twice"),
        (7, "ΟΔΟΣ cafe ́ x.́"),
    ]
    docs_df = with_conflicting_columns(
        create_docs_df(spark, docs), "ids", "shard", "draw"
    )
    files = write(docs_df, tmp_path, metadata=["a.b c", "ids"])
    rows = sorted(collect_rows(files.documents()), key=lambda row: row.start)
    assert [row.doc_id for row in rows] == sorted(
        (doc_id for doc_id, _ in docs), key=lambda doc_id: (doc_id is None, doc_id)
    )
    assert [row.start for row in rows] + [files.n_tokens] == list(
        accumulate((len(row.ids) for row in rows), initial=0)
    )
    expected = zip(
        (doc_id for doc_id, _ in docs), encode_texts(text for _, text in docs)
    )
    assert_rows(files.documents().select("doc_id", "ids"), expected)
    assert rows[0].metadata == {"a.b c": "extra", "ids": "extra"}


def test_duplicate_rows_are_distributed_across_files(spark, tmp_path):
    files = write(
        spark.range(0, 4_000, 1, 8).selectExpr("1 as doc_id", "'same' as text"),
        tmp_path,
    )
    assert (
        max(file.end - file.start for file in files.files)
        <= files.n_tokens / 2
        == 4_000
    )


def test_max_records_per_file_does_not_affect_token_offsets(spark, settings, tmp_path):
    settings({"spark.sql.files.maxRecordsPerFile": 3})
    texts = [generate_text(i, 5 + i) for i in range(40)]
    *offsets, n_tokens = accumulate(map(len, encode_texts(texts)), initial=0)
    files = write(create_docs_df(spark, list(enumerate(texts))), tmp_path)
    assert_rows(files.documents().select("doc_id", "start"), enumerate(offsets))
    assert files.n_tokens == n_tokens


def test_empty_table_existing_output_and_missing_manifest(spark, tmp_path):
    files = write(create_docs_df(spark, []), tmp_path)
    assert (
        files.n_tokens,
        files.documents().collect(),
        files.documents_between(0, 9).collect(),
    ) == (0, [], [])
    with pytest.raises(Exception, match="already exists"):
        write(create_docs_df(spark, []), tmp_path)
    (tmp_path / "manifest.json").unlink()
    with pytest.raises(FileNotFoundError, match="no finished"):
        TokenFiles.open(spark, str(tmp_path))


def test_query_returns_offset_length_and_checksum_per_document(spark, tiny_tables):
    docs = pq.read_table(f"{tiny_tables}/documents.parquet").sort_by("doc_id")
    token_ids = encode_texts(docs["text"].to_pylist())
    offsets = accumulate(map(len, token_ids), initial=0)
    expected = [
        (doc_id, offset, len(doc_tokens), zlib.crc32(np.array(doc_tokens, "<u4")))
        for doc_id, offset, doc_tokens in zip(
            docs["doc_id"].to_pylist(), offsets, token_ids
        )
    ]
    schema = "doc_id bigint, start bigint, n_tokens bigint, ids_crc32 bigint"
    assert_rows(queries.token_output(spark, tiny_tables), expected, schema)
