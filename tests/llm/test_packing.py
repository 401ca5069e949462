import bisect
import os
import random
import zlib
from collections import Counter, defaultdict
from pathlib import Path

import numpy as np
import pyarrow.parquet as pq
import pytest
from tokenizers import Tokenizer

from tests.comparing import collect_rows
from tests.llm.documents import (
    create_docs_df,
    edge_case_documents,
    with_conflicting_columns,
)
from topicloom.llm import queries
from topicloom.llm.packing import assemble_sequences, pack_documents, pack_pieces
from topicloom.llm.tokenizing import tokenize_into_pieces


def tokenizer_file(name="byte_bpe_50k.json"):
    return str(Path(os.environ["TOKENIZER_DIR"]) / name)


def validate_and_group_sequences(rows, capacity):
    """Group pieces by sequence id, asserting that they are contiguous and fit within ``capacity``."""
    sequences = defaultdict(list)
    for row in sorted(rows, key=lambda row: row.offset):
        assert (
            row.offset
            == sum(piece.length for piece in sequences[row.sequence_id])
            <= capacity - row.length
        )
        sequences[row.sequence_id].append(row)
    return sequences


def best_fit_decreasing(lengths, capacity):
    free_space = []
    for length in sorted(lengths, reverse=True):
        bin_idx = bisect.bisect_left(free_space, length)
        bisect.insort(
            free_space,
            (free_space.pop(bin_idx) if bin_idx < len(free_space) else capacity)
            - length,
        )
    return len(free_space)


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_concatenated_pieces_match_full_text_tokenization(spark, name):
    rng = random.Random(1)
    fragments = [
        *" \n\t.,!?;'sté…à\u00a0\u2003\u0085\x1c9日",
        "'ll",
        "  ",
        "word",
        "<|endoftext|>",
    ]
    docs = edge_case_documents() + [
        (100 + i, "".join(rng.choices(fragments, k=40))) for i in range(400)
    ]
    tokenizer = Tokenizer.from_file(tokenizer_file(name))
    actual = defaultdict(list)
    pieces_df = tokenize_into_pieces(
        with_conflicting_columns(create_docs_df(spark, docs), "ids"),
        tokenizer_file(name),
        16,
        end_id=2,
    )
    for row in sorted(collect_rows(pieces_df), key=lambda row: row.piece):
        assert row.start == len(actual[row.doc_id]) and row.length == len(row.ids)
        assert row.length == 16 or row.piece == 0
        assert row.ids_crc32 == zlib.crc32(np.array(row.ids, "<u4"))
        actual[row.doc_id] += row.ids
    assert actual == {
        doc_id: [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2]
        for doc_id, text in docs
    }


def test_assembled_sequences_match_concatenated_pieces(spark):
    docs = [*edge_case_documents(), (None, "no id"), (7, "twice"), (7, "twice")]
    packed_df = pack_documents(
        create_docs_df(spark, docs), tokenizer_file(), 1024, end_id=2
    )
    sequences = validate_and_group_sequences(collect_rows(packed_df), 1024)
    first_piece_counts = Counter(
        row.doc_id for pieces in sequences.values() for row in pieces if row.piece == 0
    )
    assert first_piece_counts == Counter(doc_id for doc_id, _ in docs)
    for row in collect_rows(assemble_sequences(packed_df)):
        assert row.ids == [
            token for piece in sequences[row.sequence_id] for token in piece.ids
        ]


@pytest.mark.parametrize(
    "lengths",
    [
        (np.random.default_rng(0).lognormal(4, 1, 3000).astype(int) % 128 + 1).tolist(),
        [37] * 600,
        [1] * 600,
    ],
    ids=["skewed", "all alike", "tiny"],
)
def test_packing_efficiency_matches_best_fit_decreasing(spark, lengths):
    pieces_df = spark.createDataFrame(
        [(length,) for length in [*lengths, None, 0, 129]], "length int"
    )
    rows = collect_rows(
        pack_pieces(
            with_conflicting_columns(pieces_df, "offset", "fill"), 128, range_rows=100
        )
    )
    assert all(row.fill == "extra" for row in rows)
    assert {row.length for row in rows if row.sequence_id is None} == {None, 0, 129}
    packed_rows = [row for row in rows if row.sequence_id is not None]
    assert sorted(row.length for row in packed_rows) == sorted(lengths)
    assert len(
        validate_and_group_sequences(packed_rows, 128)
    ) <= 1.005 * best_fit_decreasing(lengths, 128)


def test_assemble_sequences_skips_unassigned_pieces(spark):
    pieces_df = spark.createDataFrame(
        [(2, [1, 2]), (9, [3] * 9), (None, None)], "length int, ids array<int>"
    )
    assert [
        row.ids for row in collect_rows(assemble_sequences(pack_pieces(pieces_df, 4)))
    ] == [[1, 2]]


def test_packing_query_packs_all_tokens_efficiently(spark, tiny_tables):
    tokenizer = Tokenizer.from_file(tokenizer_file())
    expected = []
    for doc in pq.read_table(f"{tiny_tables}/documents.parquet").to_pylist():
        ids = np.array(
            [*tokenizer.encode(doc["text"], add_special_tokens=False).ids, 2], "<u4"
        )
        for piece_idx, piece_tokens in enumerate(
            np.split(ids, range((len(ids) - 1) % 1024 + 1, len(ids), 1024))
        ):
            expected.append(
                (doc["doc_id"], piece_idx, len(piece_tokens), zlib.crc32(piece_tokens))
            )
    schema = "doc_id bigint, piece int, start bigint, length bigint, ids_crc32 bigint"
    rows = collect_rows(
        queries.sequence_packing(spark, tiny_tables),
        f"{schema}, sequence_id bigint, offset bigint",
    )
    assert sorted(
        (row.doc_id, row.piece, row.length, row.ids_crc32) for row in rows
    ) == sorted(expected)
    assert (
        len(validate_and_group_sequences(rows, 1024))
        <= best_fit_decreasing([row.length for row in rows], 1024) + 1
    )


def test_empty_input_returns_no_rows(spark):
    assert (
        pack_documents(
            create_docs_df(spark, []), tokenizer_file(), 1024, end_id=2
        ).collect()
        == []
    )
