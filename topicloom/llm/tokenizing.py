"""Tokenize text with a pretrained tokenizer and split the ids into chunks that fit a training sequence."""

from __future__ import annotations

import json
import math
import zlib
from collections.abc import Iterable, Iterator, Sequence
from functools import partial
from itertools import batched, pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, struct
from pyspark.sql.types import StructType
from tokenizers import Tokenizer

from topicloom.llm.buffers import (
    StringBuffer,
    expand_runs,
    lengths_to_offsets,
    split_batches,
)
from topicloom.llm.frames import ensure_min_parallelism, null_to_empty
from topicloom.sources.filesystem import Location

TEXT_BATCH_BYTES = 2**22
_CACHE_BYTES = 160 * 2**20
_CACHE_ENTRY_BYTES = 110
_WORD_BATCH_SIZE = 256

# Text may be split into words immediately before these characters.
_SPLIT_CHARS = " \n.,!?;"
_IS_SPLIT_BYTE = np.isin(np.arange(256), list(_SPLIT_CHARS.encode()))

# Lookup table of the bytes that can end a UTF-8 encoded whitespace character.
_IS_WHITESPACE_END_BYTE = np.isin(
    np.arange(256),
    [chr(code).encode()[-1] for code in range(0x3001) if chr(code).isspace()],
)

# Pipeline steps of tokenizers that mark word endings and drop whitespace. These also support per-word encoding.
_WORD_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
_WORD_SPLITTER = {
    "type": "Split",
    "pattern": {"Regex": _WORD_PATTERN},
    "behavior": "Removed",
    "invert": True,
}
_WORDWISE_NORMALIZERS = (
    {"type": "NFC"},
    {"type": "Lowercase"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
)


def tokenize_into_pieces(
    docs: DataFrame,
    tokenizer_file: str,
    max_length: int,
    end_id: int,
    with_ids: bool = True,
    id_col: str = "doc_id",
    text_col: str = "text",
    keep: Sequence[str] = (),
) -> DataFrame:
    """Tokenize each row, append ``end_id`` and split into chunks of ``max_length``; only the first may be shorter.

    Returns the id, the ``keep`` columns, ``piece`` (zero-based chunk index), ``start`` (token offset in the document),
    ``length``, ``ids_crc32`` (checksum of the ids as little-endian 32-bit integers) and, if ``with_ids``, ``ids``.
    A null text produces only the end token. Duplicate rows and rows with a null id are processed normally. Other
    columns are ignored, and empty input returns no rows. ``tokenizer_file`` is passed to ``broadcast_tokenizer``.
    """
    if max_length < 1:
        raise ValueError("max_length must be positive")
    encoder = broadcast_tokenizer(docs.sparkSession, tokenizer_file)
    doc_struct = struct(col(id_col).cast("bigint").alias(id_col), *keep)
    texts = ensure_min_parallelism(
        docs.select(doc_struct.alias("owner"), null_to_empty(text_col).alias("text"))
    )
    chunk_ddl = (
        "piece int, start bigint, length bigint, ids_crc32 bigint"
        + ", ids array<int>" * with_ids
    )
    schema = StructType([texts.schema["owner"], *StructType.fromDDL(chunk_ddl)])
    chunks = texts.mapInArrow(
        partial(_tokenize_into_chunks, encoder, max_length, end_id, with_ids), schema
    )
    return chunks.select("owner.*", *chunks.columns[1:])


def broadcast_tokenizer(spark: SparkSession, tokenizer_file: str) -> Broadcast:
    """Broadcast a ``tokenizers`` JSON definition for ``encode_documents``, so executors do not need the file."""
    is_remote = "://" in tokenizer_file
    definition = (
        Location(spark, tokenizer_file).read_text()
        if is_remote
        else Path(tokenizer_file).read_text("utf-8")
    )
    config = json.loads(definition)
    keeps_bytes = _is_plain_byte_level(config)
    by_word = (keeps_bytes or _drops_whitespace(config)) and _keeps_tokens_within_words(
        config
    )
    return spark.sparkContext.broadcast(
        {"definition": definition, "by_word": by_word, "keeps_bytes": keeps_bytes}
    )


def encode_documents(
    encoder: Broadcast, texts: pa.Array, end_id: int
) -> tuple[np.ndarray, np.ndarray]:
    """Encode texts on an executor, appending ``end_id`` to each. Return the flat ids and per-text token counts."""
    ids, offsets = _encode(encoder.value, StringBuffer.of(texts))
    return np.insert(ids, offsets[1:], end_id), np.diff(offsets) + 1


def _is_plain_byte_level(config: dict) -> bool:
    pre_tokenizer = config.get("pre_tokenizer") or {}
    modifies_text = pre_tokenizer.get("add_prefix_space") or config.get("normalizer")
    return (
        pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not modifies_text
    )


def _drops_whitespace(config: dict) -> bool:
    """Check whether the tokenizer splits with ``_WORD_SPLITTER`` and uses only word-level normalizers."""
    normalizer = config.get("normalizer") or {"normalizers": []}
    pre_tokenizer = config.get("pre_tokenizer") or {}
    first, *rest = pre_tokenizer.get("pretokenizers", [pre_tokenizer])
    return (
        first == _WORD_SPLITTER
        and all(step["type"] == "ByteLevel" for step in rest)
        and all(
            step in _WORDWISE_NORMALIZERS
            for step in normalizer.get("normalizers", [normalizer])
        )
    )


def _keeps_tokens_within_words(config: dict) -> bool:
    added_tokens = config["added_tokens"]
    can_span_words = any(
        t["lstrip"] or t["rstrip"] or set(t["content"]) & set(_SPLIT_CHARS)
        for t in added_tokens
    )
    return not (can_span_words or config["model"].get("dropout"))


def _tokenize_into_chunks(
    encoder: Broadcast,
    max_length: int,
    end_id: int,
    with_ids: bool,
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in split_batches(batches, TEXT_BATCH_BYTES):
        ids, n_tokens = encode_documents(encoder, batch["text"], end_id)
        doc_idx, chunk_idx = expand_runs(-(-n_tokens // max_length))
        ends = ((n_tokens - 1) % max_length + 1)[doc_idx] + chunk_idx * max_length
        starts = np.maximum(ends - max_length, 0)
        offsets = lengths_to_offsets(ends - starts)
        columns = {
            "owner": batch["owner"].take(doc_idx),
            "piece": chunk_idx.astype(np.int32),
            "start": starts,
            "length": ends - starts,
            "ids_crc32": np.array(
                [
                    zlib.crc32(ids[start:end])
                    for start, end in zip(offsets, offsets[1:])
                ],
                np.int64,
            ),
        }
        if with_ids:
            columns["ids"] = pa.ListArray.from_arrays(
                offsets.astype(np.int32), ids.astype(np.int32)
            )
        yield pa.record_batch(columns)


def _encode(encoder: dict, texts: StringBuffer) -> tuple[np.ndarray, np.ndarray]:
    """Return the flat token ids of all texts and each text's offsets into them.

    ``encoder`` is the worker's copy of the broadcast value, so state cached in it is reused by later tasks there.
    """
    if "tokenizer" not in encoder:
        encoder["tokenizer"] = Tokenizer.from_str(encoder["definition"])
        encoder["tokenizer"].no_truncation()
        encoder["tokenizer"].no_padding()
    if encoder["by_word"]:
        return _encode_by_word(encoder, texts)
    decoded = (text.decode(errors="replace") for text in texts.to_arrow().to_pylist())
    ids = [
        np.array(encoder["tokenizer"].encode(text, add_special_tokens=False).ids, "<u4")
        for text in decoded
    ]
    return np.concatenate(ids), lengths_to_offsets(
        np.array([len(text_ids) for text_ids in ids])
    )


def _encode_by_word(
    encoder: dict, texts: StringBuffer
) -> tuple[np.ndarray, np.ndarray]:
    """Encode texts word by word, tokenizing only the distinct words missing from the worker's bounded cache."""
    if encoder.get("stored_bytes", math.inf) > _CACHE_BYTES:
        encoder.update(known={}, stored_bytes=0)
    boundaries = _find_word_boundaries(texts)
    words = StringBuffer(texts.data, boundaries).to_arrow().dictionary_encode()
    distinct = words.dictionary.to_numpy(zero_copy_only=False)
    encoded = np.fromiter(map(encoder["known"].get, distinct), object)
    cache_misses = np.flatnonzero(~encoded.astype(bool))
    if len(cache_misses):
        encode_words = (
            _encode_words if encoder["keeps_bytes"] else _encode_normalized_words
        )
        encoded[cache_misses] = np.fromiter(
            encode_words(encoder, distinct[cache_misses]), object
        )
        encoder["known"].update(zip(distinct[cache_misses], encoded[cache_misses]))
        encoder["stored_bytes"] += _CACHE_ENTRY_BYTES * len(cache_misses) + 3 * sum(
            map(len, distinct[cache_misses])
        )
    tokens = StringBuffer.of(pa.array(encoded, pa.large_binary()).take(words.indices))
    return (
        tokens.data.view("<u4"),
        tokens.offsets[np.searchsorted(boundaries, texts.offsets)] // 4,
    )


def _encode_words(encoder: dict, words: np.ndarray) -> Iterator[bytes]:
    """Yield each word's ids as bytes. Words are encoded in batches, then separated using token byte lengths."""
    tokenizer = encoder["tokenizer"]
    if "token_bytes" not in encoder:
        sizes = {idx: len(token) for token, idx in tokenizer.get_vocab().items()}
        sizes |= {
            idx: len(token.content.encode())
            for idx, token in tokenizer.get_added_tokens_decoder().items()
        }
        encoder["token_bytes"] = np.array(
            [sizes.get(idx, 0) for idx in range(max(sizes) + 1)]
        )
    for batch in batched(words, _WORD_BATCH_SIZE):
        decoded = [word.decode(errors="replace") for word in batch]
        encodings = tokenizer.encode_batch_fast(
            [decoded], is_pretokenized=True, add_special_tokens=False
        )
        ids = np.array(encodings[0].ids, "<u4")
        word_ends = lengths_to_offsets(
            np.array([len(word.encode()) for word in decoded])
        )
        offsets, packed = (
            4
            * np.searchsorted(
                lengths_to_offsets(encoder["token_bytes"][ids]), word_ends
            ),
            ids.tobytes(),
        )
        yield from (packed[start:end] for start, end in pairwise(offsets.tolist()))


def _encode_normalized_words(encoder: dict, words: np.ndarray) -> Iterator[bytes]:
    """Yield each word's ids as bytes, aligning tokens by ``word_ids`` because the tokenizer changes or drops bytes."""
    for batch in batched(words, _WORD_BATCH_SIZE):
        decoded = [word.decode(errors="replace") for word in batch]
        enc = encoder["tokenizer"].encode(
            decoded, is_pretokenized=True, add_special_tokens=False
        )
        offsets, packed = (
            4 * np.searchsorted(enc.word_ids, range(len(batch) + 1)),
            np.array(enc.ids, "<u4").tobytes(),
        )
        yield from (packed[start:end] for start, end in pairwise(offsets.tolist()))


def _find_word_boundaries(texts: StringBuffer) -> np.ndarray:
    """Find byte offsets no token spans: text boundaries, whitespace after non-whitespace, punctuation after letters."""
    data = texts.data
    candidates = np.flatnonzero(_IS_SPLIT_BYTE[data[2:]]) + 2
    prev_byte = data[candidates - 1]
    lead_byte = data[candidates - 2]
    after_non_whitespace = ~_IS_WHITESPACE_END_BYTE[prev_byte] | (
        (lead_byte >= 0xC3) & (lead_byte <= 0xDF)
    )
    after_letter = (prev_byte | np.uint8(32)) - np.uint8(ord("a")) < 26
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[candidates] = np.where(
        data[candidates] <= 32, after_non_whitespace, after_letter
    )
    is_boundary[texts.offsets] = True
    return np.flatnonzero(is_boundary)
