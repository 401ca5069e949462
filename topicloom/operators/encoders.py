"""Sentence encoders that convert raw text to L2-normalized embeddings."""

from __future__ import annotations

from collections.abc import Iterator
from typing import Protocol

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, bit_xor, col, lower, xxhash64

from topicloom.functions.text import tokenize
from topicloom.models.arrays import from_matrix, to_matrix, normalize_rows
from topicloom.models.transformer import Transformer
from topicloom.operators.word_tables import WordVectors
from topicloom.sources.files import fingerprint
from topicloom.sources.filesystem import Location, open_in_task
from topicloom.sources.scratch import create_scratch_folder


class SentenceEncoder(Protocol):
    """The encoder interface required for weak labeling."""

    def encode(self, documents: DataFrame, text_col: Column | str) -> DataFrame:
        """Add ``vector`` (L2-normalized or all zeros) and ``n_known``, the number of tokens used to compute it."""

    def fingerprint(self) -> str:
        """Return a short string that changes when the encoder's weights change."""


class WordSumEncoder:
    """Sums the word vectors of the lowercased tokens, including stop words and punctuation."""

    def __init__(self, vectors: WordVectors):
        self.vectors = vectors

    def fingerprint(self) -> str:
        return str(
            self.vectors.table.select(bit_xor(xxhash64("word", "vector"))).first()[0]
        )

    def encode(self, documents: DataFrame, text_col: Column | str) -> DataFrame:
        width = self.vectors.width

        @arrow_udf("array<double>")
        def l2_normalize(vectors: pa.Array) -> pa.Array:
            return from_matrix(normalize_rows(to_matrix(vectors, width)))

        averaged = self.vectors.average(
            documents.withColumn("_words", tokenize(lower(text_col))), "_words"
        )
        return averaged.withColumn("vector", l2_normalize("vector")).drop("_words")


class TransformerEncoder:
    """Runs a pretrained transformer from a shared folder containing ``model.onnx`` and ``tokenizer.json``.

    Each task loads the model directly, so its size does not affect driver memory. Text
    longer than ``window`` tokens is encoded window by window and is never truncated.
    """

    FILES = ("model.onnx", "tokenizer.json")

    def __init__(self, spark: SparkSession, folder: str, window: int = 256):
        files = [Location(spark, f"{folder}/{name}") for name in self.FILES]
        missing = [file.path for file in files if not file.exists()]
        if missing:
            raise FileNotFoundError(f"the transformer lacks {missing}")
        self._uris = [file.uri for file in files]
        self._spark = spark
        self._folder = folder
        self._window = window

    @classmethod
    def from_table(cls, files: DataFrame) -> TransformerEncoder:
        """Restore an encoder from model files stored as rows of ``path`` and binary ``content``."""
        spark = files.sparkSession
        folder = create_scratch_folder(files.sparkSession)
        uri = Location(spark, folder).uri

        def restore(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            filesystem, path = open_in_task(uri)
            for batch in batches:
                for name, content in zip(batch["path"].to_pylist(), batch["content"]):
                    with filesystem.open_output_stream(f"{path}/{name}") as file:
                        file.write(content.as_buffer())
                yield batch.select(["path"])

        files.filter(col("path").isin(*cls.FILES)).mapInArrow(
            restore, "path string"
        ).collect()
        return cls(spark, folder)

    def fingerprint(self) -> str:
        return f"{fingerprint(self._spark, self._folder)}:{self._window}"

    def encode(self, documents: DataFrame, text_col: Column | str) -> DataFrame:
        uris, window = self._uris, self._window

        @arrow_udf("n_known int, vector array<double>")
        def transform_text(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            model, tokenizer = (_read_in_task(uri) for uri in uris)
            transformer = Transformer.from_onnx(model, tokenizer.decode(), window)
            for texts in batches:
                counts, sums = transformer.pool(texts.fill_null("").to_pylist())
                yield pa.StructArray.from_arrays(
                    [counts, from_matrix(normalize_rows(sums))], ["n_known", "vector"]
                )

        encoded = documents.withColumn("_encoded", transform_text(text_col))
        return encoded.withColumns(
            {name: col("_encoded")[name] for name in ("n_known", "vector")}
        ).drop("_encoded")


def _read_in_task(uri: str) -> bytes:
    filesystem, path = open_in_task(uri)
    with filesystem.open_input_stream(path) as file:
        return file.read()
