"""Language resources, loaded lazily from the lexicon table."""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from topicloom.operators.encoders import WordSumEncoder
from topicloom.operators.word_tables import WordMap, WordSet, WordVectors

WORD_VECTOR_WIDTH = 300
SENTENCE_VECTOR_WIDTH = 384


class Lexicon:
    """Stop word lists, lemmas, pretrained word vectors and the sentence encoder."""

    def __init__(self, table: DataFrame):
        self.table = table

    @cached_property
    def lemma_stops(self) -> WordSet:
        return WordSet(self.table.filter("lemma_stop"))

    @cached_property
    def vector_stops(self) -> WordSet:
        return WordSet(self.table.filter("vector_stop"))

    @cached_property
    def lemmas(self) -> WordMap:
        return WordMap(
            self.table.filter(col("lemma").isNotNull()).select(
                "word", col("lemma").alias("replacement")
            )
        )

    @cached_property
    def word_vectors(self) -> WordVectors:
        return WordVectors(
            self.table.withColumnRenamed("word_vector", "vector"), WORD_VECTOR_WIDTH
        )

    @cached_property
    def encoder(self) -> WordSumEncoder:
        vectors = self.table.withColumnRenamed("encoder_vector", "vector")
        return WordSumEncoder(WordVectors(vectors, SENTENCE_VECTOR_WIDTH))

    @property
    def words_with_vector(self) -> DataFrame:
        return self.table.filter(col("word_vector").isNotNull()).select("word")
