"""Tests for scheduling rows for later steps, and the word2vec training that relies on it."""

import pyarrow.parquet as pq
from topicloom.operators import word2vec
from topicloom.sources.files import create_local_dataframe


class FullModelStub:
    """Agenda stub that returns the latest row for every word at each step."""

    def __init__(self, spark, schema):
        self.spark = spark
        self.schema = schema
        self.words = {}

    def put(self, step, df, due):
        self.words |= {row.lemma: tuple(row) for row in df.collect()}

    def due_at(self, step):
        return create_local_dataframe(self.spark, self.words.values(), self.schema)

    finished = due_at


def test_word_vectors_match_full_model_when_words_skip_rounds(spark, monkeypatch):
    lemmas_expr = (
        "array('all', 'often' || id % 5, 'twice' || id div 2, 'once' || id) as lemmas"
    )
    sentences_df = spark.range(60).selectExpr("id", lemmas_expr)

    def train():
        return sorted(
            word2vec.learn_word_vectors(
                sentences_df, ["id"], 4, shards=2, round_lemmas=40
            ).collect()
        )

    agenda_vectors = train()
    monkeypatch.setattr(word2vec, "Agenda", FullModelStub)
    assert len(agenda_vectors) == 96 and agenda_vectors == train()
