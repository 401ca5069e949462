import math
import zlib
from collections import Counter, defaultdict

import numpy as np
import pyarrow.parquet as pq
import pytest

from tests.comparing import assert_rows, collect_rows
from tests.llm.documents import (
    create_docs_df,
    edge_case_documents,
    generate_text,
    with_conflicting_columns,
    split_into_words,
)
from topicloom.llm import language_model, queries
from topicloom.llm.hash_arrays import (
    MAX_FILES,
    MappedTable,
    Shards,
    write_merged_file,
    shard_file,
)
from topicloom.llm.language_model import NgramModel, fit_ngram_model


class ReferenceKneserNey:
    """Recursive, dictionary-based reference implementation of Kneser-Ney smoothing."""

    def __init__(self, texts, order):
        self.order = order
        self.counts = {
            order: Counter(ngram for text in texts for ngram in self.ngrams(text))
        }
        self.frequencies = Counter(
            ngram[-1] for text in texts for ngram in self.ngrams(text)
        )
        for length in range(order - 1, 0, -1):
            self.counts[length] = Counter()
            for ngram, count in self.counts[length + 1].items():
                self.counts[length][ngram[1:]] += count if ngram[1] == "start" else 1
        self.discounts = {}
        self.totals = Counter()
        self.taken = defaultdict(float)
        for length, counts in self.counts.items():
            n, discounts = Counter(counts.values()), [0]
            if all(n[k] for k in (1, 2, 3, 4)):
                discounts = [
                    k - (k + 1) * n[1] / (n[1] + 2 * n[2]) * n[k + 1] / n[k]
                    for k in (1, 2, 3)
                ]
            self.discounts[length] = [
                0,
                *(discounts if min(discounts) > 0 else (0.5, 1, 1.5)),
            ]
            for ngram, count in counts.items():
                self.totals[ngram[:-1]] += count
                self.taken[ngram[:-1]] += self.discounts[length][min(count, 3)]

    def ngrams(self, text):
        tokens = (
            ["start"] * (self.order - 1)
            + [word.lower() for word in split_into_words(text)]
            + ["end"]
        )
        return list(zip(*(tokens[shift:] for shift in range(self.order))))

    def probability(self, ngram):
        if not ngram:
            return 1 / (len(self.frequencies) + 1)
        backoff_prob = self.probability(ngram[1:])
        context = ngram[:-1]
        count = self.counts[len(ngram)][ngram]
        if not self.totals[context]:
            return backoff_prob
        return (
            count
            - self.discounts[len(ngram)][min(count, 3)]
            + self.taken[context] * backoff_prob
        ) / self.totals[context]

    def row(self, doc_id, text):
        ngrams = self.ngrams(text)
        denominator = self.frequencies.total() + 0.5 * (len(self.frequencies) + 1)
        counts = [self.frequencies[ngram[-1]] for ngram in ngrams]
        unigram_score = sum(math.log10((count + 0.5) / denominator) for count in counts)
        score = sum(math.log10(self.probability(ngram)) for ngram in ngrams)
        return (
            doc_id,
            len(ngrams),
            sum(map(bool, counts)),
            unigram_score,
            score,
            10 ** (-score / len(ngrams)),
        )


@pytest.mark.parametrize(
    ("order", "shard_bytes"), [(1, 40_000), (3, 1_400), (4, 40_000)]
)
def test_scores_match_reference_model(spark, tmp_path, order, shard_bytes):
    train_docs = [*edge_case_documents(), (7, "one"), (7, "one")]
    eval_docs = [
        *train_docs,
        (None, generate_text(30, 200)),
        (300, "never seen words, the of"),
    ]
    fit_ngram_model(
        with_conflicting_columns(create_docs_df(spark, train_docs)),
        order,
        str(tmp_path / "a b"),
        shard_bytes,
    )
    reference = ReferenceKneserNey([text for _, text in train_docs], order)
    scores_df = NgramModel.load(spark, str(tmp_path / "a b")).score(
        with_conflicting_columns(create_docs_df(spark, eval_docs), "score")
    )
    assert_rows(scores_df, [reference.row(*doc) for doc in eval_docs])


@pytest.mark.parametrize(
    "context", [("start", "start"), (b"the", b"of"), (b"unseen", b"the")]
)
def test_reference_probabilities_sum_to_one(context):
    model = ReferenceKneserNey([generate_text(seed, 300) for seed in range(10)], 3)
    assert sum(
        model.probability((*context, word)) for word in [*model.frequencies, b"unseen"]
    ) == pytest.approx(1)


def test_handles_empty_training_set(spark):
    model = fit_ngram_model(create_docs_df(spark, []))
    assert [
        (row.n_known, row.score)
        for row in collect_rows(model.score(create_docs_df(spark, [(1, "any text")])))
    ] == [(0, 0)]
    assert model.score(create_docs_df(spark, [])).collect() == []


def test_perplexity_query_fits_on_train_split_and_scores_all_documents(
    spark, tiny_tables
):
    docs = [
        (row["doc_id"], row["text"])
        for row in pq.read_table(f"{tiny_tables}/documents.parquet").to_pylist()
    ]
    held_out = {doc_id: zlib.crc32(str(doc_id).encode()) % 5 == 1 for doc_id, _ in docs}
    reference = ReferenceKneserNey(
        [text for doc_id, text in docs if not held_out[doc_id]], 3
    )
    rows = [reference.row(*doc) for doc in docs]
    expected = [
        (
            doc_id,
            held_out[doc_id],
            *metrics[:2],
            reference.frequencies.total(),
            *metrics[2:],
        )
        for doc_id, *metrics in rows
    ]
    assert_rows(queries.perplexity_scores(spark, tiny_tables), expected)


def test_model_on_hadoop_filesystem_is_copied_to_executors(spark, tmp_path):
    docs_df = create_docs_df(
        spark, [(doc_id, generate_text(doc_id, 200)) for doc_id in range(5)]
    )
    expected = fit_ngram_model(docs_df, 2, str(tmp_path)).score(docs_df).collect()
    # A ViewFS mount simulates remote storage that only Spark can read. Executors get their Hadoop config from SparkConf.
    jsc = spark.sparkContext._jsc
    mount_key = "fs.viewfs.mounttable.models.link./prose"
    jsc.hadoopConfiguration().set(mount_key, tmp_path.as_uri())
    jsc.sc().env().conf().set(f"spark.hadoop.{mount_key}", tmp_path.as_uri())
    remote_model = NgramModel.load(spark, "viewfs://models/prose")
    assert remote_model.uri.startswith("viewfs:")
    assert_rows(remote_model.score(docs_df), expected)


def test_ngram_aggregation_handles_sort_key_collisions(monkeypatch):
    monkeypatch.setattr(
        language_model,
        "hash_rows",
        lambda columns: columns[0].view(np.uint64) << np.uint64(63),
    )
    ngrams = np.random.default_rng(0).integers(4, size=(3, 2_000))
    words, (counts,) = language_model._sum_by_ngram(
        list(ngrams), [np.ones(2_000, np.int64)]
    )
    assert sorted(zip(zip(*words), counts)) == sorted(Counter(zip(*ngrams)).items())
    assert (np.diff(words[0]) >= 0).all()


@pytest.mark.parametrize("size", [0, 1, 17, 5000])
@pytest.mark.parametrize("key_type", [np.uint32, np.uint64])
def test_memory_mapped_shard_finds_only_stored_hashes(tmp_path, size, key_type):
    hashes = np.random.default_rng(0).integers(0, 2**64, 2 * size + 5, np.uint64)
    values = np.stack([np.arange(size) % 300, np.full(size, 2**40)])
    Shards.build(hashes[:size], values, key_type).write((tmp_path / "shard").as_uri())
    shard = Shards.map(str(tmp_path / "shard"))
    matched_indices, matched_values = shard.find(np.zeros(len(hashes), int), hashes)
    assert (
        matched_indices.tolist() == list(range(size))
        and matched_values.tolist() == values.T.tolist()
    )
    assert not shard.keys.flags.owndata or not size


def test_shard_compaction_limits_file_count_and_preserves_lookups(tmp_path):
    rng, n_shards = np.random.default_rng(0), 1_000
    hashes = rng.integers(0, 2**64, 40_000, np.uint64)
    shards = (n_shards * rng.random(40_000) ** 8).astype(int)
    values = np.stack([np.arange(40_000) + 1, shards**3]) * (np.arange(40_000) < 20_000)
    for shard in range(n_shards):
        indices = np.flatnonzero(shards[:20_000] == shard)
        Shards.build(hashes[indices], values[:, indices], np.uint32).write(
            shard_file(tmp_path.as_uri(), shard)
        )
    for first_shard in [*range(0, n_shards, math.ceil(n_shards / MAX_FILES)), 0]:
        write_merged_file(tmp_path.as_uri(), first_shard, n_shards)
    assert len(list(tmp_path.iterdir())) <= MAX_FILES
    assert (
        MappedTable(str(tmp_path), n_shards, 2).look_up(shards, hashes) == values
    ).all()
