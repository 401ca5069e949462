"""Tests for readers, writers and stores. The malformed files are synthetic."""

import csv
import json
import random
from types import SimpleNamespace

import numpy as np
import pytest
from hypothesis import Phase, given, settings
from hypothesis import strategies as st
from pyspark.ml.feature import Word2Vec
from pyspark.ml.functions import vector_to_array
from pyspark.sql.functions import spark_partition_id

from tests.comparing import assert_rows, collect_rows
from tests.odd_tables import write_table
from topicloom.models.network import Network
from topicloom.operators.word2vec import as_word_vectors
from topicloom.sources import files, model_store
from topicloom.sources.files import create_local_dataframe
from topicloom.sources.json_arrays import read_json_array, read_json_records
from topicloom.sources.raw_folder import RawFolder
from topicloom.sources.scratch import get_checkpoint_folder
from topicloom.sources.stage_folders import read_corpus
from topicloom.sources.tables import Tables

FIELD_FRAGMENTS = ["a", " ", ",", '"', "\\", "\n", "\r\n", "\r", "\t", "é", "#", "'"]
FIELD_STRATEGY = st.lists(st.sampled_from(FIELD_FRAGMENTS), max_size=5).map("".join)


@settings(
    max_examples=15,
    deadline=None,
    database=None,
    derandomize=True,
    phases=[Phase.generate],
)
@given(
    st.lists(
        st.lists(FIELD_STRATEGY, min_size=1, max_size=4), min_size=30, max_size=30
    ),
    st.sampled_from(["\n", "\r\n"]),
)
def test_read_csv_round_trips_python_csv_output(
    spark, tmp_path_factory, records, line_ending
):
    path = tmp_path_factory.mktemp("csv") / "a.csv"
    with path.open("w", newline="", encoding="utf-8") as file:
        csv.writer(file, lineterminator=line_ending).writerows(
            [["A", "B", "C"], *records]
        )
    expected = [
        [field or None for field in (record + ["", ""])[:3]] for record in records
    ]
    assert_rows(files.read_csv(spark, str(path), ["a", "b", "c"]), expected)


def test_read_json_lines_infers_schema_and_rejects_malformed_records(spark, tmp_path):
    rows = [(1, [0.1 + 0.2, 1e-300]), (2**63 - 1, None)]
    files.write_json_lines(
        create_local_dataframe(spark, rows, "id bigint, vector array<double>"),
        str(tmp_path),
    )
    assert_rows(
        files.read_json_lines(spark, str(tmp_path)),
        rows,
        "id bigint, vector array<double>",
    )
    (tmp_path / "cut.json").write_text('{"id": ')
    with pytest.raises(Exception, match="MALFORMED"):
        files.read_json_lines(spark, str(tmp_path), "id bigint").collect()


@pytest.mark.parametrize("count", [0, 25_000])
def test_write_json_records_limits_records_per_file(spark, tmp_path, count):
    files.write_json_records(spark.range(count, numPartitions=1), str(tmp_path))
    lengths = [len(json.loads(file.read_text())) for file in tmp_path.glob("part-*")]
    assert sum(lengths) == count and max(lengths) <= 10_000
    assert_rows(
        read_json_records(spark, str(tmp_path), "id bigint"),
        [(i,) for i in range(count)],
    )


def test_read_json_records_infers_schema(spark, tmp_path):
    (tmp_path / "a.json").write_text('[{"id": 1, "a b": "x"}, {"id": 2}]')
    assert_rows(
        read_json_records(spark, str(tmp_path)),
        [("x", 1), (None, 2)],
        "`a b` string, id bigint",
    )


def test_json_array_tables_preserve_element_order(spark, tmp_path):
    (tmp_path / "accounts.json").write_text(
        json.dumps([{"handle": "b", "id": 2**60}, {"id": 1}], indent=4)
    )
    (tmp_path / "topics.json").write_text('[\n"Z",\n"A & B"\n]\n')
    (tmp_path / "training_rows.json").write_text(
        '[{"topic": "Z", "article_embedding": "[1 2]"}, {}]'
    )
    tables = Tables.of(spark, tmp_path)
    assert_rows(tables.read("training_rows"), [(0, "[1 2]", "Z"), (1, None, None)])
    schema = "list_pos bigint, account_id bigint, handle string"
    assert_rows(tables.read("accounts"), [(0, 2**60, "b"), (1, 1, None)], schema)
    assert_rows(
        tables.read("topics"), [("Z", 0), ("A & B", 1)], "topic string, topic_idx int"
    )

    (tmp_path / "many/training_rows.json").mkdir(parents=True)
    for name in "ba":
        (tmp_path / "many/training_rows.json" / name).write_text(
            json.dumps([{"topic": name}] * 2)
        )
    examples = (
        Tables.of(spark, tmp_path / "many")
        .read("training_rows")
        .select("example_id", "topic")
    )
    assert_rows(examples, [(0, "a"), (1, "a"), (2**32, "b"), (2**32 + 1, "b")])

    (tmp_path / "topics.json").write_text('["Z", "A')
    with pytest.raises(Exception, match="does not hold one JSON array"):
        tables.read("topics").collect()
    with pytest.raises(FileNotFoundError, match="posts.parquet"):
        tables.read("posts")


@pytest.mark.parametrize(
    "kind", ["string", "struct<text: string, nested: array<struct<text: string>>>"]
)
def test_read_json_array_handles_split_and_chunk_boundaries(
    spark, tmp_path, request, kind
):
    request.getfixturevalue("settings")({"spark.sql.files.maxPartitionBytes": 3_000})
    rng = random.Random(0)

    def make_text():
        return "".join(
            rng.choices(
                [*FIELD_FRAGMENTS, *"[]{}}:", '\\"', '"},{"', "🙂"],
                k=rng.choice([0, 3, 8, 200]),
            )
        )

    def make_element():
        return (
            make_text()
            if kind == "string"
            else {
                "text": make_text(),
                "nested": [{"text": make_text()}] * rng.randrange(3),
            }
        )

    arrays = [
        [make_element() for _ in range(60)] + [None, make_element()],
        [],
        [make_element()],
        [make_element() for _ in range(20)],
    ]
    for file_idx, array in enumerate(arrays):
        (tmp_path / f"{file_idx}.json").write_text(
            json.dumps(array, ensure_ascii=False, indent=file_idx or None)
        )
    actual = collect_rows(
        read_json_array(spark, str(tmp_path), kind, chunk_bytes=100).orderBy("position")
    )
    expected = [
        ((file_idx << 32) + i, element)
        for file_idx, array in enumerate(arrays)
        for i, element in enumerate(array)
    ]
    assert [(row.position, row.element) for row in actual] == expected


def test_large_json_array_is_split_across_partitions(spark, tmp_path, request):
    request.getfixturevalue("settings")({"spark.sql.files.maxPartitionBytes": 2**20})
    records = [
        {"topic": str(i), "article_embedding": str([i] * 100)} for i in range(12_000)
    ]
    (tmp_path / "training_rows.json").write_text(json.dumps(records))
    df = (
        Tables.of(spark, tmp_path)
        .read("training_rows")
        .withColumn("task", spark_partition_id())
    )
    partition_counts = collect_rows(
        df.filter("topic = string(example_id)").groupBy("task").count()
    )
    assert (
        sum(row.count for row in partition_counts) == 12_000
        and max(row.count for row in partition_counts) < 2_000
    )


@pytest.mark.parametrize(
    "content",
    ["[1,,2]", "[,1]", "[1,2,]", "[1,2", "[1,2]]", "[1],[2]", '{"a":[1,2]}', '[1,"x"]'],
)
def test_read_json_array_rejects_malformed_or_mistyped_input(spark, tmp_path, content):
    (tmp_path / "a.json").write_text(content)
    with pytest.raises(Exception, match="a.json does not hold one JSON array"):
        read_json_array(spark, str(tmp_path), "int", chunk_bytes=2).collect()


def test_whole_files_includes_nested_empty_files_and_skips_hidden_files(
    spark, tmp_path
):
    visible = ["top", "a b/50%25 é", "a b/c/deep", "_day=1/kept"]
    for name in [
        *visible,
        "_SUCCESS",
        "a b/.draft",
        "_temporary/x",
        "d/upload._COPYING_",
        "d/filled",
    ]:
        (tmp_path / "in box" / name).parent.mkdir(parents=True, exist_ok=True)
        (tmp_path / "in box" / name).write_text("text" * name.endswith("filled"))
    expected = [
        ("in box/d/filled", "text"),
        *((f"in box/{name}", "") for name in visible),
    ]
    assert_rows(RawFolder.of(spark, tmp_path).child("in box").whole_files(), expected)


def test_raw_folder_preserves_special_characters_in_paths(spark, tmp_path):
    folder = tmp_path / "in box/stories/a+b"
    folder.mkdir(parents=True)
    (folder / "50%25 é.jsonl").write_bytes(b"one\r\n \r\ntwo\rthree")
    landing = RawFolder.of(spark, tmp_path / "in box")
    expected = [("stories/a+b/50%25 é.jsonl", line) for line in ("one", "two\rthree")]
    assert_rows(landing.child("stories").lines(), expected)
    assert landing.child("nothing yet").lines().isEmpty()
    with pytest.raises(FileNotFoundError):
        RawFolder.of(spark, tmp_path / "misspelt")


def test_lines_are_numbered_across_file_splits(spark, tmp_path, request):
    request.getfixturevalue("settings")({"spark.sql.files.maxPartitionBytes": 64})
    lines = [
        "" if line_number % 7 == 0 else f"line {line_number}"
        for line_number in range(1, 60)
    ]
    (tmp_path / "a").write_bytes("\r\n".join(lines).encode())
    expected = [
        ("a", line_number, line)
        for line_number, line in enumerate(lines, start=1)
        if line
    ]
    assert_rows(RawFolder.of(spark, tmp_path).numbered_lines(), expected)


def test_read_corpus_rejects_articles_without_keys(spark, tmp_path):
    (tmp_path / "a.json").write_text('{"article": "no key"}')
    with pytest.raises(Exception, match="without a key"):
        read_corpus(spark, str(tmp_path)).collect()


def test_network_weights_round_trip(spark, tmp_path):
    network = Network.random(40, 3, seed=1, channels=2)
    model_store.save_network(spark, Network.random(40, 3, seed=2), str(tmp_path))
    model_store.save_network(spark, network, str(tmp_path))
    loaded = model_store.load_network(spark, str(tmp_path))
    assert loaded.layout == network.layout and (loaded.weights == network.weights).all()


@pytest.mark.parametrize(
    "stored",
    [
        [],
        [([1], [1.0])] * 2,
        [([2, 2], [1.0])],
        [([1], [np.nan])],
        [([1], [None])],
        [([1], None)],
    ],
)
def test_load_centers_rejects_invalid_tensors(spark, tmp_path, stored):
    write_table(
        tmp_path, "model_weights", [("kmeans.centers", *tensor) for tensor in stored]
    )
    with pytest.raises(ValueError, match="kmeans.centers"):
        model_store.load_centers(spark, f"{tmp_path}/model_weights.parquet")


def test_loaded_word_model_matches_mllib_mean_vectors(spark, tmp_path):
    df = create_local_dataframe(
        spark,
        [(0, ["a", "b", "a"]), (1, ["a", "unknown"]), (2, [])],
        "id int, lemmas array<string>",
    )
    model = Word2Vec(vectorSize=3, minCount=0, inputCol="lemmas", outputCol="mean").fit(
        df.filter("id = 0")
    )
    model.write().overwrite().save(str(tmp_path))
    expected = collect_rows(
        model.transform(df).select("id", vector_to_array("mean").alias("mean"))
    )
    word_vectors = as_word_vectors(model_store.load_word_model(spark, str(tmp_path)))
    assert_rows(
        word_vectors.average(df, "lemmas").select("id", "vector"),
        [(row.id, row.mean) for row in expected],
    )


def test_checkpoint_dir_is_required_on_a_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    assert (
        get_checkpoint_folder(
            SimpleNamespace(
                sparkContext=context, conf={"spark.checkpoint.dir": "hdfs:/x/"}
            )
        )
        == "hdfs:/x"
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_checkpoint_folder(SimpleNamespace(sparkContext=context, conf={}))
