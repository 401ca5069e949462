"""Small input tables covering the edge cases that the schemas allow.

All texts, URLs, accounts and malformed files are synthetic test data.
"""

from __future__ import annotations

import json
import random
from datetime import UTC, datetime, timedelta
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq

TIMESTAMP_TYPE = pa.timestamp("us", "UTC")
VECTOR_TYPE = pa.list_(pa.float32())
NEWS_COLUMNS = {
    "web_stories": ["title", "summary", "site", "published"],
    "feed_titles": ["title", "url", "publisher", "published"],
    "radio_headlines": ["published", "headline_text"],
    "press_articles": ["published", "title", "article", "publication"],
    "city_headlines": ["published", "edition", "headline_text"],
}
SCHEMAS = {
    **{
        name: {"record_id": "int64", **dict.fromkeys(columns, "string")}
        for name, columns in NEWS_COLUMNS.items()
    },
    "accounts": {"list_pos": "int64", "account_id": "int64", "handle": "string"},
    "posts": {
        "post_id": "int64",
        "account_id": "int64",
        "created_at": TIMESTAMP_TYPE,
        "landed_at": TIMESTAMP_TYPE,
        "text": "string",
    },
    "training_rows": {
        "example_id": "int64",
        "article_embedding": "string",
        "topic": "string",
    },
    "landed_files": {"path": "string", "content": "string"},
    "topics": {"topic": "string", "topic_idx": "int32"},
    "lexicon": {
        "word": "string",
        "lemma": "string",
        "lemma_stop": "bool",
        "vector_stop": "bool",
        "word_vector": VECTOR_TYPE,
        "encoder_vector": VECTOR_TYPE,
    },
    "model_weights": {
        "tensor": "string",
        "shape": pa.list_(pa.int32()),
        "weights": VECTOR_TYPE,
    },
}

TOPICS = [
    "SPORT",
    "FOOD & DRINK",
    "U.S. MONEY",
    "DRINK & FOOD",
    "WEATHER",
    "UNHEARD",
    "CATS",
    "VOTE",
]
WORDS = (
    "sport food drink money weather cats cat vote votes goal goals bank banks rain storm café straße мир went go"
    " the and with was ox plus minus 2024 ½ & . ... u s"
).split()
LEMMAS = {
    "cats": "cat",
    "votes": "vote",
    "goals": "goal",
    "banks": "bank",
    "bank": "money",
    "went": "go",
    "was": "the",
}

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n",
    "the and with",
    "The cats and the ox",
    "plus minus",
    "zzz qqq",
    '1,000 ,,, ()* ... ?!’ "),',
    "CAFÉ cafe\u0301 İstanbul ΟΔΟΣ STRAẞE Мир 🔥🔥 🔥🔥🔥 a\u00a0\u00a0\u00a0b ½½½",
    'quote " back\\slash \x00 \u2028 \x0b\x0b\x0b tab\there\r\nnext',
    "rain\nstorm foo_bar ___ cats’ can't",
    "food & drink",
    "https://news.test/a1",
    "see https://news.test/a1. ok (http://www.a.test/x?y=1#z)goalhttps://b.test",
    "HTTP://news.test www.news.test http://localhost https://a.testé https://a.b\u0301 https://a.b_c https://a.(b)",
    " ".join(["bank votes rain"] * 700) + " sport",
]


def write_table(
    output_dir: Path, name: str, rows: list[tuple], filename: str | None = None
) -> None:
    """Write rows with the named table's schema to ``filename``, which defaults to ``<name>.parquet``."""
    schema = pa.schema(SCHEMAS[name].items())
    table = pa.Table.from_pylist(
        [dict(zip(schema.names, row, strict=True)) for row in rows], schema
    )
    pq.write_table(table, output_dir / (filename or f"{name}.parquet"))


def _random_text(rng: random.Random) -> str | None:
    if rng.random() < 0.25:
        return rng.choice(EDGE_CASE_TEXTS[:-1])
    words = [
        *rng.choices(WORDS, k=rng.randint(1, 6)),
        "rare" + "".join(rng.choices("abcdefgh", k=2)),
    ]
    return " ".join(
        rng.choice([word, word, word.title(), word.upper()]) for word in words
    )


def _news_rows(rng: random.Random, columns: list[str]) -> list[tuple]:
    dates = [None, "2021-04-09", "20190317", " 2020", "junk", "٢٠٢١", "999"]

    def build_record(text: str | None) -> list:
        values = {"published": rng.choice(dates), "title": text, "headline_text": text}
        return [
            values[column] if column in values else _random_text(rng)
            for column in columns
        ]

    texts = EDGE_CASE_TEXTS + [_random_text(rng) for _ in range(25)]
    return [
        (record_id, *build_record(text))
        for record_id, text in zip(rng.sample(range(-5, 90), len(texts)), texts)
    ]


def _lexicon_rows(np_rng: np.random.Generator) -> list[tuple]:
    word_vectors = {word: np_rng.normal(size=300) for word in WORDS} | {"storm": None}
    encoder_vectors = {word: np_rng.normal(size=384) for word in WORDS} | {"rain": None}
    encoder_vectors["minus"] = -encoder_vectors["plus"]
    return [
        (
            word,
            LEMMAS.get(word),
            word in ("the", "and"),
            word in ("the", "with"),
            word_vectors[word],
            encoder_vectors[word],
        )
        for word in WORDS
    ]


def _weights(np_rng: np.random.Generator, lexicon: list[tuple]) -> list[tuple]:
    fc_weights = np_rng.normal(size=(len(TOPICS), 4, 32))
    word_vectors = np.array([row[4] for row in lexicon[:4]])
    tensors = {
        "conv1.weight": np_rng.normal(size=(4, 1, 3)),
        "conv1.bias": np_rng.normal(size=4) / 10,
        "conv2.weight": np_rng.normal(size=(4, 4, 3)) / 3,
        "conv2.bias": np_rng.normal(size=4) / 10,
        "fc.weight": (fc_weights - fc_weights.mean(axis=2, keepdims=True)).reshape(
            len(TOPICS), -1
        )
        / 5,
        "fc.bias": np_rng.normal(size=len(TOPICS)) / 100,
        "kmeans.centers": np.array(
            [
                word_vectors[0] / 4,
                word_vectors[1] / 4,
                word_vectors[1] / 4,
                word_vectors[2] / 4,
                word_vectors[3] * 50,
            ]
        ),
    }
    return [(name, values.shape, values.ravel()) for name, values in tensors.items()]


def _posts(rng: random.Random) -> list[tuple]:
    start = datetime(2024, 3, 1, tzinfo=UTC)
    delays = [
        timedelta(seconds=seconds)
        for seconds in (-5, 60, 3600, 3601, 6 * 3600, 7 * 3600, 7 * 3600 + 1, 200_000)
    ]
    posts = []
    for i in range(260):
        event_time = start + timedelta(
            days=rng.choice([0, 1, 2, 4, 9]), minutes=30 * rng.randrange(48)
        )
        account_id = rng.choice([1, 1, 1, 1, 1, 2, 2, 3, 4, 5, 6, 99])
        created_at = None if rng.random() < 0.05 else event_time
        posts.append(
            (
                2**62 + i,
                account_id,
                created_at,
                event_time + rng.choice(delays),
                _random_text(rng),
            )
        )
    posts += [
        (-i, 7 + i % 2, start, start, text) for i, text in enumerate(EDGE_CASE_TEXTS)
    ]
    posts.append(
        (
            1,
            8,
            datetime(1969, 12, 31, 23, 30, tzinfo=UTC),
            datetime(1970, 1, 1, tzinfo=UTC),
            "old goals",
        )
    )
    posts.append((2, 8, datetime(2030, 1, 1, tzinfo=UTC), start, "future weather"))
    posts.append((3, 10, None, start, None))
    posts += rng.sample(posts, 30) + [posts[0]] * 120
    return rng.sample(posts, len(posts))


def _training_rows(rng: random.Random, np_rng: np.random.Generator) -> list[tuple]:
    centroids = np_rng.normal(size=(len(TOPICS), 300))
    rows = []
    for _ in range(90):
        label = rng.randrange(len(TOPICS) - 1)
        float_format = rng.choice(["{:.3f}", "{:.3e}"])
        separator = rng.choice([" ", ",", "  \n "])
        serialized = separator.join(
            map(float_format.format, centroids[label] + np_rng.normal(size=300) / 3)
        )
        rows.append((f"[{serialized}]", TOPICS[label]))
    padding = " 0.5" * 299
    valid_values = ["-1.", ".5", "+2e-01", "1E-60"]
    invalid_values = [
        "",
        "1 1",
        "nan",
        "inf",
        "...",
        "1e39",
        "1f",
        "0x1p3",
        "1-2",
        "e",
        "\u00a01",
    ]
    rows += [
        (f"[{value}{padding}]", "SPORT") for value in valid_values + invalid_values
    ]
    rows += [(None, "SPORT"), ("", None), ("[]", "nope"), ("0 " * 300, "CATS"), rows[0]]
    rows += [(rows[1][0], topic) for topic in (None, "sport", " SPORT", "NOPE")]
    return [(i * 3 - 7, *row) for i, row in enumerate(rows)]


def _answer(account_id: object, fetched_at: str | None, *posts: object) -> str:
    return json.dumps(
        {
            "account_id": account_id,
            "fetched_at": fetched_at,
            "data": list(posts),
            "meta": {"n": len(posts)},
        }
    )


def _landing_files() -> dict[str, str]:
    noon = "2024-03-20T12:00:00Z"
    next_day = "2024-03-21T12:00:00Z"
    start_time = "2024-03-01T00:00:00Z"
    existing_id = str(2**62 + 1)
    new_id = str(2**63 - 1)
    return {
        "web_stories/a.jsonl": (
            '{"title": "Sport goals", "summary": null, "site": "a.test", "words": 3, "tags": ["x"]}\r\n'
            '{"title": "T", "summary": "", "words": "12", "paywall": {"tier": 1}}\n\n \t\r\n'
            '{"title": 1849, "paywall": true, "Title": 1.5}\n'
            '{"summary": "caf\\u00e9 \\"food\\"\\n", "site": {"b": [1, 2]}}\n'
            '  {}  \n{"title": "Sport goals"}\n{"title": "Sport goals"}'
        ),
        "web_stories/bad lines+%41.jsonl": (
            '{"title": "cut\n<p>try again</p>\r\n{"title": "a"} junk\n{"title": "a"}{"title": "b"}\n[{"title": "a"}]\n'
            '{\'title\': \'a\'}\nnull\n5\n"text"\n{"title": NaN}\n{"title": "\\q"}\n'
            '{"title": "a",}\n{},{}\n{"title": "a"\n'
        ),
        "web_stories/tricky.jsonl": (
            '{"title":"dup","tags":{"k":1,"k":2},"words":1e999}\n{"title":"a"}],"closed":true}\n{"title":"a"}]}}\n'
            '{"title":"a"}],"more":[{"title":"b"}\n{"title":"a"}],"found":[{"title":"b"}\n'
        ),
        "web_stories/day=1/_late:é.gz": '{"title": "weather\\train"}\n',
        "web_stories/../empty.jsonl": "",
        "web_stories_old/a.jsonl": '{"title": "not a story"}\n',
        "feed_titles/a.csv": (
            'TITLE,URL,PUBLISHER,PUBLISHED\r\n"a, ""b""\r\nc\nd",u,p,2020\r\n\r\nshort\r\n,u,p,\r\n"",u,p,"2021"\r\n'
            " padded ,u,p,2022,surplus\r\n#hash,u,p,2023"
        ),
        "radio_headlines/a.csv": (
            'published,headline_text\n20200101,back\\slash\\\n\n  \n,\n2021,"ends in \\"\r\n2022,\r\n'
            'published,headline_text\n2023,5" of rain\n2024,"\n"\n'
        ),
        "radio_headlines/returns.csv": 'published,headline_text\n1,"ends in cr\r"\n2,"\r"\r\n"\r"\n3,"a\r",,x\r\n',
        "radio_headlines/header.csv": "published,headline_text\n",
        "radio_headlines/empty.csv": "",
        "press_articles/a.csv": 'published,title,article,publication\n2020,Bank votes,"body,\ntext",P\n2021,Two\r\n',
        "corpus/a.json": (
            '{"article": "sport goals"}\r\n{"article": ""}\n{"article": null}\n{"article": 5}\n{"title": "x"}\n'
            '{"article": "cut\n\n{"article": "sport goals"}\n{"article": "Drink & \\"food\\"\\n"}'
        ),
        "corpus/_b.json": '{"article": "weather"}\n',
        "corpus/_SUCCESS": "",
        **{
            f"corpus/{name}": '{"article": "no"}'
            for name in ("c.jsonl", "d.json.tmp", "e.JSON", "old/f.json")
        },
        "posts/a.jsonl": "\n".join(
            [
                _answer(
                    1,
                    noon,
                    {"id": existing_id, "created_at": noon, "text": "changed"},
                    {"id": new_id, "text": "b"},
                ),
                _answer(
                    2,
                    noon,
                    {"id": new_id, "text": "b"},
                    {"id": new_id, "created_at": noon, "text": "a"},
                ),
                _answer(
                    7,
                    start_time,
                    {"id": "0", "created_at": noon, "text": "ties with the store"},
                ),
                _answer(3, noon, {"id": "x1"}, {"id": str(2**63)}, {"text": "no id"}),
                _answer(3, noon, None, 5, {"id": "77", "text": "z"}),
                _answer(None, noon, {"id": "78"}),
                _answer(3, "2024-02-30T00:00:00Z", {"id": "79"}),
                '{"account_id": 3, "fetched_at": "2024-03-20T12:00:00Z"}',
                '{"account_id": 3, "fetched_at": "2024-03-20T12:00:00Z", "data": "none"}',
                _answer(3, noon, {"id": "80"})[:-12],
            ]
        ),
        "posts/b.jsonl": _answer(
            3, next_day, {"id": "77", "created_at": "soon", "text": None}
        )
        + "\r\ntimed out\r\n",
        "posts/c.jsonl": _answer(
            4,
            noon,
            {"id": "81", "text": "\uffff"},
            {"id": "81", "text": "🔥"},
            {"id": "77"},
        ),
        "posts/d.jsonl": "\n".join(
            [
                _answer(
                    5,
                    noon,
                    {"id": "82", "text": "first", "again": "last"},
                    {"id": "-5"},
                ).replace("again", "text"),
                _answer(4, noon, {"id": "81", "text": "ties with an earlier file"}),
                _answer(
                    50,
                    noon,
                    {
                        "id": "83",
                        "created_at": noon,
                        "text": "cats of a newly followed account",
                    },
                ),
            ]
        ),
        "accounts/a.json": json.dumps(
            [{"handle": "old", "id": 1}, {"handle": "kept", "id": 50}, {"id": 51}],
            indent=4,
        ),
        "accounts/b.json": json.dumps(
            [
                {"handle": " New", "id": 1},
                {"handle": "New", "id": 1},
                {"id": 50},
                {"handle": "text", "id": "52"},
            ]
            + [{"handle": "part", "id": 5.5}, {"handle": "none"}, None, 7]
        ),
        "accounts/cut.json": '[{"handle": "lost", "id": 60}, {"handle": "lo',
        "accounts/object.json": '{"handle": "lost", "id": 61}',
        "accounts/junk.json": '[{"handle": "lost", "id": 62}] junk',
        "accounts/none.json": "[]",
        "accounts/empty.json": "",
        "catalog/topics.json": json.dumps(
            ["WEATHER", "drink & food", "BANK", "FOOD & DRINK", "SPORT", "SPORT"],
            indent=1,
        ),
        "readme.txt": "é",
    }


def write_edge_case_tables(output_dir: Path) -> Path:
    rng = random.Random(1)
    np_rng = np.random.default_rng(1)
    lexicon = _lexicon_rows(np_rng)
    accounts = [
        (9, 1, "One"),
        (2, 2, None),
        (30, 2, "two"),
        (31, 2, "later"),
        (5, 3, "three"),
        (-1, 4, " Four "),
    ]
    accounts += [
        (40 + account_id, account_id, f"h{account_id}") for account_id in range(5, 11)
    ]
    tables = {
        **{name: _news_rows(rng, columns) for name, columns in NEWS_COLUMNS.items()},
        "accounts": accounts,
        "posts": _posts(rng),
        "training_rows": _training_rows(rng, np_rng),
        "landed_files": list(_landing_files().items()),
        "topics": [(topic, topic_idx) for topic_idx, topic in enumerate(TOPICS)][::-1],
        "lexicon": lexicon,
        "model_weights": _weights(np_rng, lexicon),
    }
    for name, rows in tables.items():
        write_table(output_dir, name, rows)
    return output_dir
