"""Small test corpora. All texts are synthetic."""

from __future__ import annotations

import random

from pyspark.sql import DataFrame, SparkSession

Docs = list[tuple[int | None, str | None]]


def generate_text(seed: int, n_words: int) -> str:
    """Generate text from random three-syllable words mixed with common stop words."""
    rng = random.Random(seed)
    syllables = ["ka", "lo", "mir", "té", "un", "so", "vä", "pre", "di", "ny"]

    def generate_word() -> str:
        return (
            rng.choice(["the", "of", "and"])
            if rng.random() < 0.3
            else "".join(rng.choices(syllables, k=3))
        )

    return " ".join(generate_word() for _ in range(n_words))


def edge_case_documents() -> Docs:
    """Return exact and near duplicates, shared passages, and null, blank, repetitive and very long texts."""
    base_text = generate_text(1, 400)
    passage = generate_text(2, 60)
    texts = [
        None,
        "",
        " \t\n\v\f\r ",
        "one",
        "ONE",
        "Two  words\n",
        base_text,
        base_text,
        base_text.upper(),
        base_text.replace(" ", "\n  ", 40),
        f"{base_text} and a last word",
        f"{generate_text(3, 30)} {passage} {generate_text(4, 30)}",
        f"{passage}\n{generate_text(5, 20)}\n{passage}",
        f"{generate_text(6, 10)} {' '.join(passage.split()[20:32])} {generate_text(7, 10)}",
        f"{generate_text(8, 10)} {' '.join(passage.split()[20:33])} {generate_text(9, 10)}",
        "spam " * 300,
        "ham " + "spam " * 40,
        "x" * 3000,
        "a\0b \0 no\u00a0break \u3000wide\u2003 space\u0085 日本語 🙂🙂 İstanbul <|endoftext|> it's  don't.  ",
        "line one\nline one\n\n\n \n \nline one\r\nline one",
        generate_text(10, 30_000),
        None,
    ]
    ids = [-5, 2**62, *range(len(texts) - 2)]
    random.Random(0).shuffle(ids)
    return list(zip(ids, texts))


def create_docs_df(spark: SparkSession, docs: Docs) -> DataFrame:
    return spark.createDataFrame(docs, "doc_id bigint, text string")


def with_conflicting_columns(df: DataFrame, *names: str) -> DataFrame:
    """Add columns using the given names, the operators' internal column names, and a name that requires quoting."""
    conflicting_names = [
        "id",
        "key",
        "row",
        "range",
        "bucket",
        "count",
        "_input0",
        "_salt",
        "a.b c",
    ]
    return df.selectExpr(
        "*",
        *(
            f"'extra' as `{name}`"
            for name in dict.fromkeys([*names, *conflicting_names])
        ),
    )


def split_into_words(text: str | None) -> list[bytes]:
    return (text or "").encode().split()
