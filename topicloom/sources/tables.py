"""Locations, schemas and readers for the input tables."""

from __future__ import annotations

import os
from collections.abc import Mapping
from dataclasses import dataclass, field, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.types import StructType

from topicloom.sources.files import fingerprint, read_json_lines
from topicloom.sources.filesystem import Location
from topicloom.sources.json_arrays import read_json_array, read_json_records
from topicloom.sources.keyed_table import KeyedTable
from topicloom.sources.news import NEWS_SOURCES, NewsSource
from topicloom.sources.raw_folder import RawFolder, unpack_archive

SCHEMAS = {
    **{source.name: source.table_schema for source in NEWS_SOURCES},
    "accounts": "list_pos bigint, account_id bigint, handle string",
    "posts": "post_id bigint, account_id bigint, created_at timestamp, landed_at timestamp, text string",
    "training_rows": "example_id bigint, article_embedding string, topic string",
    "landed_files": "path string, content string",
    "topics": "topic string, topic_idx int",
    "lexicon": (
        "word string, lemma string, lemma_stop boolean, vector_stop boolean,"
        " word_vector array<float>, encoder_vector array<float>"
    ),
    "model_weights": "tensor string, shape array<int>, weights array<float>",
    "transformer_files": "path string, content binary",
}

# Key columns of the tables that can be backed by a keyed store.
_STORE_KEYS = {"posts": ["post_id"], "accounts": ["account_id"]}


def read_account_file(spark: SparkSession, path: str) -> DataFrame:
    """Read a JSON array of ``{"handle", "id"}`` objects as the ``accounts`` table; ``list_pos`` keeps file order."""
    return read_json_array(spark, path, "struct<handle: string, id: bigint>").select(
        col("position").alias("list_pos"),
        col("element.id").alias("account_id"),
        "element.handle",
    )


def read_topic_file(spark: SparkSession, path: str) -> DataFrame:
    """Read a JSON array of names as the ``topics`` table; a name's position is its class index."""
    return read_json_array(spark, path, "string").select(
        col("element").alias("topic"), col("position").cast("int").alias("topic_idx")
    )


def read_training_file(spark: SparkSession, path: str) -> DataFrame:
    """Read a JSON array of ``{"article_embedding", "topic"}`` objects as the ``training_rows`` table."""
    return read_json_array(
        spark, path, "struct<article_embedding: string, topic: string>"
    ).select(col("position").alias("example_id"), "element.*")


def conform_to_table_schema(name: str, df: DataFrame) -> DataFrame:
    """Select the named table's columns from store rows, using a polled post's ``fetched_at`` as ``landed_at``."""
    return df.withColumnRenamed("fetched_at", "landed_at").select(
        *StructType.fromDDL(SCHEMAS[name]).names
    )


_ORDERED_LIST_READERS = {
    "accounts": read_account_file,
    "topics": read_topic_file,
    "training_rows": read_training_file,
}


@dataclass(frozen=True)
class Tables:
    """The tables in ``SCHEMAS``, each resolved by name under ``folder`` unless overridden in ``locations``.

    Keyed stores, into which poll responses or account lists are merged, are detected by their layout. Otherwise the
    extension determines the format: ``.json`` is a JSON array, ``.jsonl`` is JSON Lines, and anything else is Parquet.
    """

    spark: SparkSession = field(repr=False)
    folder: str | None
    locations: Mapping[str, str] = field(default_factory=dict)

    @classmethod
    def of(cls, spark: SparkSession, data: TablesLike) -> Tables:
        return data if isinstance(data, Tables) else cls(spark, os.fspath(data))

    def location(self, name: str) -> str:
        if name in self.locations:
            return self.locations[name]
        if self.folder is None:
            raise ValueError(f"no location is given for the table {name}")
        candidates = [
            f"{self.folder.rstrip('/')}/{name}.{extension}"
            for extension in ("parquet", "json", "jsonl")
        ]
        for candidate in candidates:
            if Location(self.spark, candidate).exists():
                return candidate
        raise FileNotFoundError(f"the table {name} is at none of {candidates}")

    def relocated(self, **locations: str) -> Tables:
        """Return a copy with the given table locations overridden."""
        return replace(self, locations={**self.locations, **locations})

    def fingerprint(self, *names: str) -> str:
        """Return a short fingerprint that changes when the named tables' files change."""
        return fingerprint(self.spark, *map(self.location, names))

    def is_store(self, name: str) -> bool:
        """Return whether a table is backed by a keyed store, even if its first commit has not completed."""
        location = self.location(name)
        return name in _STORE_KEYS and (
            location.endswith(".store") or KeyedTable.is_at(self.spark, location)
        )

    def store(self, name: str) -> KeyedTable | None:
        """Return the keyed store backing a table, or None if it has none. Raise if the store is unreadable."""
        if not self.is_store(name):
            return None
        store = KeyedTable.open(self.spark, self.location(name))
        if store.key != _STORE_KEYS[name]:
            raise ValueError(f"{store.path} is no store of {name}")
        return store

    def read(self, name: str) -> DataFrame:
        """Read a table with its declared schema."""
        if store := self.store(name):
            return conform_to_table_schema(name, store.read())
        location = self.location(name)
        if location.endswith(".json") and name in _ORDERED_LIST_READERS:
            return _ORDERED_LIST_READERS[name](self.spark, location)
        return self._read(location, SCHEMAS[name])

    def news(self, infer_schema: bool = False) -> dict[NewsSource, DataFrame]:
        """Read the news sources. ``infer_schema`` uses the files' actual columns, so missing ones can be detected."""
        return {
            source: self._read(
                self.location(source.name),
                None if infer_schema else source.table_schema,
            )
            for source in NEWS_SOURCES
        }

    def landing(self, *folders: str, at: str | None = None) -> RawFolder:
        """Open the landing folder given by ``at``, or else extract the top-level ``folders`` from ``landed_files``."""
        return (
            RawFolder.of(self.spark, at)
            if at
            else unpack_archive(self.read("landed_files"), folders)
        )

    def landed_folder(self, name: str, root: str | None = None) -> RawFolder:
        """Extract one top-level folder from ``landed_files`` into ``root`` or a scratch folder."""
        return unpack_archive(self.read("landed_files"), [name], root).child(name)

    def _read(self, location: str, schema: str | None) -> DataFrame:
        if location.endswith(".jsonl"):
            return read_json_lines(self.spark, location, schema)
        if location.endswith(".json"):
            return read_json_records(self.spark, location, schema)
        return self.spark.read.load(location, format="parquet", schema=schema)


TablesLike = str | os.PathLike | Tables
