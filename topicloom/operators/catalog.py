"""The topic catalog: an ordered list of topic names whose positions are the class indices."""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array_position, concat_ws, get, lit, raise_error, when

from topicloom.operators.distribution import collect_if_small
from topicloom.sources.files import create_local_dataframe

# Every document is scored against every topic, which assumes a small, manually curated catalog.
MAX_TOPICS = 10_000


def collect_topics(topics: DataFrame) -> pa.Table:
    """Collect a topic table sorted by ``topic_idx``, which must be consecutive and start at 0."""
    collected = collect_if_small(topics, MAX_TOPICS)
    if collected is None:
        raise ValueError(f"a catalog may hold at most {MAX_TOPICS} topics")
    collected = collected.sort_by("topic_idx")
    if not len(collected) or collected["topic"].null_count:
        raise ValueError("a catalog needs at least one topic, and a name for each")
    if collected["topic_idx"].to_pylist() != list(range(len(collected))):
        raise ValueError("topic_idx must count from 0, without gaps or repeats")
    return collected


def normalize_topic(topic: object) -> str:
    """Uppercase a user-supplied topic name to match the catalog."""
    if not isinstance(topic, str):
        raise ValueError(f"a topic name is required, not {topic!r}")
    return topic.upper()


@dataclass(frozen=True)
class Catalog:
    """A list of topic names small enough to inline as an array literal, so lookups need no join."""

    names: tuple[str, ...]

    @classmethod
    def load(cls, topics: DataFrame) -> Catalog:
        return cls(
            tuple(
                collect_topics(topics.select("topic_idx", "topic"))["topic"].to_pylist()
            )
        )

    def __len__(self) -> int:
        return len(self.names)

    @cached_property
    def _literal(self) -> Column:
        return lit(list(self.names))

    def table(self, spark: SparkSession) -> DataFrame:
        return create_local_dataframe(
            spark, enumerate(self.names), "topic_idx int, topic string"
        )

    def name_of(self, topic_idx: Column | str) -> Column:
        """Look up the topic name for a class index."""
        return get(self._literal, topic_idx)

    def index_of(self, topic: Column, strict: bool = False) -> Column:
        """Look up the class index by exact name. An unknown name returns null, or raises if ``strict``."""
        position = array_position(self._literal, topic).cast("int")
        on_unknown = (
            raise_error(concat_ws(" ", lit("not in the topic catalog:"), topic))
            if strict
            else None
        )
        return when(position > 0, position - 1).otherwise(on_unknown)
