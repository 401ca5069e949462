"""The classified history of followed posts, and topic counts maintained incrementally from it.

The history table is sorted by post id and doubles as the deduplication state: each batch looks up its ids only in
files whose min/max bounds cover them. Ids increase with creation time, so lookups read the last few hours' files, and
a late-arriving post adds only the file for its own hour. Deduplication is therefore exact regardless of arrival
order, and needs no Spark state store.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    desc,
    inline,
    lit,
    nullifzero,
    row_number,
    struct,
    xxhash64,
)
from pyspark.sql.types import StructType

from topicloom.inputs import Inputs
from topicloom.operators.classification import filter_by_topic
from topicloom.operators.distribution import (
    cached,
    semi_join_skewed,
    repartition_if_small,
)
from topicloom.operators.posts import filter_followed_posts, followed_posts
from topicloom.sources.keyed_table import KeyedTable, Progress, TableVersion
from topicloom.sources.tables import conform_to_table_schema
from topicloom.streaming.following import ChangeSet, Transform, label_new_texts

_CLASSIFIED_POST_SCHEMA = "post_id bigint, account_id bigint, created_at timestamp, topic_idx int, topic string"

# ``before`` is an updated post's before image: the timestamp and topic it was previously counted under.
_CHANGE_TRACKING_SCHEMA = (
    "text_hash bigint, before struct<created_at: timestamp, topic: string>"
)


def _select_before_images(existing: DataFrame) -> DataFrame:
    """Return the before images of existing posts. Upserted without the other columns, they act as tombstones."""
    return existing.select("post_id", struct("created_at", "topic").alias("before"))


class TopicCounts:
    """Each topic's post count (``n_posts``) and rank (``place``) per time window. Counts that reach 0 are removed.

    ``assign_windows`` expands a row into one row per window containing its ``created_at``, adding the columns of
    ``window_schema``.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        window_schema: str,
        assign_windows: Transform,
    ):
        self._span = StructType.fromDDL(window_schema).names
        self._with_spans = assign_windows
        schema = f"{window_schema}, place int, topic string, n_posts bigint"
        self._table = KeyedTable(spark, path, schema, self._span[:1], present="n_posts")

    def read(self) -> DataFrame:
        return self._table.read()

    def catch_up(self, history: TableVersion) -> None:
        """Apply the history's changes as count deltas and commit them under the history's version number.

        Each row stores only its latest before image, so the counts must catch up before the history is updated again.
        """
        snapshot = self._table.at()
        if snapshot.number >= history.number:
            return
        delta_entries = array(
            struct("created_at", "topic", lit(1).alias("n_posts")),
            struct("before.created_at", "before.topic", lit(-1).alias("n_posts")),
        )
        deltas = (
            history.changed_since(snapshot.number)
            .select(inline(delta_entries))
            .dropna()
        )
        rank = row_number().over(
            Window.partitionBy(*self._span).orderBy(desc("n_posts"), "topic")
        )
        with cached(self._added_up(self._with_spans(deltas))) as net_deltas:
            counts = self._added_up(
                net_deltas.unionByName(snapshot.rows_of(net_deltas).drop("place"))
            )
            # A window with no posts left still needs one row as a tombstone.
            ranked = counts.withColumn("place", rank).filter("n_posts > 0 or place = 1")
            self._table.upsert(
                ranked.withColumn("n_posts", nullifzero("n_posts")), history.number
            )

    def _added_up(self, df: DataFrame) -> DataFrame:
        return df.groupBy(*self._span, "topic").agg(F.sum("n_posts").alias("n_posts"))


class PostHistory:
    """A ``ChangeConsumer`` that stores deduplicated followed posts with their topics and maintains their ``counts``.

    Posts can be filtered by a ``predicate`` and by ``topic``. An updated post replaces its previous version, or is
    deleted if it no longer matches the filters. Only new or changed texts are classified.
    """

    def __init__(
        self,
        inputs: Inputs,
        path: str,
        predicate: Column | None = None,
        topic: str | None = None,
        with_text: bool = False,
        counts: TopicCounts | None = None,
    ):
        self._classifier = inputs.classifier
        self._topic = topic
        self._counts = counts
        self._wanted = lit(True) if predicate is None else predicate
        schema = f"{_CLASSIFIED_POST_SCHEMA}, {'text string, ' * with_text}{_CHANGE_TRACKING_SCHEMA}"
        self._table = KeyedTable(
            inputs.spark, path, schema, ["post_id"], present="topic"
        )

    def read(self) -> DataFrame:
        return self._table.read().drop("text_hash", "before")

    @property
    def progress(self) -> Progress:
        return self._table.at().progress

    def add(self, batch_df: DataFrame, accounts: DataFrame) -> None:
        with cached(followed_posts(batch_df.filter(self._wanted), accounts)) as posts:
            new_posts = posts.join(self._table.rows_of(posts), "post_id", "left_anti")
            self._table.upsert(
                self._classify(repartition_if_small(new_posts, batch_df))
            )

    def relist(self, accounts: DataFrame) -> None:
        existing = self._table.read()
        with cached(
            existing.select("account_id")
            .distinct()
            .join(accounts, "account_id", "left_anti")
        ) as removed_ids:
            self._table.upsert(
                _select_before_images(
                    semi_join_skewed(existing, removed_ids, "account_id")
                )
            )

    def revise(self, changes: ChangeSet) -> None:
        changed_accounts = changes.come_or_gone
        if changed_accounts is None or changed_accounts.isEmpty():
            self._revise(changes.posts, changes)
            return
        # An account's posts can be in any file. Scan the id columns first, then read text only from matching files.
        authors = conform_to_table_schema("posts", changes.store.read()).select(
            "post_id", "account_id"
        )
        post_ids = (
            semi_join_skewed(authors, changed_accounts, "account_id")
            .select("post_id")
            .union(changes.posts.select("post_id"))
        )
        with cached(post_ids), cached(
            conform_to_table_schema("posts", changes.store.rows_of(post_ids))
        ) as posts:
            self._revise(posts, changes)

    def publish(self) -> None:
        if self._counts:
            self._counts.catch_up(self._table.at())

    def _revise(self, posts: DataFrame, changes: ChangeSet) -> None:
        filtered = filter_followed_posts(
            posts.filter(self._wanted), changes.accounts.rows_of(posts)
        )
        affected = self._table.read() if changes.afresh else self._table.rows_of(posts)
        with cached(affected.drop("text")) as existing:
            classified = label_new_texts(
                filtered.withColumn("text_hash", xxhash64("text")),
                existing,
                ["topic_idx", "topic"],
                lambda unclassified: self._classify(
                    repartition_if_small(unclassified, posts)
                ),
            )
            self._table.upsert(
                classified.join(_select_before_images(existing), "post_id", "full"),
                progress=changes.progress,
            )

    def _classify(self, posts: DataFrame) -> DataFrame:
        classified = self._classifier.classify_posts(posts)
        return (
            classified
            if self._topic is None
            else filter_by_topic(classified, self._topic)
        )
