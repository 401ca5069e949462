"""Streaming jobs that incrementally maintain each account's latest posts and a ranking derived from them.

Each batch is reduced to its latest posts per account, merged with the stored posts of only those accounts, and
upserted. The merge is idempotent, so replay after a restart is safe. Skew is bounded, since a high-volume account
never sends more than its latest posts to one task. Rankings are aggregated from partial counts per account range,
and a batch recomputes only the affected ranges. When the source is a store, an index maps an updated post to the
account it belonged to, and that account to the older posts that move up in rank. This avoids a full scan of either
the snapshot or the store.
"""

from __future__ import annotations

import hashlib
from contextlib import ExitStack
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, xxhash64

from topicloom.inputs import Inputs
from topicloom.operators.cleaning import post_lemmas
from topicloom.operators.distribution import cached, run_concurrently
from topicloom.operators.posts import (
    POST_COLUMNS,
    followed_accounts,
    latest_posts,
    latest_per_group,
)
from topicloom.operators.ranking import validate_count, with_row_numbers
from topicloom.operators.trends import rank_topics, tally
from topicloom.sources.keyed_table import KeyedTable, Progress, TableVersion
from topicloom.streaming.following import (
    ChangeSet,
    Transform,
    start_post_consumer,
    label_new_texts,
)
from topicloom.streaming.post_index import PostIndex
from topicloom.streaming.runner import Pace, RunningJob

_RANKED_POST_SCHEMA = "post_id bigint, account_id bigint, list_pos bigint, recency_rank int, created_at timestamp"
_FIRST_SEEN_TYPE = (
    "struct<unlisted: boolean, list_pos: bigint, account_id: bigint, recency_rank: int>"
)


@dataclass(frozen=True)
class RankingOutput:
    """An output table computed by applying ``rank`` to the snapshot's partial counts."""

    name: str
    schema: str
    rank: Transform


class Snapshot:
    """A ``ChangeConsumer`` that stores each account's latest posts, with a string ``label_col`` from ``describe``."""

    def __init__(
        self,
        inputs: Inputs,
        job_dir: str,
        label_col: str,
        describe: Transform,
        output: RankingOutput | None = None,
    ):
        spark = inputs.spark
        self._label = label_col
        self._describe = describe
        self._answer = output
        schema = f"{_RANKED_POST_SCHEMA}, text_hash bigint, {label_col} string"
        self._posts = KeyedTable(
            spark, f"{job_dir}/snapshot", schema, ["account_id"], present="post_id"
        )
        self._index = PostIndex(spark, job_dir)
        if output:
            schema = f"range int, {label_col} string, n_posts bigint, first_seen {_FIRST_SEEN_TYPE}"
            self._tallies = KeyedTable(
                spark, f"{job_dir}/tallies", schema, ["range"], small=True
            )
            self._published = KeyedTable(
                spark,
                f"{job_dir}/{output.name}",
                output.schema,
                [label_col],
                small=True,
            )

    def read(self) -> DataFrame:
        """Return the published ranking, or the posts if no ranking output is configured."""
        return (
            self._published.read()
            if self._answer
            else self._posts.read().drop("text_hash")
        )

    @property
    def progress(self) -> Progress:
        return self._posts.at().progress

    def add(self, batch_df: DataFrame, accounts: DataFrame) -> None:
        incoming_posts = _get_latest_posts_with_hash(batch_df, accounts)
        if self._posts.version < 0:
            self._posts.replace(self._describe(incoming_posts))
            return
        with cached(incoming_posts), cached(
            self._posts.rows_of(incoming_posts)
        ) as existing_posts:
            self._posts.upsert(
                self._merged(incoming_posts, existing_posts, staying=existing_posts)
            )

    def relist(self, accounts: DataFrame) -> None:
        self._posts.replace(
            self._posts.read()
            .drop("list_pos")
            .join(followed_accounts(accounts), "account_id")
        )

    def revise(self, changes: ChangeSet) -> None:
        if changes.afresh:
            self._start_afresh(changes)
            return
        with ExitStack() as cache_stack:

            def cache(df: DataFrame) -> DataFrame:
                return cache_stack.enter_context(cached(df))

            entries = cache(self._index.entries_of(changes.posts))
            self._index.update(entries)
            changed_accounts = (
                entries.select("account_id").limit(0)
                if changes.relisted is None
                else changes.relisted
            )
            affected_accounts = entries.select("account_id").union(changed_accounts)
            existing_posts = cache(self._posts.rows_of(affected_accounts))

            # Reload an account from the store if it is newly followed, or if older posts may have moved up in rank.
            joined_posts = existing_posts.join(
                entries.withColumnRenamed("created_at", "dated_now"),
                ["post_id", "account_id"],
            )
            stale_posts = joined_posts.filter(
                ~col("created_at").eqNullSafe(col("dated_now"))
            )
            accounts_to_reload = cache(
                stale_posts.select("account_id").union(changed_accounts).distinct()
            )
            posts = changes.posts.select(*POST_COLUMNS)
            if accounts_to_reload.count():
                posts = posts.union(
                    changes.store.rows_of(
                        cache(self._index.newest_of(accounts_to_reload))
                    ).select(*POST_COLUMNS)
                )

            incoming_posts = cache(
                _get_latest_posts_with_hash(
                    posts, changes.accounts.rows_of(affected_accounts)
                )
            )
            merged_posts = self._merged(
                incoming_posts,
                existing_posts,
                staying=existing_posts.join(
                    accounts_to_reload, "account_id", "left_anti"
                ),
            )
            self._posts.upsert(
                merged_posts.unionByName(accounts_to_reload, allowMissingColumns=True),
                progress=changes.progress,
            )

    def publish(self) -> None:
        if not self._answer:
            return
        posts_version = self._posts.at()
        self._renew_tallies(posts_version)
        if self._published.version < posts_version.number:
            self._published.replace(
                self._answer.rank(self._tallies.read()), posts_version.number
            )

    def _start_afresh(self, changes: ChangeSet) -> None:
        """Rebuild the index and snapshot. The snapshot records the progress, so it must be committed last."""
        with cached(
            self._describe(
                _get_latest_posts_with_hash(changes.posts, changes.accounts.read())
            )
        ) as labelled_posts:
            run_concurrently(
                self._posts.spark,
                labelled_posts.count,
                lambda: self._index.rebuild(changes.posts),
            )
            self._posts.replace(labelled_posts, progress=changes.progress)

    def _merged(
        self, incoming_posts: DataFrame, existing_posts: DataFrame, staying: DataFrame
    ) -> DataFrame:
        """Merge incoming posts with the retained existing posts (``staying``) and return the latest per account."""
        labelled_posts = label_new_texts(
            incoming_posts, existing_posts, [self._label], self._describe
        ).select(*existing_posts.columns)
        merged_posts = staying.join(incoming_posts, "post_id", "left_anti").unionByName(
            labelled_posts
        )
        return latest_per_group(merged_posts.drop("recency_rank"), ["account_id"])

    def _renew_tallies(self, posts_version: TableVersion) -> None:
        """Recompute stale partial counts, detected from their stored posts version and range boundary hash."""
        counts_version = self._tallies.at()
        ranges = posts_version.ranges
        if counts_version.number >= posts_version.number:
            return
        progress = {"ranges": hashlib.sha256(repr(ranges.cuts).encode()).hexdigest()}
        if counts_version.progress == progress and not posts_version.replaced_since(
            counts_version.number
        ):
            stale_ranges = list(
                ranges.sizes(posts_version.changed_since(counts_version.number))
            )
            posts_to_recount = posts_version.rows_in(stale_ranges)
            valid_counts = counts_version.read().filter(
                ~col("range").isin(stale_ranges)
            )
        else:
            posts_to_recount = posts_version.read()
            valid_counts = counts_version.read().limit(0)
        updated_counts = tally(
            posts_to_recount.withColumn("range", ranges.number), "range", self._label
        )
        self._tallies.replace(
            updated_counts.unionByName(valid_counts), posts_version.number, progress
        )


def _get_latest_posts_with_hash(posts: DataFrame, accounts: DataFrame) -> DataFrame:
    return (
        latest_posts(posts, accounts)
        .drop("handle")
        .withColumn("text_hash", xxhash64("text"))
    )


def _repartition_to_default_parallelism(posts: DataFrame) -> DataFrame:
    return posts.repartition(posts.sparkSession.sparkContext.defaultParallelism)


def create_topic_snapshot(inputs: Inputs, n: int, job_dir: str) -> Snapshot:
    """Create a snapshot that publishes its top ``n`` topics as ``top_topics``."""
    n, classifier = validate_count(n), inputs.classifier
    output = RankingOutput(
        "top_topics",
        "place int, topic string, n_posts bigint",
        lambda partial_counts: rank_topics(partial_counts, n),
    )
    return Snapshot(
        inputs,
        job_dir,
        "topic",
        lambda posts: classifier.classify_posts(
            _repartition_to_default_parallelism(posts)
        ),
        output,
    )


def _start_snapshot_job(
    inputs: Inputs, snapshot: Snapshot, job_dir: str, trigger: Pace
) -> RunningJob:
    return RunningJob(
        start_post_consumer(inputs, snapshot, job_dir, trigger), snapshot.read
    )


def maintain_latest_posts(
    inputs: Inputs, job_dir: str, trigger: Pace = Pace()
) -> RunningJob:
    """Maintain a snapshot of each account's latest posts, including their text."""
    return _start_snapshot_job(
        inputs,
        Snapshot(inputs, job_dir, "text", describe=lambda posts: posts),
        job_dir,
        trigger,
    )


def maintain_top_topics(
    inputs: Inputs, n: int, job_dir: str, trigger: Pace = Pace()
) -> RunningJob:
    """Publish the snapshot's top ``n`` topics after each batch."""
    return _start_snapshot_job(
        inputs, create_topic_snapshot(inputs, n, job_dir), job_dir, trigger
    )


def maintain_cluster_histogram(
    inputs: Inputs, job_dir: str, trigger: Pace = Pace()
) -> RunningJob:
    """Publish the snapshot's post count per named cluster after each batch."""
    clusterer = inputs.clusterer

    def assign_clusters(posts: DataFrame) -> DataFrame:
        clustered = clusterer.assign(
            post_lemmas(_repartition_to_default_parallelism(posts), inputs.lexicon)
        )
        return clustered.select(*posts.columns, "cluster_name")

    def rank_clusters(partial_counts: DataFrame) -> DataFrame:
        counts = partial_counts.groupBy("cluster_name").agg(
            F.sum("n_posts").alias("n_posts")
        )
        return with_row_numbers(counts, [-col("n_posts"), "cluster_name"])

    output = RankingOutput(
        "histogram", "cluster_name string, n_posts bigint, place int", rank_clusters
    )
    return _start_snapshot_job(
        inputs,
        Snapshot(inputs, job_dir, "cluster_name", assign_clusters, output),
        job_dir,
        trigger,
    )
