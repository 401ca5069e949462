"""Streaming ingestion of raw files. Writes are keyed by batch ID, so replaying a batch is idempotent."""

from __future__ import annotations

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import col
from pyspark.sql.streaming import StreamingQuery

from topicloom.inputs import Inputs
from topicloom.jobs.ingest import open_account_store, upsert_account_lists
from topicloom.operators.distribution import cached
from topicloom.operators.labeling import TopicMatcher
from topicloom.operators.merging import latest_post_versions
from topicloom.sources import deliveries
from topicloom.sources.files import write_json_lines, write_table
from topicloom.sources.filesystem import Location
from topicloom.sources.keyed_table import KeyedTable
from topicloom.sources.raw_folder import RawFolder
from topicloom.sources.scratch import materialize
from topicloom.streaming.following import catch_up
from topicloom.streaming.runner import Pace, RunningJob, start
from topicloom.streaming.snapshots import create_topic_snapshot

_POLLED_POST_SCHEMA = "post_id bigint, account_id bigint, created_at timestamp, fetched_at timestamp, text string, n_seen bigint"
_LABELLED_STORY_SCHEMA = "path string, article string, topic string, score double"


def _start_ingestion(
    records: DataFrame,
    job_dir: str,
    trigger: Pace,
    store: Callable[[DataFrame, int], None],
) -> StreamingQuery:
    """Start a query that quarantines each batch's malformed lines and passes the batch to ``store``."""
    spark = records.sparkSession

    def process_batch(raw_df: DataFrame, number: int) -> None:
        # Batches are sized by core count, but small files can produce far more partitions than cores.
        with cached(raw_df.coalesce(spark.sparkContext.defaultParallelism)) as batch_df:
            write_json_lines(
                deliveries.unreadable(batch_df), f"{job_dir}/quarantine/batch={number}"
            )
            store(batch_df, number)

    return start(
        spark, records.writeStream.foreachBatch(process_batch), job_dir, trigger
    )


def _upsert_polled_posts(store: KeyedTable, answers: DataFrame, number: int) -> None:
    with cached(
        latest_post_versions(deliveries.explode_polled_posts(answers))
    ) as polled_posts:
        store.upsert(
            latest_post_versions(polled_posts.unionByName(store.rows_of(polled_posts))),
            version=number,
        )


def ingest_posts(pages: RawFolder, job_dir: str, trigger: Pace = Pace()) -> RunningJob:
    """Maintain a store with the latest version of each polled post and the number of times it was seen."""
    table = KeyedTable(
        pages.spark, f"{job_dir}/posts", _POLLED_POST_SCHEMA, ["post_id"]
    )
    responses = deliveries.parse_poll_responses(
        pages.line_stream(**trigger.source_options(pages.spark))
    )
    return RunningJob(
        _start_ingestion(
            responses, job_dir, trigger, partial(_upsert_polled_posts, table)
        ),
        table.read,
    )


def rank_polled_topics(
    inputs: Inputs,
    pages: RawFolder,
    account_lists: RawFolder,
    job_dir: str,
    trigger: Pace = Pace(),
) -> RunningJob:
    """Upsert each batch into the ``posts`` and ``accounts`` stores, then publish the ranking of all topics."""
    spark = inputs.spark
    options = trigger.source_options(inputs.spark)
    posts = KeyedTable(spark, f"{job_dir}/posts", _POLLED_POST_SCHEMA, ["post_id"])
    accounts = open_account_store(spark, inputs.tables, f"{job_dir}/accounts")
    snapshot = create_topic_snapshot(inputs, len(inputs.catalog), job_dir)

    def process_batch(raw_df: DataFrame, number: int) -> None:
        # The batch combines a line source and a whole-file source. Materialize it so each is read only once.
        batch_df = materialize(raw_df.coalesce(spark.sparkContext.defaultParallelism))
        if not (account_files := batch_df.filter(col("content").isNotNull())).isEmpty():
            upsert_account_lists(
                accounts, account_files, f"{job_dir}/quarantine/accounts/batch={number}"
            )
        write_json_lines(
            account_lists.empty_files(), f"{job_dir}/quarantine/accounts/batch=empty"
        )
        with cached(
            deliveries.parse_poll_responses(batch_df.filter(col("line").isNotNull()))
        ) as responses:
            write_json_lines(
                deliveries.unreadable(responses),
                f"{job_dir}/quarantine/posts/batch={number}",
            )
            _upsert_polled_posts(posts, responses, number)
        catch_up(snapshot, posts.at(), accounts.at())

    raw_stream = pages.line_stream(**options).unionByName(
        account_lists.file_stream(**options), allowMissingColumns=True
    )
    return RunningJob(
        start(
            spark, raw_stream.writeStream.foreachBatch(process_batch), job_dir, trigger
        ),
        snapshot.read,
    )


def label_stories(
    stories: RawFolder, matcher: TopicMatcher, job_dir: str, trigger: Pace = Pace()
) -> RunningJob:
    """Append each story's article to a table with its weak label."""
    spark = stories.spark
    table_path = f"{job_dir}/articles"
    Location(spark, table_path).make_folder()

    def write_labelled_batch(records: DataFrame, number: int) -> None:
        labelled = matcher.label(deliveries.story_articles(records))
        write_table(
            labelled.select("path", "article", "topic", "score"),
            f"{table_path}/batch={number}",
        )

    records = deliveries.parse_story_records(
        stories.line_stream(**trigger.source_options(spark))
    )
    query = _start_ingestion(records, job_dir, trigger, write_labelled_batch)
    return RunningJob(
        query,
        lambda: spark.read.schema(_LABELLED_STORY_SCHEMA)
        .parquet(table_path)
        .drop("batch"),
    )
