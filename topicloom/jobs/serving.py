"""Compute current topics from landed poll responses and account lists via the post and account stores."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from topicloom.inputs import Inputs
from topicloom.jobs.ingest import merge_accounts, merge_posts
from topicloom.operators.distribution import run_concurrently
from topicloom.operators.ranking import validate_count
from topicloom.operators.trends import posts_of_top_topics
from topicloom.sources.deliveries import ACCOUNTS_FOLDER, POSTS_FOLDER
from topicloom.sources.files import write_table
from topicloom.sources.raw_folder import RawFolderLike, RawFolder
from topicloom.sources.tables import TablesLike, Tables
from topicloom.streaming.feeds import classify_and_count_daily
from topicloom.streaming.runner import Pace


def serve(
    spark: SparkSession,
    data: TablesLike,
    landing: RawFolderLike,
    post_store: str,
    account_store: str,
    work_dir: str,
    n: int = 5,
) -> DataFrame:
    """Merge a landing folder into the stores and return the latest posts with their topic and its rank.

    Overwrites the ``top_topics`` table in ``work_dir`` with the top ``n`` topics and writes malformed input to its
    ``quarantine`` subfolder. Merges are idempotent, so an interrupted run is completed by the next one.
    """
    n = validate_count(n)
    landing = RawFolder.of(spark, landing)
    tables = Tables.of(spark, data)
    posts_folder = landing.child(POSTS_FOLDER)
    accounts_folder = landing.child(ACCOUNTS_FOLDER)
    run_concurrently(
        spark,
        lambda: merge_posts(
            spark, tables, posts_folder, post_store, f"{work_dir}/quarantine/posts"
        ),
        lambda: merge_accounts(
            spark,
            tables,
            accounts_folder,
            account_store,
            f"{work_dir}/quarantine/accounts",
        ),
    )
    inputs = Inputs(spark, tables.relocated(posts=post_store, accounts=account_store))
    posts = posts_of_top_topics(inputs.classified_snapshot(), len(inputs.catalog))
    write_table(
        posts.filter(posts.place <= n).select("place", "topic", "n_posts").distinct(),
        f"{work_dir}/top_topics",
    )
    return posts


def follow_post_store(
    spark: SparkSession, data: TablesLike, store: str, output: str, pace: Pace = Pace()
) -> DataFrame:
    """Stream changes from another job's post store, keeping classified posts and daily topic counts up to date.

    Writes the ``posts`` and ``daily_counts`` tables to ``output``. An updated post is retracted from its previous date
    and topic, and is deleted if it no longer has text or its account is not followed. Returns the posts, each with
    the count for its date and topic.
    """
    inputs = Inputs(spark, Tables.of(spark, data).relocated(posts=store))
    if not inputs.tables.is_store("posts"):
        raise ValueError(f"{store} is no store of posts")
    return classify_and_count_daily(inputs, output, pace).result()
