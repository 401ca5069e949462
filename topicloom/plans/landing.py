"""Read, audit and merge raw files from a ``landing`` folder, falling back to the archived ``landed_files``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from topicloom.jobs import corpus, ingest, serving
from topicloom.operators import auditing
from topicloom.sources import deliveries
from topicloom.sources.files import write_json_lines
from topicloom.sources.news import HEADLINE_SOURCES, NEWS_SOURCES, WEB_STORIES
from topicloom.sources.raw_folder import RawFolder, is_in_folders
from topicloom.sources.scratch import materialize, create_scratch_folder
from topicloom.sources.stage_folders import read_corpus
from topicloom.sources.tables import TablesLike, Tables


def audit_landed_files(spark: SparkSession, data: TablesLike) -> DataFrame:
    """Report each landed file's type and its valid and invalid record counts."""
    return auditing.audit_files(Tables.of(spark, data).read("landed_files"))


def infer_story_schema(spark: SparkSession, data: TablesLike) -> DataFrame:
    """Profile the fields and JSON types across all story files to detect schema drift."""
    files = Tables.of(spark, data).read("landed_files")
    return auditing.profile_json_fields(
        files.filter(is_in_folders(col("path"), [WEB_STORIES.name]))
    )


def read_story_files(
    spark: SparkSession, data: TablesLike, landing: str | None = None
) -> DataFrame:
    """Read the JSON Lines news source with its declared schema, retaining malformed lines."""
    return deliveries.parse_story_records(
        _landing_folder(spark, data, landing, WEB_STORIES.name).lines()
    )


def read_headline_files(
    spark: SparkSession, data: TablesLike, landing: str | None = None
) -> DataFrame:
    """Read the four CSV news sources, preserving commas, quotes and line breaks in quoted fields."""
    source_names = (source.name for source in HEADLINE_SOURCES)
    return deliveries.read_headline_records(
        Tables.of(spark, data).landing(*source_names, at=landing)
    )


def read_post_pages(
    spark: SparkSession,
    data: TablesLike,
    output: str | None = None,
    landing: str | None = None,
) -> DataFrame:
    """Flatten poll responses into typed posts, writing malformed lines to ``quarantine``."""
    responses = materialize(
        deliveries.parse_poll_responses(
            _landing_folder(spark, data, landing, deliveries.POSTS_FOLDER).lines()
        )
    )
    write_json_lines(
        deliveries.unreadable(responses),
        f"{output or create_scratch_folder(spark)}/quarantine",
    )
    return deliveries.explode_polled_posts(responses)


def build_corpus_from_files(
    spark: SparkSession,
    data: TablesLike,
    output: str | None = None,
    landing: str | None = None,
) -> DataFrame:
    """Build the ``corpus`` folder directly from the raw news files, writing malformed lines to ``quarantine``."""
    output = output or create_scratch_folder(spark)
    news_folder = Tables.of(spark, data).landing(
        *(source.name for source in NEWS_SOURCES), at=landing
    )
    corpus.combine_deliveries(
        spark, news_folder, f"{output}/corpus", f"{output}/quarantine"
    )
    return read_corpus(spark, f"{output}/corpus", with_path=True).drop("record_id")


def merge_post_pages(
    spark: SparkSession,
    data: TablesLike,
    output: str | None = None,
    landing: str | None = None,
) -> DataFrame:
    """Upsert poll responses into ``posts.store``, keeping only the latest version of each post."""
    output = output or create_scratch_folder(spark)
    posts_folder = _landing_folder(spark, data, landing, deliveries.POSTS_FOLDER)
    return ingest.merge_posts(
        spark, data, posts_folder, f"{output}/posts.store", f"{output}/quarantine"
    )


def merge_account_lists(
    spark: SparkSession,
    data: TablesLike,
    output: str | None = None,
    landing: str | None = None,
) -> DataFrame:
    """Upsert incoming account lists into the followed accounts in ``accounts.store``."""
    output = output or create_scratch_folder(spark)
    accounts_folder = _landing_folder(spark, data, landing, deliveries.ACCOUNTS_FOLDER)
    return ingest.merge_accounts(
        spark, data, accounts_folder, f"{output}/accounts.store", f"{output}/quarantine"
    )


def run_serving_track(
    spark: SparkSession,
    data: TablesLike,
    n: int = 5,
    output: str | None = None,
    landing: str | None = None,
    post_store: str | None = None,
    account_store: str | None = None,
) -> DataFrame:
    """Merge poll responses and account lists into their stores, and return the latest posts with their topic ranks.

    Writes the top ``n`` topics to ``top_topics`` under ``output``. The stores default to ``posts.store``
    and ``accounts.store``, also under ``output``.
    """
    output = output or create_scratch_folder(spark)
    landing_folder = Tables.of(spark, data).landing(
        deliveries.POSTS_FOLDER, deliveries.ACCOUNTS_FOLDER, at=landing
    )
    store_paths = (
        post_store or f"{output}/posts.store",
        account_store or f"{output}/accounts.store",
    )
    posts = serving.serve(spark, data, landing_folder, *store_paths, output, n)
    return posts.select(
        "post_id",
        "account_id",
        "handle",
        "recency_rank",
        "text",
        "topic",
        "n_posts",
        "place",
    )


def _landing_folder(
    spark: SparkSession, data: TablesLike, landing: str | None, name: str
) -> RawFolder:
    return Tables.of(spark, data).landing(name, at=landing).child(name)
