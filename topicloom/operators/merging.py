"""Change detection for upserts. Results are independent of the order in which records arrive."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, min_by, struct, when

from topicloom.sources.stage_folders import ARTICLE_KEY


def latest_post_versions(polled: DataFrame) -> DataFrame:
    """Return the latest fetched version of each post, with its fetch count as ``n_seen``.

    Ties on ``fetched_at`` go to the greatest ``text``, ``created_at`` and ``account_id``. Existing
    ``n_seen`` counts are summed, so earlier results can be merged with new ones.
    """
    n_seen = col("n_seen") if "n_seen" in polled.columns else lit(1)
    latest = polled.groupBy("post_id").agg(
        F.max(struct("fetched_at", "text", "created_at", "account_id")).alias("form"),
        F.sum(n_seen).alias("n_seen"),
    )
    return latest.select(
        "post_id",
        "form.account_id",
        "form.created_at",
        "form.fetched_at",
        "form.text",
        "n_seen",
    )


def detect_post_changes(stored: DataFrame, polled: DataFrame) -> DataFrame:
    """Return the ``latest_post_versions`` rows that are new or supersede a stored post, with their ``outcome``.

    On equal timestamps the stored row is kept, unless it also came from polling (``revision`` above 0).
    In that case the tie is broken as if both rows had arrived in the same batch.
    """
    version = struct("landed_at", "text", "created_at", "account_id")
    existing = stored.select("post_id", version.alias("held"), "revision")
    joined = polled.withColumnRenamed("fetched_at", "landed_at").join(
        existing, "post_id", "left"
    )
    is_update = (col("landed_at") > col("held.landed_at")) | (
        (col("revision") > 0) & (version > col("held"))
    )
    outcome = when(col("held").isNull(), "inserted").when(is_update, "updated")
    changes = joined.select(
        "post_id",
        "account_id",
        "created_at",
        "landed_at",
        "text",
        outcome.alias("outcome"),
    )
    return changes.dropna(subset="outcome")


def deduplicate_accounts(accounts: DataFrame) -> DataFrame:
    """Deduplicate a manually maintained list, keeping each account's first position and first non-null handle."""
    first_handle = min_by("handle", when(col("handle").isNotNull(), col("list_pos")))
    deduped = accounts.groupBy("account_id").agg(
        first_handle.alias("handle"), F.min("list_pos").alias("list_pos")
    )
    return deduped.withColumn("handle_path", lit(None).cast("string"))


def detect_account_changes(stored: DataFrame, incoming: DataFrame) -> DataFrame:
    """Return new or renamed accounts. The handle from the latest file, by ``handle_path``, takes precedence."""
    handle_version = when(
        col("handle").isNotNull(), struct(col("path").alias("handle_path"), "handle")
    )
    latest = incoming.groupBy("account_id").agg(
        F.max(handle_version).alias("delivered")
    )
    existing = stored.select(
        "account_id", "list_pos", struct("handle_path", "handle").alias("held")
    )
    changed = latest.join(existing, "account_id", "left").filter(
        "held is null or delivered > held"
    )
    return changed.select(
        "account_id", "delivered.handle", "list_pos", "delivered.handle_path"
    )


def detect_article_changes(
    stored: DataFrame, corpus: DataFrame, labeller: str
) -> DataFrame:
    """Return the articles ``inserted``, ``updated`` or ``removed`` since labelling, with their ``old_topic``.

    Unchanged articles labelled by a different ``labeller`` are marked ``relabelled``.
    """
    existing = stored.withColumnsRenamed(
        {"article": "old_article", "old_topic": "older_topic"}
    )
    outcome = (
        when(col("old_article").isNull(), "inserted")
        .when(col("article").isNull(), "removed")
        .when(col("article") != col("old_article"), "updated")
        .when(~col("labeller").eqNullSafe(labeller), "relabelled")
    )
    joined = corpus.join(existing, list(ARTICLE_KEY), "full")
    changes = joined.select(
        *ARTICLE_KEY,
        "article",
        col("topic").alias("old_topic"),
        outcome.alias("outcome"),
    )
    return changes.dropna(subset="outcome")
