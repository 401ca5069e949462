"""Streaming jobs that count topics per event-time window.

Counts are stored in a table rather than Spark's state store, alongside the history of the counted posts. Each batch
updates only the affected windows, so posts can arrive out of order and be updated later.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit, pmod, unix_micros, window

from topicloom.inputs import Inputs
from topicloom.operators.ranking import validate_count
from topicloom.streaming.following import start_post_consumer
from topicloom.streaming.history import PostHistory, TopicCounts
from topicloom.streaming.runner import Pace, RunningJob

HOUR = timedelta(hours=1)


def _to_microseconds(duration: timedelta) -> int:
    return duration // timedelta(microseconds=1)


def _to_interval_string(duration: timedelta) -> str:
    return f"{_to_microseconds(duration)} microseconds"


def _start_window_counts(
    inputs: Inputs,
    job_dir: str,
    trigger: Pace,
    post_filter: Column,
    length: timedelta,
    slide: timedelta,
) -> RunningJob:
    """Maintain the ``counts`` table with the post count and rank of each topic in each window."""

    def with_windows(posts: DataFrame) -> DataFrame:
        windowed = posts.withColumn(
            "window",
            window(
                "created_at", _to_interval_string(length), _to_interval_string(slide)
            ),
        )
        return windowed.withColumns(
            {"window_start": col("window.start"), "window_end": col("window.end")}
        )

    counts = TopicCounts(
        inputs.spark,
        f"{job_dir}/counts",
        "window_start timestamp, window_end timestamp",
        with_windows,
    )
    history = PostHistory(inputs, f"{job_dir}/posts", post_filter, counts=counts)
    return RunningJob(
        start_post_consumer(inputs, history, job_dir, trigger), counts.read
    )


def count_per_window(
    inputs: Inputs,
    job_dir: str,
    trigger: Pace = Pace(),
    length: timedelta = HOUR,
    allowed_lateness: timedelta = 6 * HOUR,
) -> RunningJob:
    """Count posts per topic and tumbling window, dropping those that arrive over ``allowed_lateness`` after it ends.

    Lateness is based on each post's own ``landed_at``, so counts are independent of batch boundaries and
    file order.
    """
    created_micros = unix_micros("created_at")
    cutoff_micros = (
        created_micros
        - pmod(created_micros, lit(_to_microseconds(length)))
        + _to_microseconds(length + allowed_lateness)
    )
    job = _start_window_counts(
        inputs,
        job_dir,
        trigger,
        unix_micros("landed_at") <= cutoff_micros,
        length,
        slide=length,
    )
    return RunningJob(job.query, lambda: job.read().drop("place"))


def rank_per_window(
    inputs: Inputs,
    n: int,
    job_dir: str,
    trigger: Pace = Pace(),
    length: timedelta = 6 * HOUR,
    slide: timedelta = HOUR,
) -> RunningJob:
    """Maintain the top ``n`` topics per sliding window, updating them regardless of how late a post arrives."""
    n = validate_count(n)
    job = _start_window_counts(
        inputs, job_dir, trigger, col("created_at").isNotNull(), length, slide
    )
    return RunningJob(job.query, lambda: job.read().filter(col("place") <= n))
