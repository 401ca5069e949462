"""Mix sources to target weights by Poisson resampling, using only built-in Spark functions."""

from __future__ import annotations

import math
from collections.abc import Mapping
from typing import Literal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_size,
    ceil,
    coalesce,
    col,
    collect_list,
    concat,
    exp,
    explode,
    floor,
    greatest,
    least,
    lit,
    log,
    map_from_arrays,
    octet_length,
    row_number,
    sequence,
    shiftrightunsigned,
    sort_array,
    spark_partition_id,
    sqrt,
    struct,
    try_element_at,
    when,
    xxhash64,
)

from topicloom.llm.frames import (
    AliasedFrame,
    look_up,
    null_to_empty,
    get_shuffle_partitions,
    stored,
)

Unit = Literal["documents", "bytes"]

# Maximum copies of a document per batch, so heavy replication can be spread across tasks.
_COPY_BATCH_SIZE = 256

# Poisson tail cutoff in standard deviations; probabilities beyond it are below the resolution of a 53-bit draw.
_TAIL_DEVIATIONS = 10


def mix_sources(
    docs: DataFrame,
    weights: Mapping[str | None, float] | None = None,
    temperature: float = 2.0,
    epochs: float = 1.0,
    unit: Unit = "documents",
    seed: int = 0,
    id_col: str = "doc_id",
    source_col: str = "source",
    text_col: str = "text",
    other_weight: float = 0.0,
) -> DataFrame:
    """Upsample or downsample each source to its target share, and shuffle the result globally.

    ``weights`` need not be normalized. Unlisted sources get ``other_weight`` (zero by default), and listed
    sources without documents are ignored. Without ``weights``, a source's share is proportional to its size
    to the power ``1 / temperature``. Shares and sizes are measured in ``unit``, and the output is ``epochs``
    times the input size; shares and output size hold in expectation. Each document's copy count is Poisson
    distributed with its source's ``repeat_rate`` as the mean, and depends only on that rate, its id and ``seed``.

    Returns the input columns plus ``repeat_rate``, ``n_copies``, ``copy`` (0-based) and ``shuffle_key``, sorted
    by ``shuffle_key``; these replace input columns of the same name. A null source is treated as its own source,
    null text counts as zero bytes, and sources with zero bytes are dropped when mixing by bytes. Duplicate rows
    are each counted and get the same random draw. Rows with a null id are sampled by their text. Texts are
    never truncated. Empty input returns no rows.
    """
    if unit not in ("documents", "bytes"):
        raise ValueError('unit must be "documents" or "bytes"')
    numeric_args = [epochs, other_weight, *(weights or {}).values()]
    if not (temperature > 0 and all(0 <= value < math.inf for value in numeric_args)):
        raise ValueError(
            "the temperature must be positive, and epochs and weights finite and not negative"
        )
    aliased = AliasedFrame(docs)
    text = null_to_empty(aliased[text_col])
    sample_hash = _sampling_hash(seed, aliased[id_col], text)
    rows = aliased.rows.withColumns(
        {"source": _null_safe_source_key(aliased[source_col]), "draw": sample_hash}
    )
    size = lit(1) if unit == "documents" else octet_length(text)
    sizes = stored(
        rows.groupBy("source").agg(F.sum(size).alias("size")).filter("size > 0")
    )
    rates, max_rate = _repeat_rates(
        sizes, _source_weight(weights, other_weight, temperature), epochs
    )

    uniform = (shiftrightunsigned("draw", 11) + 0.5) / 2.0**53
    copy_batches = (
        look_up(rows, stored(_poisson_tables(rates)), "source")
        .withColumn(
            "n_copies",
            col("fewest")
            + array_size(F.filter("cumulative", lambda cdf: cdf < uniform)),
        )
        .filter("n_copies > 0")
        .withColumn(
            "first",
            explode(sequence(lit(0), col("n_copies") - 1, lit(_COPY_BATCH_SIZE))),
        )
    )
    if max_rate > _COPY_BATCH_SIZE:
        copy_batches = copy_batches.repartition(
            get_shuffle_partitions(docs.sparkSession), "draw", "first"
        )
    last_copy = least(col("first") + _COPY_BATCH_SIZE, "n_copies") - 1
    copies = copy_batches.withColumn("copy", explode(sequence("first", last_copy)))
    keyed = copies.withColumn("shuffle_key", xxhash64("draw", "copy"))
    return aliased.restore(
        keyed, "repeat_rate", "n_copies", "copy", "shuffle_key"
    ).orderBy("shuffle_key")


def mix_documents(
    docs: DataFrame,
    id_col: str = "doc_id",
    source_col: str = "source",
    text_col: str = "text",
    **mix_options,
) -> DataFrame:
    """Run ``mix_sources`` with the same arguments and return only the input columns, unchanged."""
    aliased = AliasedFrame(docs)
    mix_input = aliased.rows.withColumns(
        {"doc_id": aliased[id_col], "source": aliased[source_col]}
    )
    return aliased.restore(
        mix_sources(mix_input.withColumn("text", aliased[text_col]), **mix_options)
    )


def assign_copy_numbers(
    mixed: DataFrame, seed: int = 0, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Add ``copy`` and ``shuffle_key``, as ``mix_sources`` assigns them, to ``mix_documents`` output and reshuffle.

    Both replace input columns of the same name. Rows sharing an id are numbered as copies from 0 regardless of
    their text, and rows with a null id form one group. Each input partition is numbered separately and then offset,
    so a document may have any number of copies. Empty input returns no rows.
    """
    aliased = AliasedFrame(mixed)
    rows = stored(
        aliased.rows.withColumns(
            {"original": struct(aliased[id_col]), "split": spark_partition_id()}
        )
    )
    offset = F.sum("count").over(Window.partitionBy("original").orderBy("split")) - col(
        "count"
    )
    offsets = (
        rows.groupBy("original", "split")
        .count()
        .select("original", "split", offset.alias("first"))
    )
    local_rank = row_number().over(
        Window.partitionBy("original", "split").orderBy(xxhash64(aliased[text_col]))
    )
    numbered = rows.join(offsets, ["original", "split"]).withColumn(
        "copy", col("first") + local_rank - 1
    )
    sample_hash = _sampling_hash(
        seed, aliased[id_col], null_to_empty(aliased[text_col])
    )
    keyed = numbered.withColumn("shuffle_key", xxhash64(sample_hash, "copy"))
    return aliased.restore(keyed, "copy", "shuffle_key").sortWithinPartitions(
        "shuffle_key"
    )


def _sampling_hash(seed: int, doc_id: Column, text: Column) -> Column:
    return xxhash64(lit(seed), doc_id, when(doc_id.isNull(), text))


def _null_safe_source_key(source: Column) -> Column:
    """Build a non-null join key that keeps a null source distinct from every named source."""
    return null_to_empty(concat(lit("="), source.cast("string")))


def _source_weight(
    weights: Mapping[str | None, float] | None, other_weight: float, temperature: float
) -> Column:
    """Build the sampling weight expression from the ``source`` and ``size`` columns."""
    if weights is None:
        return F.pow("size", 1 / temperature)
    keys = array(*(_null_safe_source_key(lit(name)) for name in weights)).cast(
        "array<string>"
    )
    values = lit([float(value) for value in weights.values()]).cast("array<double>")
    return coalesce(
        try_element_at(map_from_arrays(keys, values), col("source")),
        lit(float(other_weight)),
    )


def _repeat_rates(
    sizes: DataFrame, weight: Column, epochs: float
) -> tuple[DataFrame, float]:
    """Return the sources with a positive ``repeat_rate``, and the maximum rate."""
    total_size, total_weight, max_ratio = sizes.agg(
        F.sum("size"), F.sum(weight), F.max(weight / col("size"))
    ).first()
    scale = epochs * total_size / total_weight if total_weight else 0.0
    rates = sizes.select(
        "source", (weight * scale / col("size")).alias("repeat_rate")
    ).filter("repeat_rate > 0")
    return rates, scale * (max_ratio or 0)


def _poisson_tables(rates: DataFrame) -> DataFrame:
    """Build each source's Poisson CDF (``cumulative``) for counts starting at ``fewest``.

    Probabilities are computed in log space from the ratios of consecutive terms, to avoid underflow at any rate.
    """
    rate = col("repeat_rate")
    half_width = _TAIL_DEVIATIONS * (sqrt(rate) + 2)
    source_window = Window.partitionBy("source")
    running_window = source_window.orderBy("count")
    log_ratio = when(col("count") > col("fewest"), log(rate / col("count"))).otherwise(
        0.0
    )
    return (
        rates.withColumn("fewest", greatest(floor(rate - half_width), lit(0)))
        .withColumn("count", explode(sequence("fewest", ceil(rate + half_width))))
        .withColumn("mass", exp(F.sum(log_ratio).over(running_window)))
        .withColumn(
            "below",
            F.sum("mass").over(running_window) / F.sum("mass").over(source_window),
        )
        .groupBy("source", "repeat_rate", "fewest")
        .agg(sort_array(collect_list("below")).alias("cumulative"))
    )
