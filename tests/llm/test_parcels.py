import numpy as np
import pyarrow as pa

from tests.comparing import assert_rows
from topicloom.llm.parcels import BLOB_SCHEMA, Exchange


def test_multi_stage_shuffle_routes_rows_to_target_buckets(spark):
    rng = np.random.default_rng(0)
    exchange = Exchange(("wide", "narrow"), buckets=11, with_text=True, fan_out=3)
    buckets = rng.integers(0, 11, 2000)
    columns = {
        "wide": rng.integers(-(2**63), 2**63 - 1, 2000),
        "narrow": rng.integers(0, 3, 2000),
    }
    table = pa.table(
        columns | {"text": [rng.bytes(size) for size in columns["narrow"]]}
    )

    def deserialize_bucket(blobs):
        received = exchange.receive(blobs)
        bucket = pa.repeat(blobs["bucket"][0], len(received))
        text = received["text"].cast("binary")
        return pa.table(
            [bucket, *received.columns[:2], text],
            names=["bucket", *received.column_names],
        )

    blobs_df = spark.createDataFrame(exchange.send([(buckets, table)]), BLOB_SCHEMA)
    actual_df = exchange.deliver(blobs_df).applyInArrow(
        deserialize_bucket, "bucket bigint, wide bigint, narrow bigint, text binary"
    )
    assert_rows(actual_df, zip(buckets.tolist(), *table.to_pydict().values()))
