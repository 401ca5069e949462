"""Connected components of a graph stored as an edge list."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count_if

from topicloom.llm.frames import stored
from topicloom.operators.distribution import join_salted

EDGE_SCHEMA = "node bigint, lower bigint"

_EDGE_BATCH_SIZE = 2**19


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each ``node`` with its ``component``, the smallest reachable node. Component roots are omitted.

    ``edges`` connects each ``node`` to a smaller node, ``lower``. Each iteration points both endpoints of every
    edge at their smallest neighbors, which halves long chains, and then contracts the edges within each partition.
    """
    edges = stored(edges)
    while True:
        parents = edges.groupBy("node").agg(F.min("lower").alias("component"))
        parents_of_lower = parents.select(
            col("node").alias("lower"), col("component").alias("other")
        )
        with_parents = join_salted(edges, parents_of_lower, "lower", "left").join(
            parents, "node"
        )
        convergence = Observation()
        relabeled = with_parents.select(
            "node", "component", coalesce("other", "lower").alias("other")
        ).observe(
            convergence, count_if(col("component") != col("other")).alias("unsettled")
        )
        if edges.isEmpty():
            return parents
        edges = stored(relabeled.mapInArrow(_contract_partition, EDGE_SCHEMA))
        if not convergence.get["unsettled"]:
            return parents


def _contract_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    edge_batches = (
        (batch["node"].to_numpy(), batch[dst_col].to_numpy())
        for batch in batches
        for dst_col in ("component", "other")
    )
    return spanning_edges(edge_batches)


def spanning_edges(
    edge_batches: Iterable[tuple[np.ndarray, np.ndarray]],
) -> Iterator[pa.RecordBatch]:
    """Yield ``EDGE_SCHEMA`` batches that preserve the input's connectivity with about one edge per node."""
    buffer = np.empty((2, 0), np.int64)
    for batch in edge_batches:
        buffer = np.hstack([buffer, batch])
        if buffer.shape[1] > _EDGE_BATCH_SIZE:
            buffer = _to_star_edges(buffer)
            if buffer.shape[1] > _EDGE_BATCH_SIZE // 2:
                yield pa.record_batch(list(buffer), ["node", "lower"])
                buffer = buffer[:, :0]
    if buffer.size:
        yield pa.record_batch(list(_to_star_edges(buffer)), ["node", "lower"])


def _to_star_edges(edges: np.ndarray) -> np.ndarray:
    """Return edges connecting each non-root node directly to the smallest node in its component."""
    nodes, endpoints = np.unique(edges, return_inverse=True)
    roots = np.arange(len(nodes))
    while (endpoints := endpoints[:, endpoints[0] != endpoints[1]]).size:
        np.minimum.at(roots, endpoints.max(axis=0), endpoints.min(axis=0))
        while not np.array_equal(grandparents := roots[roots], roots):
            roots = grandparents
        endpoints = roots[endpoints]
    return np.stack([nodes, nodes[roots]])[:, nodes != nodes[roots]]
