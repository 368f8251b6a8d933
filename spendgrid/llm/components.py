"""Distributed connected components for graphs too large for one machine.

Large-star and small-star steps (Kiveris et al., 2014) turn every component into a star rooted at
its smallest node. Each step is a per-node minimum with map-side aggregation, followed by a lookup
join that is salted for high-degree nodes. Each task also contracts its edges locally, which
eliminates most iterations.
"""

from collections.abc import Iterator
from itertools import batched

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, count_if, greatest, least

from spendgrid.llm.batches import Batches, map_batches
from spendgrid.operators.joins import join_lookup
from spendgrid.runtime.scratch import stage
from spendgrid.runtime.sizing import estimate_size_bytes

EDGE_SCHEMA = "node bigint, other bigint"

_BATCHES_PER_CONTRACTION = 100


def connected_components(edges: DataFrame, bytes_per_task: int = 2**23) -> DataFrame:
    """Return ``(node, other)`` per non-root node, where ``other`` is its component's smallest node.

    ``edges`` has the same two columns, in either direction, and may contain duplicates and
    self-loops. Each task contracts about ``bytes_per_task`` of staged edges; larger values reduce
    the number of iterations.
    """
    while True:
        staged = stage(_orient_edges(edges).distinct(), "edges")
        coalesced = staged.coalesce(1 + estimate_size_bytes(staged) // bytes_per_task)
        edges = stage(
            map_batches(coalesced, _contract_edges, EDGE_SCHEMA), "contracted"
        )
        if _is_star_forest(edges):
            return edges
        edges = _small_star(_large_star(edges))


def local_connected_components(
    n_nodes: int, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Label each node of a zero-indexed, in-memory graph with its component's smallest node."""
    labels = np.arange(n_nodes)
    while (unmerged := labels[left] != labels[right]).any():
        left = labels[left[unmerged]]
        right = labels[right[unmerged]]
        np.minimum.at(labels, np.maximum(left, right), np.minimum(left, right))
        while (labels != (parent_labels := labels[labels])).any():
            labels = parent_labels
    return labels


def _contract_edges(batches: Batches) -> Iterator[pa.RecordBatch]:
    for chunk in batched(batches, _BATCHES_PER_CONTRACTION):
        endpoints = np.concatenate(
            [column.to_numpy() for column in pa.concat_batches(chunk).columns]
        )
        nodes, node_indices = np.unique(endpoints, return_inverse=True)
        roots = nodes[
            local_connected_components(len(nodes), *np.split(node_indices, 2))
        ]
        yield pa.record_batch({"node": nodes, "other": roots}).filter(nodes != roots)


def _orient_edges(edges: DataFrame) -> DataFrame:
    endpoints = greatest("node", "other").alias("node"), least("node", "other").alias(
        "other"
    )
    return edges.filter("node != other").select(*endpoints)


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the smallest node in its neighbourhood."""
    min_neighbours = (
        edges.groupBy("node")
        .agg(F.min("other").alias("lowest"))
        .toDF("other", "lowest")
    )
    joined = join_lookup(edges, stage(min_neighbours, "lowest"), ["other"])
    return joined.select("node", coalesce("lowest", "other").alias("other"))


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the smallest of those neighbours."""
    min_neighbours = edges.groupBy("node").agg(
        F.min("other").alias("lowest"), count("*").alias("n_rows")
    )
    min_neighbours = stage(min_neighbours, "lowest")
    joined = join_lookup(edges, min_neighbours, ["node"], key_counts=min_neighbours)
    return joined.selectExpr(
        "if(other = lowest, node, other) AS node", "lowest AS other"
    )


def _is_star_forest(edges: DataFrame) -> bool:
    """Check that no node has multiple parents, or both a parent and a child."""
    endpoints = edges.selectExpr("node", "1 AS down").union(
        edges.selectExpr("other", "0")
    )
    role_counts = endpoints.groupBy("node").agg(
        (F.sum("down") + F.max(1 - col("down"))).alias("n")
    )
    return role_counts.agg(count_if(col("n") > 1)).first()[0] == 0
