"""Connected components of a large graph, by hooking and shortcutting (Liu and Tarjan, 2019)."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, expr, greatest, least

from duelrank.llm.corpus import store_narrow
from duelrank.operators.joins import Lookup, join_lookups
from duelrank.sources.scratch import materialize

EDGE_SCHEMA = "node long, parent long"
"""Each edge points from a node to a parent with a smaller id."""

_LINKS_IN_MEMORY = 2**20


def union_components(
    roots: np.ndarray, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Union the endpoints of each edge and return every node's root (its component's min index)."""
    while (is_disjoint := roots[left] != roots[right]).any():
        left = roots[left[is_disjoint]]
        right = roots[right[is_disjoint]]
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(grandparents := roots[roots], roots):
            roots = grandparents
    return roots


def find_connected_components(edges: DataFrame) -> DataFrame:
    """Return an edge from each node to the smallest node in its component. Roots have no row."""
    edges = materialized = materialize(edges)
    while True:
        # Larger partitions contract more edges, so give each task as many as fit in memory.
        num_edges = materialized.count()
        coalesced = edges.distinct().coalesce(1 + num_edges // _LINKS_IN_MEMORY)
        edges = materialized = materialize(
            coalesced.mapInArrow(_contract_edges, EDGE_SCHEMA)
        )
        parents = store_narrow(
            edges.groupBy("node").agg(F.min("parent").alias("hook")), num_edges
        )
        grandparents = parents.selectExpr("node AS parent", "hook AS above")
        joined = join_lookups(
            edges, Lookup(parents, "node"), Lookup(grandparents, "parent", "left")
        )
        if joined.filter("parent != hook OR above IS NOT NULL").isEmpty():
            return edges
        # Shortcut the edge to a node's smallest parent (``hook``) so it points to the grandparent,
        # and move the node's other edges to that parent.
        endpoints = expr("IF(parent = hook, node, hook)"), coalesce("above", "parent")
        edges = joined.select(
            greatest(*endpoints).alias("node"), least(*endpoints).alias("parent")
        )
        edges = edges.filter("node != parent")


def _contract_edges(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Replace edges with star graphs that preserve connectivity, in chunks of bounded size."""
    pending: list[pa.RecordBatch] = []
    for batch in batches:
        pending.append(batch)
        if sum(map(len, pending)) >= _LINKS_IN_MEMORY:
            yield _to_star_edges(pa.concat_batches(pending))
            pending = []
    if pending:
        yield _to_star_edges(pa.concat_batches(pending))


def _to_star_edges(edges: pa.RecordBatch) -> pa.RecordBatch:
    nodes, node_idx = np.unique(
        np.concatenate([edges["node"], edges["parent"]]), return_inverse=True
    )
    parents = nodes[union_components(np.arange(len(nodes)), *node_idx.reshape(2, -1))]
    return pa.record_batch({"node": nodes, "parent": parents}).filter(nodes != parents)
