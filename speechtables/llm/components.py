"""Distributed connected components over an edge DataFrame."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from speechtables.operators.partitioning import lookup_join
from speechtables.workspace import materialize

EDGE_SCHEMA = "node bigint, root bigint"
LINKS_PER_STEP = 1 << 20


def connected_components(edges: DataFrame) -> DataFrame:
    """Return one ``node, root`` row per non-root node, where ``root`` is the smallest node in its component.

    ``edges`` has the same columns, with ``root < node``. Two steps alternate, as in Kiveris et al., "Connected
    Components in MapReduce and Beyond" (2014): each partition contracts its edges into stars, then pointer jumping
    redirects every edge to its root's root. Edges are only grouped by their larger endpoint, which avoids the skew
    of shuffling a huge component into its root's partition.
    """
    stats = None
    while True:
        stars = materialize(
            edges.repartition("node")
            .sortWithinPartitions("node")
            .mapInArrow(_contract_edges, EDGE_SCHEMA)
        )
        # Any change removes an edge or lowers a root, so unchanged totals prove convergence.
        totals = stars.agg(
            F.count("*"),
            F.count_distinct("node"),
            F.sum(F.col("root").cast("decimal(38,0)")),
        )
        stats, previous_stats = totals.first(), stats
        n_edges, n_nodes, _ = stats
        if n_edges == n_nodes and (stats == previous_stats or not n_edges):
            return stars
        next_roots = stars.groupBy("node").agg(F.min("root")).toDF("root", "onward")
        edges = lookup_join(stars, next_roots, ["root"], "left").select(
            "node", F.coalesce("onward", "root").alias("root")
        )


def iter_star_edges(edge_arrays: Iterable[np.ndarray]) -> Iterator[pa.RecordBatch]:
    """Contract (2, n) edge arrays into stars with the same connectivity, with one edge per non-root node per batch."""
    buffer, n_buffered = [], 0
    for edges in edge_arrays:
        buffer.append(edges)
        n_buffered += edges.shape[1]
        if n_buffered >= LINKS_PER_STEP:
            yield _build_star_edges(np.hstack(buffer))
            buffer, n_buffered = [], 0
    if n_buffered:
        yield _build_star_edges(np.hstack(buffer))


def _contract_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    return iter_star_edges(_rebatch_by_node(batches))


def _rebatch_by_node(batches: Iterator[pa.RecordBatch]) -> Iterator[np.ndarray]:
    """Rebatch node-sorted edges at node boundaries, because a node's roots are only merged within a single batch."""
    remainder = np.empty((2, 0), np.int64)
    for batch in filter(len, batches):
        edges = np.hstack(
            [remainder, np.stack([column.to_numpy() for column in batch.columns])]
        )
        complete, remainder = np.hsplit(
            edges, [np.searchsorted(edges[0], edges[0, -1])]
        )
        yield complete
    yield remainder


def _build_star_edges(edges: np.ndarray) -> pa.RecordBatch:
    nodes, node_indices = np.unique(edges.ravel(), return_inverse=True)
    src, dst = node_indices.reshape(2, -1)
    root = np.arange(len(nodes))
    while len(src):
        np.minimum.at(root, np.maximum(src, dst), np.minimum(src, dst))
        while not np.array_equal(next_root := root[root], root):
            root = next_root
        unmerged = root[src] != root[dst]
        src = root[src[unmerged]]
        dst = root[dst[unmerged]]
    non_roots = np.flatnonzero(root != np.arange(len(nodes)))
    return pa.record_batch({"node": nodes[non_roots], "root": nodes[root[non_roots]]})
