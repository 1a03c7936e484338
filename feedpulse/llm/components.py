"""Distributed connected components."""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit

from feedpulse.llm.skew import salted_join
from feedpulse.llm.workspace import Workspace

LINKS = "node long, peer long"

_LINKS_IN_MEMORY = 1 << 20


def connected_components(edges: DataFrame, work: Workspace) -> DataFrame:
    """Label each `node` in `edges` with the smallest node in its component, as `component_id`.

    In each iteration, a node takes its smallest neighbor as its parent and edges are rewired to
    their endpoints' parents (Liu and Tarjan, 2019). Path lengths halve until only stars remain.
    """
    while True:
        contracted_edges = work.store(_contract_edges(edges))
        endpoints = contracted_edges.union(contracted_edges.select("peer", lit(None)))
        nodes = work.store(
            endpoints.groupBy("node").agg(
                coalesce(F.min("peer"), "node").alias("parent"),
                count("peer").alias("n_smaller"),
                count("*").alias("copies"),
            )
        )
        if nodes.filter("n_smaller > 0 AND copies > 1").isEmpty():
            return nodes.select("node", col("parent").alias("component_id"))
        peers = nodes.selectExpr("node AS peer", "parent AS peer_parent", "copies")
        edges_with_parent = salted_join(contracted_edges, nodes, ["node"]).select(
            "node", "peer", "parent"
        )
        edges = salted_join(edges_with_parent, peers, ["peer"]).selectExpr(
            "if(peer = parent, node, parent) AS node", "peer_parent AS peer"
        )


def reduce_to_stars(edge_arrays: Iterable[np.ndarray]) -> Iterator[pa.RecordBatch]:
    """Reduce edge arrays to star graphs with the same connectivity, using bounded memory."""
    pending, n_pending = [], 0
    for edges in filter(len, edge_arrays):
        pending.append(edges)
        n_pending += len(edges)
        if n_pending >= _LINKS_IN_MEMORY:
            pending = [_to_star_edges(pending)]
            if len(pending[0]) > _LINKS_IN_MEMORY // 2:
                yield _edges_to_batch(pending.pop())
            n_pending = sum(map(len, pending))
    if pending:
        yield _edges_to_batch(_to_star_edges(pending))


def label_components(n_nodes: int, edges: np.ndarray) -> np.ndarray:
    """Label nodes 0 to `n_nodes - 1` with the smallest node in their connected component."""
    labels = np.arange(n_nodes)
    while len(edges):
        np.minimum.at(labels, np.maximum(*edges.T), np.minimum(*edges.T))
        while ((grandparents := labels[labels]) != labels).any():
            labels = grandparents
        edges = labels[edges]
        edges = edges[edges[:, 0] != edges[:, 1]]
    return labels


def _contract_edges(edges: DataFrame) -> DataFrame:
    """Orient edges toward the smaller node, deduplicate, and reduce each partition to stars."""

    def contract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return reduce_to_stars(
            np.column_stack([batch["node"], batch["peer"]]) for batch in batches
        )

    oriented_edges = edges.selectExpr(
        "greatest(node, peer) AS node", "least(node, peer) AS peer"
    )
    return oriented_edges.filter("node != peer").distinct().mapInArrow(contract, LINKS)


def _to_star_edges(edge_arrays: list[np.ndarray]) -> np.ndarray:
    nodes, node_indexes = np.unique(np.concatenate(edge_arrays), return_inverse=True)
    roots = nodes[label_components(len(nodes), node_indexes.reshape(-1, 2))]
    return np.column_stack([nodes, roots])[nodes != roots]


def _edges_to_batch(edges: np.ndarray) -> pa.RecordBatch:
    return pa.record_batch({"node": edges[:, 0], "peer": edges[:, 1]})
