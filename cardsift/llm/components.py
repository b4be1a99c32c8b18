"""Distributed connected components for graphs too large for a single task."""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardsift.llm.rows import HASHED_ROW_BYTES, broadcast_or_salted_join
from cardsift.sources.folders import materialize


class UnionFind:
    """Union-find over the nodes of one batch, addressed by their positions in `nodes`."""

    def __init__(self, nodes: np.ndarray):
        self._names, self._number = np.unique(nodes, return_inverse=True)
        self._roots = np.arange(len(self._names))

    def link(self, left: np.ndarray, right: np.ndarray) -> None:
        pairs = self._roots[self._number[np.stack([left, right])]]
        while (pairs := pairs[:, pairs[0] != pairs[1]]).size:
            np.minimum.at(self._roots, pairs.max(axis=0), pairs.min(axis=0))
            while not np.array_equal(
                grandparents := self._roots[self._roots], self._roots
            ):
                self._roots = grandparents
            pairs = self._roots[pairs]

    def edges(self) -> pa.RecordBatch:
        """Return an edge from each non-root node to the smallest node in its component."""
        non_roots = np.flatnonzero(self._roots != np.arange(len(self._roots)))
        columns = {
            "node": self._names[non_roots],
            "parent": self._names[self._roots[non_roots]],
        }
        return pa.record_batch(columns)


def build_forest_edges(df: DataFrame, unique_key: str, kernel: Callable) -> DataFrame:
    """Apply `kernel` to each Arrow batch and return the resulting spanning forest edges.

    A component's edges depend on how rows are batched, so mixing partial output from two task
    attempts could leave it disconnected. Sorting makes the edges deterministic when a task is
    retried after executor loss.
    """
    return df.sortWithinPartitions(unique_key).mapInArrow(
        kernel, "node long, parent long"
    )


def connected_components(edges: DataFrame) -> DataFrame:
    """Return (node, root) for each non-root node, where root is its component's smallest node.

    Each edge must point from a `node` to a smaller `parent`, as produced by `UnionFind.edges`.
    Each iteration replaces a node's smallest parent with its grandparent (pointer jumping), which
    halves long paths, then merges components within each batch. A node has at most one parent per
    batch of the previous iteration, and hot parent keys are salted, so a very large component does
    not cause skew.
    """
    while True:
        sorted_parents = F.sort_array(F.collect_set("parent")).alias("parents")
        nodes = materialize(edges.groupBy("node").agg(sorted_parents))
        grandparents = nodes.selectExpr("node as least", "parents[0] as grandparent")
        children = nodes.selectExpr("*", "parents[0] as least")
        size_bytes = nodes.count() * HASHED_ROW_BYTES
        joined = broadcast_or_salted_join(
            children, grandparents, ["least"], size_bytes, "left"
        )
        if not joined.filter("size(parents) > 1 or grandparent is not null").count():
            return nodes.selectExpr("node", "parents[0] as root")
        parents_sql = (
            "array_append(array_remove(parents, least), coalesce(grandparent, least))"
        )
        edges = build_forest_edges(
            joined.selectExpr("node", f"{parents_sql} as parents"),
            "node",
            _merge_components,
        )


def _merge_components(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        parents = batch["parents"].flatten().to_numpy()
        union_find = UnionFind(np.concatenate([parents, batch["node"].to_numpy()]))
        child_indices = np.repeat(
            np.arange(len(batch)), batch["parents"].value_lengths().to_numpy()
        )
        union_find.link(np.arange(len(parents)), len(parents) + child_indices)
        yield union_find.edges()
