"""Connected components of a graph whose nodes are 64-bit integers."""

from collections.abc import Iterator
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, greatest, least, lit

from riskgrove.llm.frames import stored
from riskgrove.operators.joins import join_lookup

EDGE_SCHEMA = "node long, parent long"
BATCHES_PER_CHUNK = 32


class UnionFind:
    """Union-find over the nodes of one batch. Nodes are referenced by their index in `nodes`."""

    def __init__(self, nodes: np.ndarray):
        self._nodes, self._ranks = np.unique(nodes, return_inverse=True)
        self._roots = np.arange(len(self._nodes))

    def link(self, src_indices: np.ndarray, dst_indices: np.ndarray) -> None:
        a = self._ranks[src_indices]
        b = self._ranks[dst_indices]
        while (disjoint := self._roots[a] != self._roots[b]).any():
            a = self._roots[a[disjoint]]
            b = self._roots[b[disjoint]]
            np.minimum.at(self._roots, np.maximum(a, b), np.minimum(a, b))
            while ((grandparents := self._roots[self._roots]) != self._roots).any():
                self._roots = grandparents

    def stars(self) -> pa.RecordBatch:
        """Return an edge from each non-root node to its root, the minimum node of its component."""
        non_roots = np.flatnonzero(self._roots != np.arange(len(self._roots)))
        endpoints = [self._nodes[non_roots], self._nodes[self._roots[non_roots]]]
        return pa.record_batch(endpoints, ["node", "parent"])


def connected_components(edges_df: DataFrame) -> DataFrame:
    """Map each `node` to its `parent`, the minimum node of its component. Roots have no row.

    `edges_df` has two columns of node ids. Following Kiveris et al., "Connected Components in
    MapReduce and Beyond" (SoCC 2014), two steps alternate until only stars remain: each task
    contracts its local edges in bounded chunks, then pointer jumping moves every node to its
    parent's minimum parent. Edges are partitioned by their larger endpoint and pointer jumping uses
    a salted join, so the edges of a high-degree node never all land in one task.
    """
    endpoints = edges_df.columns
    edges_df = edges_df.select(
        greatest(*endpoints).alias("node"), least(*endpoints).alias("parent")
    ).distinct()
    while True:
        partitioned_df = edges_df.repartition("node").sortWithinPartitions(
            "node", "parent"
        )
        edges_df = stored(partitioned_df.mapInArrow(_contract_edges, EDGE_SCHEMA))
        parents_df = edges_df.select(
            col("parent").alias("node"), lit(None).alias("parent")
        )
        unconverged_df = stored(
            edges_df.unionByName(parents_df)
            .groupBy("node")
            .agg(F.min("parent").alias("grandparent"), count("*").alias("degree"))
            .filter(col("grandparent").isNotNull() & (col("degree") > 1))
            .select(col("node").alias("parent"), "grandparent")
        )
        if unconverged_df.isEmpty():
            return edges_df
        joined_df = join_lookup(edges_df, unconverged_df, ["parent"], "left")
        edges_df = joined_df.select(
            "node", coalesce("grandparent", "parent").alias("parent")
        )


def _contract_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    while chunk := list(islice(batches, BATCHES_PER_CHUNK)):
        edges = pa.Table.from_batches(chunk)
        union_find = UnionFind(
            np.concatenate([column.to_numpy() for column in edges.columns])
        )
        union_find.link(*np.arange(2 * edges.num_rows).reshape(2, -1))
        yield union_find.stars()
