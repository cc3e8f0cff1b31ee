"""Connected components of a graph held as an edge table."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adtrail.session import materialize


class Forest:
    """Union-find whose roots are the smallest members."""

    def __init__(self) -> None:
        self.parent: dict[int, int] = {}

    def find(self, x: int) -> int:
        parent, path = self.parent, []
        while (up := parent.setdefault(x, x)) != x:
            path.append(x)
            x = up
        for y in path:
            parent[y] = x
        return x

    def union(self, a: int, b: int) -> None:
        a, b = self.find(a), self.find(b)
        if a != b:
            self.parent[max(a, b)] = min(a, b)

    def links(self) -> pa.RecordBatch:
        """One edge (a, b) from each member that isn't a root to its root."""
        members = [x for x, up in self.parent.items() if x != up]
        return pa.record_batch([pa.array(members, pa.int64()),
                                pa.array([self.find(x) for x in members], pa.int64())],
                               names=["a", "b"])


def _contract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Replace a partition's edges by one edge from each node to the smallest it reaches."""
    forest = Forest()
    for batch in batches:
        pairs = np.unique(np.stack([np.asarray(batch.column(k)) for k in (0, 1)], 1), axis=0)
        for a, b in pairs.tolist():
            forest.union(a, b)
    yield forest.links()


def connected_components(edges: DataFrame, contract: bool = True) -> DataFrame:
    """Return (node, component) for every node of ``edges`` (two long columns).

    The component is its smallest node.  Edges are first contracted within their
    partitions (pass ``contract`` false if their source did so), then alternating large-star and small-star steps link each node to the
    smallest one near it until nothing changes: a logarithmic number of rounds in
    practice.  Minima are pre-aggregated, so a node with very many edges is no burden.
    """
    a, b = edges.columns
    edges = edges.select(F.col(a).alias("a"), F.col(b).alias("b")).where("a <> b")
    edges = materialize(edges.mapInArrow(_contract, "a long, b long") if contract else edges)
    state = None
    while True:
        both = edges.union(edges.select("b", "a"))
        least = both.groupBy("a").agg(F.min("b").alias("least"))
        # Large star: a node's larger neighbours move to its smallest one.
        edges = (both.where("b > a").join(least, "a")
                 .select(F.col("b").alias("a"), F.least("least", "a").alias("b")).distinct())
        # Small star: a node and its smaller neighbours move to the smallest of them.
        least = edges.groupBy("a").agg(F.min("b").alias("least"))
        moved = edges.join(least, "a")
        edges = materialize(
            moved.where("b <> least").select(F.col("b").alias("a"), F.col("least").alias("b"))
            .union(least).distinct())
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == state:
            break
        state = now
    return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).union(
        edges.select("b", "b").distinct())
