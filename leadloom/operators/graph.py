"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from leadloom.session import cut_lineage

#: Links that one task settles at once (16 bytes each).
TASK_LINKS = 1 << 20


def _smallest_reachable(u: np.ndarray, v: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Every node of the links ``u, v`` and the smallest node it can reach over them."""
    nodes, ends = np.unique(np.concatenate([u, v]), return_inverse=True)
    a, b = ends[: len(u)], ends[len(u) :]
    root = np.arange(len(nodes))
    while len(a):
        np.minimum.at(root, np.maximum(a, b), np.minimum(a, b))
        while (root[root] != root).any():
            root = root[root]
        a, b = root[a], root[b]
        a, b = a[a != b], b[a != b]
    return nodes, nodes[root]


def _shorten(block: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Replace every ``block`` or more links of a task by one link from each node to the smallest one it reaches over them."""

    def settle(held: list[pa.RecordBatch]) -> pa.RecordBatch:
        rows = pa.Table.from_batches(held)
        node, least = _smallest_reachable(rows["u"].to_numpy(), rows["v"].to_numpy())
        linked = node != least
        return pa.record_batch([pa.array(node[linked]), pa.array(least[linked])], ["u", "v"])

    def shorten(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[pa.RecordBatch] = []
        for batch in batches:
            held.append(batch)
            if sum(map(len, held)) >= block:
                yield settle(held)
                held = []
        if held:
            yield settle(held)

    return shorten


def _by_node(edges: DataFrame) -> DataFrame:
    """``node, component`` from links of every node to the smallest one of its component."""
    least = edges.select(F.col("v").alias("node"), F.col("v").alias("component")).distinct()
    return edges.select(F.col("u").alias("node"), F.col("v").alias("component")).unionAll(least)


def connected_components(links: DataFrame, left: str, right: str, task_links: int = TASK_LINKS) -> DataFrame:
    """``node, component`` for every linked node, where ``component`` is the smallest node it can reach.

    Nodes are long integers; links with a null end don't count. Every task first shortens its own links. If no more
    than ``task_links`` are left in all, one task settles them. Otherwise links change in turns until they settle: first
    every larger neighbour of a node is linked to the smallest one, then every smaller neighbour. The distance to the
    smallest node shrinks by a constant factor each time, so long chains need few rounds. A node's neighbours are never
    gathered: only their minimum is.
    """
    u, v = F.col("u"), F.col("v")
    ends = links.select(F.col(left).cast("long").alias("u"), F.col(right).cast("long").alias("v")).where(u != v)
    edges = cut_lineage(ends.mapInArrow(_shorten(task_links), "u long, v long"))
    if edges.count() <= task_links:
        return _by_node(cut_lineage(edges.coalesce(1).mapInArrow(_shorten(task_links + 1), "u long, v long")))
    before = None
    while True:
        both = edges.unionAll(edges.select(v.alias("u"), u.alias("v")))
        least = both.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("m", "u").alias("m"))
        edges = both.join(least, "u").where(v > u).select(v.alias("u"), F.col("m").alias("v")).distinct()
        least = edges.groupBy("u").agg(F.min("v").alias("m"))
        edges = edges.join(least, "u").select(v.alias("u"), F.col("m").alias("v")).where(u != v)
        edges = cut_lineage(edges.unionAll(least.select("u", F.col("m").alias("v"))).distinct())
        now = tuple(edges.agg(F.count("*"), F.bit_xor(F.xxhash64("u", "v"))).first())
        if now == before:
            return _by_node(edges)
        before = now
