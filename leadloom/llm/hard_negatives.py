"""Hard negatives for contrastive training: vectors of another label that score close to, but below, an anchor's positives.

Vectors get one more component, so that all have the same norm; a higher inner product then means a smaller angle. Blocks
of them become cover trees: a node stands for a point and covers all points below it within an angle, which is at
most half its parent's. The angle bounds the inner product with everything below a node from both sides. A search
goes down the most promising node first, skips nodes outside all wanted score windows or below what it has, and scores
the leaves, which are single points, exactly.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from leadloom.session import stored_copy

BLOCK_ROWS = 4096
ANCHOR_ROWS = 128
#: Trees that one task searches for a block of anchors.
TREES_AT_ONCE = 16
#: A node with no more points than this has them as leaves.
BUCKET = 16

_NODE = np.dtype([("point", np.int64), ("first", np.int64), ("end", np.int64), ("angle", np.float64)])
_TREE = "ids binary, labels binary, vectors binary, nodes binary"
_HITS = "row long, window int, id long, score long"


def padded(lists: pa.ListArray) -> np.ndarray:
    """Vectors as a matrix; shorter ones end in zeros."""
    lengths = pc.list_value_length(lists).to_numpy(zero_copy_only=False)
    out = np.zeros((len(lists), max(1, lengths.max(initial=0))), dtype=np.int64)
    out[np.arange(out.shape[1]) < lengths[:, None]] = lists.flatten().to_numpy(zero_copy_only=False)
    return out


def _angles(points: np.ndarray, centre: np.ndarray) -> np.ndarray:
    return np.arccos(np.clip(points @ centre, -1, 1))


def _cover(points: np.ndarray, members: np.ndarray, centre: int, angle: float) -> Iterator[tuple[int, np.ndarray]]:
    """Deal members to centres within ``angle`` of them; each new centre is the point farthest from all earlier ones."""
    held, left = points[members], np.ones(len(members), dtype=bool)
    nearest = np.full(len(members), -np.inf)  # cosine of the angle to the nearest centre
    while True:
        cosines = held @ points[centre]
        near = left & ((cosines >= np.cos(angle)) | (members == centre))
        yield centre, members[near]
        left &= ~near
        n = np.count_nonzero(left)
        if not n:
            return
        nearest = np.maximum(nearest, cosines)
        if 2 * n < len(members):
            held, members, nearest, left = held[left], members[left], nearest[left], np.ones(n, dtype=bool)
        centre = int(members[np.argmin(np.where(left, nearest, np.inf))])


def cover_nodes(vectors: np.ndarray) -> np.ndarray:
    """The nodes of a cover tree, the root first; a node's children are those from ``first`` to ``end``, a leaf has none."""
    norms = np.sqrt((vectors.astype(np.float64) ** 2).sum(axis=1))
    most = norms.max() or 1.0
    points = np.column_stack([vectors, np.sqrt(np.maximum(most**2 - norms**2, 0))]) / most
    todo, nodes = [(0, np.arange(len(vectors)))], []
    while len(nodes) < len(todo):
        centre, members = todo[len(nodes)]
        first, reach = len(todo), float(_angles(points[members], points[centre]).max())
        if len(members) > BUCKET and reach > 1e-6:
            todo += _cover(points, members, centre, reach / 2)
        elif len(members) > 1:
            todo += [(int(m), np.array([m])) for m in members]
        nodes.append((centre, first, len(todo), reach))
    return np.array(nodes, dtype=_NODE)


class Search:
    """The best of each score window of one anchor, over all trees that it meets."""

    def __init__(self, anchor: dict, query: np.ndarray, k: int, same_label: bool) -> None:
        self.id, self.label, self.same_label, self.k = anchor["vec_id"], anchor["label"], same_label, k
        self.query, self.norm = query, float(np.linalg.norm(query.astype(np.float64)))
        self.low, self.high = np.array(anchor["low"], dtype=np.float64), np.array(anchor["high"], dtype=np.float64)
        self.best = [(np.zeros(0, dtype=np.int64), np.zeros(0, dtype=np.int64)) for _ in self.low]

    def add(self, ids: np.ndarray, labels: np.ndarray, scores: np.ndarray) -> None:
        """Take leaves into account; a full window's floor rises to its last score."""
        if scores.max(initial=-np.inf) < self.low.min():
            return
        for w in range(len(self.best)):
            at = np.flatnonzero((scores >= self.low[w]) & (scores <= self.high[w]))
            at = at[((labels[at] == self.label) == self.same_label) & (ids[at] != self.id)]
            if not len(at):
                continue
            if len(at) > 4 * self.k:
                at = at[scores[at] >= np.partition(scores[at], -self.k)[-self.k]]
            new_ids, new_scores = np.concatenate([self.best[w][0], ids[at]]), np.concatenate([self.best[w][1], scores[at].astype(np.int64)])
            order = np.lexsort((new_ids, -new_scores))[: self.k]
            self.best[w] = new_ids[order], new_scores[order]
            if len(order) == self.k:
                self.low[w] = max(self.low[w], new_scores[order[-1]])


class CoverTree:
    """A block of labelled vectors as a tree that is searched by inner product."""

    def __init__(self, ids: np.ndarray, labels: np.ndarray, vectors: np.ndarray, nodes: np.ndarray) -> None:
        self.nodes, self.inner = nodes, np.flatnonzero(nodes["first"] < nodes["end"])
        self.inner_before = np.searchsorted(self.inner, np.arange(len(nodes) + 1)).tolist()
        self.ids, self.labels, self.vectors = ids[nodes["point"]], labels[nodes["point"]], vectors[nodes["point"]]
        self.norm = float(np.sqrt((vectors.astype(np.float64) ** 2).sum(axis=1)).max())

    def search(self, searches: list[Search], queries: np.ndarray) -> None:
        """Let every search find its leaves; ``queries`` has their vectors."""
        width = min(queries.shape[1], self.vectors.shape[1])
        vectors, queries = self.vectors[:, :width], queries[:, :width]
        if self.norm * max(s.norm for s in searches) < 2**52:  # then sums of doubles are exact
            vectors, queries = vectors.astype(np.float64), queries.astype(np.float64)
        # Every search sees the root and its children, so these are scored together.
        top = queries @ vectors[: max(1, self.nodes["end"][0])].T
        for search, query, scores in zip(searches, queries, top, strict=True):
            if len(self.nodes) == 1:
                search.add(self.ids, self.labels, scores)
            else:
                self._descend(search, vectors, query, scores[1:])

    def _descend(self, search: Search, vectors: np.ndarray, query: np.ndarray, scores: np.ndarray) -> None:
        radius = self.norm * search.norm
        slack = 1e-6 * radius + 1e-6
        first, end = 1, len(scores) + 1
        heap: list[tuple[float, int]] = []
        while True:
            if not self.inner_before[end] - self.inner_before[first]:
                search.add(self.ids[first:end], self.labels[first:end], scores)
            else:
                inner = self.inner[self.inner_before[first] : self.inner_before[end]]
                at = scores[inner - first].astype(np.float64)
                leaves = np.ones(len(scores), dtype=bool)
                leaves[inner - first] = False
                search.add(self.ids[first:end][leaves], self.labels[first:end][leaves], scores[leaves])
                angle, reach = np.arccos(np.clip(at / (radius or 1.0), -1, 1)), self.nodes["angle"][inner]
                most = radius * np.cos(np.maximum(angle - reach, 0)) + slack
                least = radius * np.cos(np.minimum(angle + reach, np.pi)) - slack
                useful = ((most[:, None] >= search.low) & (least[:, None] <= search.high)).any(axis=1)
                for bound, node in zip(most[useful].tolist(), inner[useful].tolist(), strict=True):
                    heapq.heappush(heap, (-bound, node))
            if not heap or -heap[0][0] < search.low.min():
                return
            node = heapq.heappop(heap)[1]
            first, end = int(self.nodes["first"][node]), int(self.nodes["end"][node])
            scores = vectors[first:end] @ query


def build_trees(vectors: DataFrame) -> DataFrame:
    """Cover trees over blocks of ``vec_id, label, vector``, one row each."""
    n = max(1, -(-vectors.count() // BLOCK_ROWS))

    def trees(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, len(batch), BLOCK_ROWS):
                block = batch.slice(start, BLOCK_ROWS)
                matrix = padded(block.column("vector"))
                parts = [block.column("vec_id").to_numpy(), block.column("label").to_numpy(), matrix, cover_nodes(matrix)]
                yield pa.record_batch([pa.array([p.tobytes()], pa.binary()) for p in parts], ["ids", "labels", "vectors", "nodes"])

    return stored_copy(vectors.select("vec_id", "label", "vector").repartition(n).mapInArrow(trees, _TREE).withColumn("tree", F.monotonically_increasing_id()), "cover-trees")


def search_trees(trees: DataFrame, anchors: DataFrame, k: int, same_label: bool) -> DataFrame:
    """``row, window, id, score``: for each score window of each anchor the best ``k`` vectors of all trees.

    ``anchors``: ``row, vec_id, label, vector, low, high``, the last two with the bounds of the windows. A block of anchors
    meets every tree, some trees in each task, and takes along what it has found.
    """
    n_blocks, n_trees = max(1, -(-anchors.count() // ANCHOR_ROWS)), trees.count()
    blocks = anchors.groupBy(F.pmod("row", F.lit(n_blocks)).alias("block")).agg(F.collect_list(F.struct("vec_id", "label", "vector", "low", "high", "row")).alias("anchors"))
    dealt = trees.withColumn("run", F.pmod(F.xxhash64("tree"), F.lit(-(-n_trees // TREES_AT_ONCE)))).withColumn("block", F.explode(F.sequence(F.lit(0), F.lit(n_blocks - 1)).cast("array<long>")))
    meetings = dealt.join(blocks, "block").repartition(max(1, n_blocks * -(-n_trees // TREES_AT_ONCE)), "block", "run")

    def search(met: pa.Table) -> pa.Table:
        rows = met["anchors"][0]
        queries = padded(rows.values.field("vector"))
        searches = [Search(anchor, query, k, same_label) for anchor, query in zip(rows.as_py(), queries, strict=True)]
        for parts in zip(*[met[c] for c in ("ids", "labels", "vectors", "nodes")], strict=True):
            ids, labels, vectors = (np.frombuffer(x.as_buffer(), dtype=np.int64) for x in parts[:3])
            CoverTree(ids, labels, vectors.reshape(len(ids), -1), np.frombuffer(parts[3].as_buffer(), dtype=_NODE)).search(searches, queries)
        found = [(a["row"].as_py(), w, ids, scores) for a, s in zip(rows, searches, strict=True) for w, (ids, scores) in enumerate(s.best)]
        sizes = [len(f[2]) for f in found]
        columns = [np.repeat([f[i] for f in found], sizes) for i in (0, 1)] + [np.concatenate([f[i] for f in found]) for i in (2, 3)]
        return pa.table([pa.array(c, t) for c, t in zip(columns, (pa.int64(), pa.int32(), pa.int64(), pa.int64()), strict=True)], names=["row", "window", "id", "score"])

    hits = meetings.select("block", "run", "ids", "labels", "vectors", "nodes", "anchors").groupBy("block", "run").applyInArrow(search, _HITS)
    rank = F.row_number().over(Window.partitionBy("row", "window").orderBy(F.desc("score"), "id"))
    return hits.withColumn("rank", rank).where(F.col("rank") <= k)


def mine_hard_negatives(vectors: DataFrame, anchors: DataFrame, n_positives: int = 5, n_negatives: int = 3, low_percent: int = 50, high_percent: int = 95) -> DataFrame:
    """For each anchor and each of its best ``n_positives`` of the same label, the best ``n_negatives`` of other labels in a score window.

    Both tables have ``vec_id`` and ``label`` (long) and ``vector`` (array of long; shorter ones end in zeros), without nulls; other columns are not read. The
    window reaches from ``low_percent`` to ``high_percent`` of the positive's score, bounds included; a negative score has none. Rows with
    the anchor's id are no candidates. Ties go to smaller ids. Repeated vectors are candidates each, and repeated anchors have results each.
    An anchor without positives, or a positive without negatives, gives no rows, and so do empty tables.
    Returns ``anchor_id, positive_id, rank, negative_id, positive_score, negative_score``.
    """
    trees = build_trees(vectors)
    anchors = stored_copy(anchors.select("vec_id", "label", "vector").withColumn("row", F.monotonically_increasing_id()), "anchors")
    anything = 1 << 62
    open_window = anchors.withColumn("low", F.array(F.lit(-anything))).withColumn("high", F.array(F.lit(anything)))
    positives = search_trees(trees, open_window, n_positives, same_label=True)
    positives = positives.groupBy("row").agg(F.array_sort(F.collect_list(F.struct("rank", "id", "score"))).alias("positives"))
    ranked = stored_copy(anchors.join(positives, "row"), "positives")
    # Whole scores s with low * p <= 100 * s <= high * p.
    low = F.transform("positives", lambda p: -F.floor(-p["score"] * low_percent / 100))
    high = F.transform("positives", lambda p: F.floor(p["score"] * high_percent / 100))
    negatives = search_trees(trees, ranked.withColumn("low", low).withColumn("high", high), n_negatives, same_label=False)
    positive = F.get("positives", F.col("window"))
    return negatives.join(ranked.select("row", "vec_id", "positives"), "row").select(
        F.col("vec_id").alias("anchor_id"), positive["id"].alias("positive_id"), "rank", F.col("id").alias("negative_id"), positive["score"].alias("positive_score"), F.col("score").alias("negative_score")
    )
