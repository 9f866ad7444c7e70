"""Exact top-k search by integer inner product with an impact-ordered index.

Vectors lie in blocks. In each block every dimension has its entries ordered by quantised impact. For
a query, entries of all dimensions are added to scores in steps of descending impact; after each step the
scores have a lower and an upper bound. The search stops once few vectors can still be among the best,
which the bounds prove, and those few are scored exactly.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

BLOCK_ROWS = 4096
QUERY_ROWS = 512
#: Impacts are kept as multiples of this.
QUANTUM = 16
#: Steps from the highest impact to 0.
STEPS = 12

HITS = "query_id long, vec_id long, score long"


def integer_vectors(vectors: DataFrame, scale: float = 1024.0, keep: Sequence[str] = ()) -> DataFrame:
    """``vec_id``, the columns to ``keep`` and ``vector``: each component as ``floor(scale * x)``. Vectors that are null or hold a null or non-finite component are left out."""
    bad: Column = F.exists("embedding", lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    good = vectors.where(F.col("embedding").isNotNull() & ~F.coalesce(bad, F.lit(True)) & F.col("vec_id").isNotNull())
    return good.select("vec_id", *keep, F.transform("embedding", lambda x: F.floor(x.cast("double") * scale).cast("long")).alias("vector"))


def _matrix(block: pa.StructScalar) -> tuple[np.ndarray, np.ndarray]:
    """Ids and vectors of a block; shorter vectors end in zeros."""
    rows = block.values
    ids, lists = rows.field(0).to_numpy(zero_copy_only=False), rows.field(1)
    lengths = np.diff(lists.offsets.to_numpy())
    out = np.zeros((len(ids), max(1, lengths.max(initial=0))), dtype=np.int64)
    out[np.arange(out.shape[1]) < lengths[:, None]] = lists.flatten().to_numpy(zero_copy_only=False)
    return ids, out


class ImpactIndex:
    """The entries of a block of vectors by dimension and descending impact."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray) -> None:
        self.ids, self.vectors = ids, vectors
        self.low, self.high = vectors.min(axis=0), vectors.max(axis=0)
        # A positive query component favours high values, a negative one low values.
        self.sides = {}
        for sign, impact in ((1, vectors - self.low), (-1, self.high - vectors)):
            levels = impact // QUANTUM
            order = np.argsort(-levels, axis=0, kind="stable")
            self.sides[sign] = np.ascontiguousarray(order.T), np.ascontiguousarray(np.take_along_axis(levels, order, axis=0).T)

    def search(self, query_id: int, query: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
        """Ids and scores of the ``k`` best vectors other than the query's own, ties to smaller ids."""
        width = max(len(query), self.vectors.shape[1])
        query = np.pad(query, (0, width - len(query)))[: self.vectors.shape[1]]
        others = self.ids != query_id
        possible = np.flatnonzero(others)
        weights = np.abs(query)
        used = np.flatnonzero(weights)
        peaks = weights * (self.high - self.low)
        if len(possible) > 4 * k and len(used):
            slack = int((weights * (QUANTUM - 1)).sum())
            score, seen = np.zeros(len(self.ids)), np.zeros(len(self.ids), dtype=np.int64)
            done = np.zeros(len(weights), dtype=np.int64)
            for step in range(STEPS - 1, 0, -1):
                least = peaks.max() * step / STEPS
                at, add = [], []
                for d in used[peaks[used] >= least]:
                    order, levels = (x[d] for x in self.sides[1 if query[d] > 0 else -1])
                    # Entries from done[d] to `end` have an impact of `least` or more.
                    end = int(np.searchsorted(-levels, -np.ceil(least / (weights[d] * QUANTUM)), side="right"))
                    if end > done[d]:
                        at.append(order[done[d] : end])
                        add.append(levels[done[d] : end] * (weights[d] * QUANTUM))
                        done[d] = end
                if not at:
                    continue
                at = np.concatenate(at)
                score += np.bincount(at, np.concatenate(add), len(score))
                seen += np.bincount(at, minlength=len(seen))
                # What was not added yet is below `least` (and quantised by less than a quantum) in each dimension.
                rest = np.minimum(peaks, least).sum() + slack
                top = score + rest - seen * least
                worst = np.partition(score[others], -k)[-k]
                possible = np.flatnonzero(others & (top >= worst))
                if len(possible) <= 8 * k:
                    break
        exact = self.vectors[possible] @ query
        best = np.lexsort((self.ids[possible], -exact))[:k]
        return self.ids[possible][best], exact[best]


def top_k(vectors: DataFrame, queries: DataFrame, k: int = 10) -> DataFrame:
    """For each query the ``k`` vectors with the highest inner product: ``query_id, rank, vec_id, score``.

    Both tables have ``vec_id`` and ``vector`` (array of long; shorter ones end in zeros). A vector with the
    query's id is no candidate. Ties go to the smaller id; fewer than ``k`` candidates give fewer rows. Each block of
    queries meets each block of vectors once; repeated rows are candidates each.
    """
    n = {name: max(1, -(-df.count() // size)) for name, df, size in (("v", vectors, BLOCK_ROWS), ("q", queries, QUERY_ROWS))}

    def blocks(df: DataFrame, name: str) -> DataFrame:
        dealt = df.select(F.struct("vec_id", "vector").alias("row"), F.pmod(F.xxhash64("vec_id"), F.lit(n[name])).alias(f"{name}_block"))
        return dealt.groupBy(f"{name}_block").agg(F.collect_list("row").alias(name))

    meetings = blocks(vectors, "v").withColumn("q_block", F.explode(F.sequence(F.lit(0), F.lit(n["q"] - 1)).cast("array<long>")))
    meetings = meetings.join(blocks(queries, "q"), "q_block").select("v", "q")

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for v, q in zip(batch.column(0), batch.column(1), strict=True):
                index = ImpactIndex(*_matrix(v))
                found = [(query_id, *index.search(query_id, query, k)) for query_id, query in zip(*_matrix(q), strict=True)]
                sizes = [len(ids) for _, ids, _ in found]
                columns = [np.repeat([f[0] for f in found], sizes), np.concatenate([f[1] for f in found]), np.concatenate([f[2] for f in found])]
                yield pa.record_batch([pa.array(c, pa.int64()) for c in columns], ["query_id", "vec_id", "score"])

    hits = meetings.mapInArrow(search, HITS)
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return hits.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
