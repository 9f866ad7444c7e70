"""Find near copies of texts with a forest of sorted MinHash signatures.

A document's set of word shingles gives a signature of byte-sized minima. Each tree of the forest is the list of
all signatures, sorted after reordering their bytes, so that similar documents share long prefixes and stand
together at whatever depth their region needs. Neighbours are candidates, and so is every member of a crowded region
with the region's most typical ones. Candidates whose signatures agree enough are then compared on their full sets.

Where even the last neighbour looked at is still much alike, others may stand behind it. Documents of such regions are joined
once more, exactly, on their rarest shingles.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from leadloom.llm.words import Chunk, chunks, mix, prefix_hash, span_hash, windows
from leadloom.operators.graph import connected_components
from leadloom.session import cut_lineage, stored_copy

MINIMA = 64
#: Neighbours on each side that are candidates.
REACH = 4
#: A document is in a crowd if even the neighbour this far away has this share of equal minima.
CROWD_REACH = 12
CROWDED = 0.35
#: Counters that tell rare shingles from frequent ones, however many there are.
COUNTERS = 1 << 20
#: Rows of a sorted list looked at together.
LIST_ROWS = 200_000
#: Chance to miss a pair that is just similar enough, were it alone.
MISSED = 0.0005
#: Groups that the members of a component are dealt into when they take up its first document.
_SALTS = 32

_rng = np.random.default_rng(7)
_FACTORS = _rng.integers(0, 1 << 31, MINIMA, dtype=np.uint32) * np.uint32(2) + np.uint32(1)
_MASKS = _rng.integers(0, 1 << 32, MINIMA, dtype=np.uint32)


def shingles(chunk: Chunk, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all runs of ``k`` words, ASCII letters in lower case, and bounds by document. A shorter text is one run."""
    hashes, _, _, bounds = chunk.word_hashes(lower=True)
    runs, _, doc = windows(hashes, bounds, k)
    sizes = np.diff(bounds)
    short = np.flatnonzero((sizes > 0) & (sizes < k))
    if len(short):
        at = np.searchsorted(doc, short)
        runs = np.insert(runs, at, span_hash(prefix_hash(hashes), bounds[short], bounds[short + 1]))
        doc = np.insert(doc, at, short)
    return runs, np.searchsorted(doc, np.arange(len(chunk) + 1))


def _signatures(k: int):
    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            n, sums, xors = (np.zeros(len(batch), dtype=np.int64) for _ in range(3))
            signature = np.zeros((len(batch), MINIMA), dtype=np.uint8)
            for chunk in chunks(batch.column(1)):
                runs, bounds = shingles(chunk, k)
                full = np.flatnonzero(np.diff(bounds))
                if not len(full):
                    continue
                rows, starts, small = chunk.first + full, bounds[full], (runs >> np.uint64(32)).astype(np.uint32)
                for i in range(MINIMA):
                    least = np.minimum.reduceat((small ^ _MASKS[i]) * _FACTORS[i], starts)
                    signature[rows, i] = (least * np.uint32(0x9E3779B1)) >> np.uint32(24)
                for row, a, b in zip(rows, starts, bounds[full + 1], strict=True):
                    distinct = np.unique(runs[a:b])
                    n[row] = len(distinct)
                    sums[row] = distinct.sum().view(np.int64)
                    xors[row] = np.bitwise_xor.reduce(mix(distinct)).view(np.int64)
            packed = pa.array([s.tobytes() for s in signature], pa.binary())
            columns = [batch.column(0), batch.column(2), pa.array(n), pa.array(sums), pa.array(xors), packed]
            yield pa.record_batch(columns, ["row", "doc_id", "n_shingles", "set_sum", "set_xor", "signature"])

    return sign


def _full_sets(k: int):
    def collect(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sets = []
            for chunk in chunks(batch.column(1)):
                runs, bounds = shingles(chunk, k)
                for a, b in zip(bounds[:-1], bounds[1:], strict=True):
                    # Six bytes of each hash are enough to tell the shingles of two documents apart.
                    sets.append(np.unique(runs[a:b]).view(np.uint8).reshape(-1, 8)[:, 2:].tobytes())
            yield pa.record_batch([batch.column(0), pa.array(sets, pa.binary())], ["doc_id", "set"])

    return collect


def _unpack(blob: bytes) -> np.ndarray:
    out = np.zeros((len(blob) // 6, 8), dtype=np.uint8)
    out[:, 2:] = np.frombuffer(blob, dtype=np.uint8).reshape(-1, 6)
    return out.view(np.uint64).ravel()


def n_trees(n_docs: int, similarity: float) -> int:
    """Trees needed so that a pair of this similarity stands together in one: more for longer lists, whose neighbours share longer prefixes."""
    depth = math.log(max(n_docs, 2)) / math.log(20)
    return max(8, math.ceil(math.log(MISSED) / math.log(1 - similarity**depth)))


def _candidates(signatures: DataFrame, trees: int, similarity: float) -> DataFrame:
    """``a, b, near`` of documents ``a < b`` that may be similar enough; ``near`` are next neighbours and pairs with a typical member.

    A document in a crowd has a row with itself.
    """
    orders = [np.random.default_rng(t).permutation(MINIMA) for t in range(trees)]
    # An estimate from 64 minima is this far below the true similarity once in some ten thousand pairs.
    enough = math.floor(MINIMA * similarity - 3.7 * math.sqrt(MINIMA * similarity * (1 - similarity)))
    related = enough * 2 // 3

    def plant(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            whole = np.frombuffer(b"".join(batch.column(1).to_pylist()), dtype=np.uint8).reshape(-1, MINIMA)
            for tree, order in enumerate(orders):
                keys = pa.array([x.tobytes() for x in whole[:, order]], pa.binary())
                yield pa.record_batch([pa.array(np.full(len(batch), tree, dtype=np.int32)), keys, batch.column(0)], ["tree", "key", "doc_id"])

    def pairs(tree: np.ndarray, keys: np.ndarray, ids: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        left, right, near = [], [], []
        for step in range(1, REACH + 1):
            alike = (keys[step:] == keys[:-step]).sum(axis=1)
            found = np.flatnonzero((alike >= enough) & (tree[step:] == tree[:-step]))
            left.append(ids[found])
            right.append(ids[found + step])
            near.append(np.full(len(found), step == 1))
            if step == 1:
                breaks = np.flatnonzero((alike < related) | (tree[1:] != tree[:-1])) + 1
        far = np.flatnonzero(((keys[CROWD_REACH:] == keys[:-CROWD_REACH]).sum(axis=1) >= CROWDED * MINIMA) & (tree[CROWD_REACH:] == tree[:-CROWD_REACH]))
        crowd = np.unique(np.concatenate([ids[far], ids[far + CROWD_REACH]]))
        left.append(crowd)
        right.append(crowd)
        near.append(np.full(len(crowd), False))
        edges = np.concatenate([[0], breaks, [len(ids)]]).astype(int)
        for a, b in zip(edges[:-1], edges[1:], strict=True):
            if b - a > REACH + 1:
                region = keys[a:b]
                counts = np.bincount((region + np.arange(MINIMA) * 256).ravel(), minlength=MINIMA * 256).reshape(MINIMA, 256)
                typical = np.argsort(-(region == counts.argmax(axis=1)).sum(axis=1), kind="stable")[:3]
                for hub in typical:
                    found = a + np.flatnonzero((region == region[hub]).sum(axis=1) >= enough)
                    left.append(np.full(len(found), ids[a + hub]))
                    right.append(ids[found])
                    near.append(np.full(len(found), True))
        return np.concatenate(left), np.concatenate(right), np.concatenate(near)

    def meet(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[pa.RecordBatch] = []

        def look() -> pa.RecordBatch:
            rows = pa.Table.from_batches(held)
            keys = np.frombuffer(b"".join(rows["key"].to_pylist()), dtype=np.uint8).reshape(-1, MINIMA)
            a, b, near = pairs(rows["tree"].to_numpy(), keys, rows["doc_id"].to_numpy())
            both = np.unique(np.stack([np.minimum(a, b), np.maximum(a, b), near], axis=1), axis=0)
            return pa.record_batch([pa.array(both[:, 0]), pa.array(both[:, 1]), pa.array(both[:, 2] > 0)], ["a", "b", "near"])

        for batch in batches:
            held.append(batch)
            if sum(map(len, held)) >= LIST_ROWS:
                yield look()
                held = [held[-1][-CROWD_REACH:]]
        if held:
            yield look()

    planted = signatures.select("doc_id", "signature").mapInArrow(plant, "tree int, key binary, doc_id long")
    ordered = planted.repartitionByRange("tree", "key", "doc_id").sortWithinPartitions("tree", "key", "doc_id")
    return ordered.mapInArrow(meet, "a long, b long, near boolean").groupBy("a", "b").agg(F.max("near").alias("near"))


def _shingle_counts(sets: DataFrame) -> np.ndarray:
    """How many documents have a shingle of each counter."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(COUNTERS, dtype=np.uint32)
        for batch in batches:
            for blob in batch.column(0):
                np.add.at(total, _counter(_unpack(blob.as_py())), 1)
        used = np.flatnonzero(total)
        yield pa.record_batch([pa.array(used), pa.array(total[used].astype(np.int64))], ["counter", "n"])

    found = sets.select("set").mapInArrow(count, "counter long, n long").groupBy("counter").agg(F.sum("n").alias("n")).toArrow()
    out = np.zeros(COUNTERS, dtype=np.uint32)
    out[found["counter"].to_numpy()] = np.minimum(found["n"].to_numpy(), (1 << 32) - 1)
    return out


def _counter(shingle: np.ndarray) -> np.ndarray:
    return (mix(shingle) % np.uint64(COUNTERS)).astype(np.int64)


def _crowded_pairs(sets: DataFrame, percent: int) -> DataFrame:
    """``a, b`` of documents in different components, and these, that may be similar enough; no such pair is left out.

    ``sets``: ``doc_id, component, set``. Shingles are ordered from rare to frequent. Two similar sets share one among the first
    of both: a fifth of the larger set and a ninth of the smaller one, at 80 percent. What stands behind the shared shingle bounds the overlap.
    """
    counts = _shingle_counts(sets)

    def heads(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out: list[list[np.ndarray]] = [[] for _ in range(6)]
            for doc_id, component, blob in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                shingle = _unpack(blob)
                n = len(shingle)
                often = counts[_counter(shingle)]
                order = np.lexsort((shingle, often))[: n - -(-percent * n // 100) + 1]
                as_smaller = n - -(-2 * percent * n // (100 + percent)) + 1
                at = np.flatnonzero(often[order] > 1)  # what only one document has is never shared
                row = (shingle[order[at]].view(np.int64), np.full(len(at), doc_id), np.full(len(at), component), np.full(len(at), n), n - at, at < as_smaller)
                for column, values in zip(out, row, strict=True):
                    column.append(values)
            yield pa.record_batch([pa.array(np.concatenate(c)) for c in out], ["shingle", "doc_id", "component", "size", "rest", "first"])

    rows = cut_lineage(sets.select("doc_id", "component", "set").mapInArrow(heads, "shingle long, doc_id long, component long, size long, rest long, first boolean"))
    held = rows.groupBy("shingle", "component").agg(F.count("*").alias("n"), F.max("first").alias("first"))
    # Documents of one component need no comparison: a shingle's largest component only meets the others.
    held = held.groupBy("shingle").agg(F.max_by("component", F.struct("n", "component")).alias("largest"), F.count("*").alias("components"), F.max("first").alias("first"))
    rows = rows.join(held.where("components > 1 AND first").select("shingle", "largest"), "shingle")
    x, y = rows.where("component <> largest").alias("x"), rows.alias("y")
    smaller_first = F.expr("CASE WHEN (x.size, x.doc_id) < (y.size, y.doc_id) THEN x.first ELSE y.first END")
    enough = F.expr(f"least(x.rest, y.rest) * {100 + percent} >= {percent} * (x.size + y.size)")
    close = F.expr(f"100 * least(x.size, y.size) >= {percent} * greatest(x.size, y.size)")
    met = x.join(y, (F.col("x.shingle") == F.col("y.shingle")) & (F.col("x.component") != F.col("y.component")) & smaller_first & close & enough)
    swap = F.col("x.doc_id") > F.col("y.doc_id")
    pairs = [F.when(swap, F.col(f"{p}.{c}")).otherwise(F.col(f"{q}.{c}")).alias(name) for c, names in (("doc_id", "ab"), ("component", ("component_a", "component_b"))) for name, p, q in ((names[0], "y", "x"), (names[1], "x", "y"))]
    return met.select(*pairs).distinct()


def similar_pairs(docs: DataFrame, signatures: DataFrame, k: int, percent: int) -> DataFrame:
    """Links ``a, b`` between documents of ``signatures`` whose full shingle sets are similar enough.

    ``doc_id`` must tell all rows of ``docs`` apart. The nearest candidates are compared first. Of the others, those that these links already connect
    can't change a component and need no comparison.
    """
    trees = n_trees(signatures.count(), percent / 100)
    pairs = cut_lineage(_candidates(signatures, trees, percent / 100))
    wanted = pairs.select(F.explode(F.array("a", "b")).alias("doc_id"), (F.col("a") == F.col("b")).alias("crowded")).groupBy("doc_id").agg(F.max("crowded").alias("crowded"))
    sets = docs.select("doc_id", "text").join(wanted.select("doc_id"), "doc_id", "left_semi").mapInArrow(_full_sets(k), "doc_id long, set binary")
    sets = stored_copy(sets, "shingle-sets")
    left, right = (sets.select(F.col("doc_id").alias(c), F.col("set").alias(f"set_{c}")) for c in "ab")

    def confirm(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            linked = []
            for a, b in zip(batch["set_a"], batch["set_b"], strict=True):
                x, y = _unpack(a.as_py()), _unpack(b.as_py())
                both = len(np.intersect1d(x, y, assume_unique=True))
                linked.append(100 * both >= percent * (len(x) + len(y) - both))
            yield batch.select(["a", "b"]).filter(pa.array(linked, pa.bool_()))

    def compare(some: DataFrame) -> DataFrame:
        return some.join(left, "a").join(right, "b").select("a", "b", "set_a", "set_b").mapInArrow(confirm, "a long, b long")

    first = cut_lineage(compare(pairs.where("near AND a < b")))
    known = connected_components(first, "a", "b")
    of_a, of_b = (known.select(F.col("node").alias(c), F.col("component").alias(f"component_{c}")) for c in "ab")
    others = pairs.where("NOT near AND a < b").join(of_a, "a", "left").join(of_b, "b", "left")
    others = others.select("a", "b", F.coalesce("component_a", "a").alias("component_a"), F.coalesce("component_b", "b").alias("component_b")).where("component_a <> component_b")
    crowded = sets.join(wanted.where("crowded").select("doc_id"), "doc_id").join(known, F.col("doc_id") == F.col("node"), "left")
    crowded = crowded.select("doc_id", F.coalesce("component", "doc_id").alias("component"), "set")
    others = cut_lineage(others.unionByName(_crowded_pairs(crowded, percent)).distinct())
    # One pair for each two components comes first: where it is linked, no other pair of them matters.
    sides = F.least("component_a", "component_b").alias("s"), F.greatest("component_a", "component_b").alias("t")
    chosen = others.groupBy(*sides).agg(F.min(F.struct(F.xxhash64("a", "b"), "a", "b")).alias("pair"))
    second = cut_lineage(compare(chosen.select("pair.a", "pair.b")))
    joined = connected_components(others.join(second, ["a", "b"]), "component_a", "component_b")
    of_a, of_b = (joined.select(F.col("node").alias(f"component_{c}"), F.col("component").alias(f"joined_{c}")) for c in "ab")
    rest = others.join(of_a, "component_a", "left").join(of_b, "component_b", "left")
    rest = rest.where(F.coalesce("joined_a", "component_a") != F.coalesce("joined_b", "component_b")).join(second, ["a", "b"], "left_anti")
    # Stored, so that a task which reads the links runs no second Python worker for these comparisons.
    return first.unionAll(second).unionAll(cut_lineage(compare(rest.select("a", "b"))))


def _numbered(docs: DataFrame) -> DataFrame:
    """``row, doc`` (struct of the input row), stored so that every later reading finds the same numbers."""
    return stored_copy(docs.select(F.monotonically_increasing_id().alias("row"), F.struct("*").alias("doc")), "numbered-documents")


def _group_rows(numbered: DataFrame, k: int, percent: int) -> DataFrame:
    """The result of :func:`group_near_copies` with the number of each ``row``."""
    rows = numbered.select("row", "doc.text", "doc.doc_id")
    signed = cut_lineage(rows.mapInArrow(_signatures(k), "row long, doc_id long, n_shingles long, set_sum long, set_xor long, signature binary"))
    same = ["n_shingles", "set_sum", "set_xor"]
    # Documents with equal sets are linked through the first of them; only that one is compared with others.
    firsts = signed.where("n_shingles > 0").groupBy(*same).agg(F.min(F.struct(F.isnull("doc_id").alias("no_id"), "doc_id", "row", "signature")).alias("first"))
    firsts = cut_lineage(firsts.select(*same, "first.doc_id", "first.row", "first.signature"))
    links = similar_pairs(rows.select(F.col("row").alias("doc_id"), "text"), firsts.select(F.col("row").alias("doc_id"), "signature"), k, percent)
    linked = cut_lineage(connected_components(links, "a", "b").join(firsts.drop("signature"), F.col("node") == F.col("row")))
    heads = linked.groupBy("component").agg(F.min(F.struct(F.isnull("doc_id").alias("no_id"), "doc_id", *same, "row")).alias("head"))
    heads = heads.withColumn("salt", F.explode(F.sequence(F.lit(0), F.lit(_SALTS - 1))))
    heads = linked.withColumn("salt", (F.col("node") % _SALTS).cast("int")).join(heads, ["component", "salt"]).select("node", "head")
    grouped = firsts.join(heads, F.col("row") == F.col("node"), "left")
    grouped = grouped.select(*same, F.when(F.isnull("head"), F.struct("doc_id", "row")).otherwise(F.struct("head.doc_id", "head.row")).alias("head"))
    found = signed.drop("signature").join(grouped, same, "left")
    component = F.when(F.isnull("head"), F.col("doc_id")).otherwise(F.col("head.doc_id"))
    return found.select("row", "doc_id", "n_shingles", component.alias("component_id"), (F.isnull("head") | F.equal_null("row", "head.row")).alias("kept"))


def group_near_copies(docs: DataFrame, k: int = 5, percent: int = 80) -> DataFrame:
    """Group documents whose sets of ``k``-word shingles overlap by ``percent`` or more of their union.

    ``docs`` has ``doc_id`` and ``text``. Returns ``doc_id, n_shingles, component_id, kept`` for each row:
    ``component_id`` is the smallest id that can be reached over links, and exactly one row of a group is ``kept``,
    which has that id. Case of ASCII letters doesn't matter. A text shorter than ``k`` words is one shingle; a null or
    blank one has none and is linked with nothing. Rows without an id are documents like others, after those with one;
    a group of such rows only has no ``component_id``. Repeated rows are copies of each other.
    """
    return _group_rows(_numbered(docs.select("doc_id", "text")), k, percent).drop("row")


def without_near_copies(docs: DataFrame, k: int = 5, percent: int = 80) -> DataFrame:
    """One row of each group of near copies in ``docs``, the first, and all rows that are alone."""
    numbered = _numbered(docs)
    return numbered.join(_group_rows(numbered, k, percent).where("kept").select("row"), "row", "left_semi").select("doc.*")
