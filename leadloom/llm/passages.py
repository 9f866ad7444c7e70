"""Remove passages of words that an earlier document has too, by compacting a de Bruijn graph.

Every run of ``k`` words is an edge from the node of its first ``k - 1`` words to that of its last. Only edges that stand
in more than one place enter the graph. A node is a junction if the edges before and after it are not the same wherever it
stands; the start or end of a repeated run counts as a neighbour of its own. Between junctions, edges form paths that stand
in all their places as a whole, so a long shared passage is one path however many words it has. A path is known by a
digest of its words, read at its place in the text: equal hashes of edges and nodes alone remove nothing.

Documents are dealt into parts of neighbouring ids (:mod:`leadloom.llm.text_parts`). A part sends each edge, node and path
at most once, so a passage that a third of all documents share costs one entry for each part.
"""

from __future__ import annotations

import hashlib
from itertools import compress

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

from leadloom.llm.text_parts import in_parts
from leadloom.llm.words import chunks, mix, text_buffer, windows

WORDS = 13
NAMES = ["doc_id", "n_words", "n_removed", "kept_sha256", "text", "row"]
KINDS = [LongType(), LongType(), LongType(), StringType(), StringType()]
NO_ID = -(1 << 63)

_HALF = np.uint64(32)
_SENT = "part long, range long, keys binary, around binary"
_PATHS = "part long, path binary, first long, last long"


def _in_order(part: pa.Table) -> pa.Table:
    """Rows by id; those with the same id by text, so that every pass over a part numbers its rows alike."""
    return part.take(pc.sort_indices(part, [("doc_id", "ascending"), ("text", "ascending")], null_placement="at_start")).combine_chunks()


def _ids(part: pa.Table) -> np.ndarray:
    return pc.fill_null(part["doc_id"].cast(pa.int64()), NO_ID).to_numpy()


def _short(hashes: np.ndarray, n: int) -> np.ndarray:
    """Range number (of ``n``) and 32 more bits of each hash. Different runs that agree in them only cut paths or are told apart by their words."""
    return ((hashes >> _HALF) * np.uint64(n) >> _HALF << _HALF) | (hashes & np.uint64(0xFFFFFFFF))


def _cuts(keys: np.ndarray, n: int) -> np.ndarray:
    """Bounds of each range in sorted short keys."""
    return np.searchsorted(keys, np.arange(n + 1, dtype=np.uint64) << _HALF)


def _starts(ordered: np.ndarray) -> np.ndarray:
    """Where each run of equal values starts."""
    new = np.ones(len(ordered), dtype=bool)
    new[1:] = ordered[1:] != ordered[:-1]
    return np.flatnonzero(new)


def _blocks(number: int, keys: np.ndarray, n: int, around: np.ndarray | None = None) -> pa.Table:
    """What a part sends to each range: its sorted distinct keys, and what stands around each."""
    cuts = _cuts(keys, n)
    spans = list(zip(cuts[:-1], cuts[1:], strict=True))
    low = (keys & np.uint64(0xFFFFFFFF)).astype(np.uint32)
    sent = [[x[a:b].tobytes() for a, b in spans] if x is not None else [b""] * n for x in (low, around)]
    return pa.table([pa.array([number] * n, pa.int64()), pa.array(range(n), pa.int64()), *(pa.array(s, pa.binary()) for s in sent)], ["part", "range", "keys", "around"])


def _bits(keys: np.ndarray, answers: pa.Table, kind: int, n: int) -> np.ndarray:
    """The answered bit of each of a part's sorted distinct keys."""
    rows = answers.filter(pc.equal(answers["kind"], kind)).sort_by("range")["bits"].to_pylist()
    flags = [np.unpackbits(np.frombuffer(b, dtype=np.uint8), count=size) if b else np.zeros(size, dtype=np.uint8) for b, size in zip(rows, np.diff(_cuts(keys, n)), strict=True)]
    return np.concatenate(flags).astype(bool)


def _judge(blocks: pa.Table) -> pa.Table:
    """For the keys of one range: whether another part has the edge too (kind 0), or whether the node is a junction (kind 1)."""
    keys = [np.frombuffer(b, dtype=np.uint32) for b in blocks["keys"].to_pylist()]
    together = np.concatenate(keys)
    order = np.argsort(together, kind="stable")
    starts = _starts(together[order])
    sizes = np.diff(starts, append=len(order))
    around = np.frombuffer(b"".join(blocks["around"].to_pylist()), dtype=np.uint64)
    flags = np.zeros(len(together), dtype=bool)
    if len(around):
        least, most = (f.reduceat(around[order], starts) for f in (np.minimum, np.maximum))
        flags[order] = np.repeat((least != most) | (least == 0), sizes)
    elif len(order):
        flags[order] = np.repeat(sizes > 1, sizes)
    split = np.split(flags, np.cumsum([len(k) for k in keys])[:-1])
    packed = pa.array([np.packbits(f).tobytes() if f.any() else b"" for f in split], pa.binary())
    return pa.table([blocks["part"], blocks["range"], packed], ["part", "range", "bits"])


class _Runs:
    """The edges and nodes of a part, by the word at which they start (counted over all texts)."""

    def __init__(self, texts: pa.Array, k: int) -> None:
        edges, nodes, fits, bounds, at = [], [], [], [np.zeros(1, dtype=np.int64)], 0
        for chunk in chunks(texts):
            h, _, _, ends = chunk.word_hashes()
            for found, size in ((edges, k), (nodes, k - 1)):
                value, first, _ = windows(h, ends, size)
                found.append(np.zeros(len(h), dtype=np.uint64))
                found[-1][first] = value
                if size == k:
                    fits.append(np.zeros(len(h), dtype=bool))
                    fits[-1][first] = True
            bounds.append(ends[1:] + at)
            at += len(h)
        none = np.zeros(0, dtype=np.uint64)
        self.edges, self.nodes = np.concatenate([*edges, none]), np.concatenate([*nodes, none])
        self.fits, self.bounds = np.concatenate([*fits, none.astype(bool)]), np.concatenate(bounds)

    def repeated(self, answers: pa.Table, n: int) -> np.ndarray:
        """Whether the edge at each word stands in another place too."""
        keys, which, count = np.unique(_short(self.edges[self.fits], n), return_inverse=True, return_counts=True)
        out = np.zeros(len(self.fits), dtype=bool)
        out[self.fits] = ((count > 1) | _bits(keys, answers, 0, n))[which]
        return out


def _touched(repeated: np.ndarray) -> np.ndarray:
    """Words at which a node of the graph starts: the first or the second of a repeated edge."""
    out = repeated.copy()
    out[1:] |= repeated[:-1]
    return out


def _around(edges: np.ndarray, repeated: np.ndarray) -> np.ndarray:
    """One number for the edges before and after each node; never 0."""
    after = np.where(repeated, edges | np.uint64(1), np.uint64(0))
    before = np.concatenate([np.zeros(1, dtype=np.uint64), after[:-1]])[: len(after)]
    return mix(mix(before) + after) | np.uint64(1)


def _walk(texts: pa.Array, answers: pa.Table, n: int, k: int) -> dict[bytes, list[int]]:
    """The paths of a part by the digest of their words, each with its places one after the other: text, first word, number of words."""
    runs = _Runs(texts, k)
    repeated = runs.repeated(answers, n)
    touched = _touched(repeated)
    keys, which = np.unique(_short(runs.nodes[touched], n), return_inverse=True)
    cut = np.zeros(len(repeated), dtype=bool)
    cut[touched] = _bits(keys, answers, 1, n)[which]
    cut[1:] |= ~repeated[:-1]
    cut[:1] = True
    bounds = runs.bounds
    del runs, touched, keys, which
    on = np.flatnonzero(repeated)
    starts = np.flatnonzero(cut[on])
    first, size = on[starts], np.diff(starts, append=len(on)) + k - 1
    doc = np.searchsorted(bounds, first, side="right") - 1
    data, offsets = text_buffer(texts)
    found: dict[bytes, list[int]] = {}
    words, last = [], -1
    for d, start, length in zip(doc.tolist(), (first - bounds[doc]).tolist(), size.tolist(), strict=True):
        if d != last:
            words, last = data[offsets[d] : offsets[d + 1]].tobytes().split(), d
        digest = hashlib.blake2b(b" ".join(words[start : start + length]), digest_size=16).digest()
        found.setdefault(digest, []).extend((d, start, length))
    return found


def _answers(parts: DataFrame, n: int, k: int) -> DataFrame:
    """What each part has to know: its repeated edges (kind 0), its junctions (kind 1), and the paths that start in an earlier document, with its id (kind 2)."""

    def edges(part: pa.Table) -> pa.Table:
        runs = _Runs(part["text"], k)
        return _blocks(part["part"][0].as_py(), np.unique(_short(runs.edges[runs.fits], n)), n)

    def nodes(part: pa.Table, answers: pa.Table) -> pa.Table:
        runs = _Runs(part["text"], k)
        repeated = runs.repeated(answers, n)
        touched = _touched(repeated)
        keys, around = _short(runs.nodes[touched], n), _around(runs.edges, repeated)[touched]
        order = np.argsort(keys, kind="stable")
        keys, around = keys[order], around[order]
        starts = _starts(keys)
        if len(keys):
            least, most = (f.reduceat(around, starts) for f in (np.minimum, np.maximum))
            keys, around = keys[starts], np.where(least == most, least, np.uint64(0))
        return _blocks(part["part"][0].as_py(), keys, n, around)

    def paths(part: pa.Table, answers: pa.Table) -> pa.Table:
        part = _in_order(part)
        found, ids = _walk(part["text"], answers, n, k), _ids(part)
        # Rows are in the order of their ids, so the first place has the smallest id and the last one the largest.
        ends = [pa.array([ids[places[i]] for places in found.values()], pa.int64()) for i in (0, -3)]
        number = pa.array([part["part"][0].as_py()] * len(found), pa.int64())
        return pa.table([number, pa.array(found, pa.binary()), *ends], ["part", "path", "first", "last"])

    def judged(sent: DataFrame, kind: int) -> DataFrame:
        bits = sent.groupBy("range").applyInArrow(_judge, "part long, range long, bits binary")
        return bits.select("part", "range", F.lit(kind).alias("kind"), "bits", F.lit(None).cast("long").alias("earliest"))

    by_part = parts.groupBy("part")
    repeated = judged(by_part.applyInArrow(edges, _SENT), 0)
    junctions = judged(by_part.cogroup(repeated.groupBy("part")).applyInArrow(nodes, _SENT), 1)
    graph = repeated.unionAll(junctions)
    # A path has one short row for each part that has it, so even the most frequent one gives a small group here.
    earliest = F.min("first").over(Window.partitionBy("path")).alias("earliest")
    found = by_part.cogroup(graph.groupBy("part")).applyInArrow(paths, _PATHS).select("part", "path", "last", earliest)
    later = found.where("earliest < last").select("part", F.lit(None).cast("long").alias("range"), F.lit(2).alias("kind"), F.col("path").alias("bits"), "earliest")
    return graph.unionAll(later)


def repeated_passages(docs: DataFrame, k: int = WORDS) -> DataFrame:
    """What is left of each document without the words of ``k``-word runs that start in a document with a smaller id.

    ``docs`` has ``doc_id`` and ``text``; ``k`` is 2 or more. Returns ``doc_id, n_words, n_removed, kept_sha256`` (of the kept
    words, joined by single spaces), the kept ``text`` (as it was if nothing is removed) and ``row``, a struct of the other
    columns. Runs are judged on the texts given, not on what is left. A null text has no words and becomes empty.
    Documents with the same id don't remove each other's words. A null id counts as the smallest. An empty table gives
    an empty one.
    """
    parts, n = in_parts(docs)

    def repeats(part: pa.Table, answers: pa.Table) -> np.ndarray:
        """Places to remove. A function of its own, so that its arrays are gone before texts are built."""
        ids, found = _ids(part), _walk(part["text"], answers, n, k)
        spans = [np.zeros((0, 3), dtype=np.int64)]
        paths = answers.filter(pc.equal(answers["kind"], 2))
        for path, earliest in zip(paths["bits"].to_pylist(), paths["earliest"].to_pylist(), strict=True):
            places = np.array(found[path]).reshape(-1, 3)
            spans.append(places[ids[places[:, 0]] > earliest])
        spans = np.concatenate(spans)
        return spans[np.argsort(spans[:, 0], kind="stable")]

    def apply(part: pa.Table, answers: pa.Table) -> pa.Table:
        part = _in_order(part)
        spans = repeats(part, answers)
        of_row = np.searchsorted(spans[:, 0], np.arange(len(part) + 1))
        data, offsets = text_buffer(part["text"])
        n_words, n_removed, digests, texts = [], [], [], []
        for i in range(len(part)):
            text = data[offsets[i] : offsets[i + 1]].tobytes()
            words = text.split()
            n_words.append(len(words))
            if of_row[i] < of_row[i + 1]:
                kept = bytearray(b"\1") * len(words)
                for _, start, length in spans[of_row[i] : of_row[i + 1]].tolist():
                    kept[start : start + length] = bytes(length)
                words = list(compress(words, kept))
                text = b" ".join(words)
            n_removed.append(n_words[-1] - len(words))
            digests.append(hashlib.sha256(b" ".join(words)).hexdigest())
            texts.append(text)
        columns = [part["doc_id"], pa.array(n_words, pa.int64()), pa.array(n_removed, pa.int64()), pa.array(digests, pa.string())]
        return pa.table([*columns, pa.array(texts, pa.binary()).cast(pa.string()), part["row"]], NAMES)

    schema = StructType([*(StructField(name, kind) for name, kind in zip(NAMES, KINDS, strict=False)), parts.schema["row"]])
    return parts.groupBy("part").cogroup(_answers(parts, n, k).groupBy("part")).applyInArrow(apply, schema)


def without_repeated_passages(docs: DataFrame, k: int = WORDS) -> DataFrame:
    """``docs`` with the repeated passages cut out; documents of which nothing is left go. ``n_chars``, if there, follows the text."""
    left = repeated_passages(docs, k).where("n_removed = 0 OR n_removed < n_words")
    new = {"doc_id": F.col("doc_id"), "text": F.col("text"), "n_chars": F.length("text").cast("long")}
    return left.select(*[new.get(c, F.col(f"row.`{c}`")).alias(c) for c in docs.columns])
