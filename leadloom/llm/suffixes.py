"""Remove every passage of ``LENGTH`` bytes that occurs more than once in a corpus, with suffix arrays.

Sorting all suffixes of a corpus is too much for one task and, for repeated passages, not needed. Every string of
LENGTH bytes has one anchor: the place in it with the smallest hash, taken among the places whose suffix is smaller than
its successor. Equal strings have equal anchors, so only text around anchors that occur twice is looked at. There the
suffixes are sorted in two stages: those that start at anchors directly, those before them by induction,
a bucket scan for each step to the left. Strings that occur twice are where neighbours share LENGTH bytes.

An anchor at the edge of a passage that very many documents share has other text around it in each of them. Such text isn't
gathered in one place: the strings around anchors of many parts are compared by their hashes, spread over all ranges.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from leadloom.llm.text_parts import by_id, flags_of, in_parts, shared_keys
from leadloom.llm.words import BYTE_CODES, chunks, prefix_hash, span_hash, text_buffer
from leadloom.session import cut_lineage

LENGTH = 400
#: Bytes hashed at a place, and places of an anchor inside a string.
_WIDTH = 50
_PLACES = LENGTH - _WIDTH + 1
_PLACE_BITS = np.uint64(28)
#: Contexts sorted at once.
_SORT_ROWS = 50_000
#: Bytes of text in a part.
PART_BYTES = 6 << 20
#: An anchor in so many parts of the corpus is a frequent one.
MANY_PARTS = 16


def _anchors(texts: pa.Array) -> dict[str, np.ndarray]:
    """The strings of all texts by anchor: hash of the anchor, its place, first and last string start, and a hash of the text they span."""
    found: list[tuple[np.ndarray, ...]] = []
    _, offsets = text_buffer(texts)
    for chunk in chunks(texts):
        data, n = chunk.data, len(chunk.data)
        if n < LENGTH:
            continue
        prefix = prefix_hash(BYTE_CODES[data])
        place = np.arange(n - _WIDTH + 1)
        hashes = span_hash(prefix, place, place + _WIDTH)
        larger = (data[: len(place)] >= data[1 : len(place) + 1]).astype(np.uint64) << np.uint64(63)
        least = ((hashes >> np.uint64(1) | larger) >> _PLACE_BITS << _PLACE_BITS) | place.astype(np.uint64)
        span = 1
        while span < _PLACES:
            step = min(span, _PLACES - span)
            least = np.minimum(least[:-step], least[step:])
            span += step
        doc = np.repeat(np.arange(len(chunk)), np.diff(chunk.offsets))[: len(least)]
        start = np.flatnonzero(np.arange(len(least)) + LENGTH <= chunk.offsets[doc + 1])
        if not len(start):
            continue
        anchor = (least[start] & ((np.uint64(1) << _PLACE_BITS) - np.uint64(1))).astype(np.int64)
        new = np.flatnonzero(np.concatenate([[True], (anchor[1:] != anchor[:-1]) | (start[1:] != start[:-1] + 1)]))
        first, last, anchor = start[new], start[np.concatenate([new[1:], [len(start)]]) - 1], anchor[new]
        text = span_hash(prefix, first, last + LENGTH) ^ ((anchor - first).astype(np.uint64) << np.uint64(50))
        base = offsets[chunk.first] - offsets[0]
        found.append((hashes[anchor], anchor + base, first + base, last + base, text))
    names, kinds = ("hash", "anchor", "first", "last", "text"), (np.uint64, np.int64, np.int64, np.int64, np.uint64)
    return {c: np.concatenate([f[i] for f in found]) if found else np.zeros(0, dtype=k) for i, (c, k) in enumerate(zip(names, kinds, strict=True))}


def _strings(data: np.ndarray, first: np.ndarray, last: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Start and hash of every string that starts from ``first`` to ``last``."""
    sizes = last - first + 1
    start = np.arange(sizes.sum()) + np.repeat(first - np.cumsum(sizes) + sizes, sizes)
    return start, span_hash(prefix_hash(BYTE_CODES[data]), start, start + LENGTH) if len(start) else np.zeros(0, dtype=np.uint64)


def repeated_starts(texts: list[bytes], before: np.ndarray, group: np.ndarray, length: int = LENGTH) -> np.ndarray:
    """Where strings of ``length`` bytes start that two of the given texts share, at equal distance from their anchors.

    Text i has its anchor at ``before[i]``; only texts of one ``group`` are compared. Row i of the result has a bit for
    each distance to the left of the anchor.
    """
    reach = int(before.max()) + 1
    after = np.array([len(t) for t in texts]) - before
    table = np.zeros((len(texts), reach + length), dtype=np.uint8)
    for i, text in enumerate(texts):
        part = text[: before[i] + length]
        table[i, reach - before[i] : reach - before[i] + len(part)] = np.frombuffer(part, dtype=np.uint8)
    # First stage: sort the suffixes at the anchors.
    right = np.ascontiguousarray(table[:, reach:]).view(f"S{length}").ravel()
    order = np.lexsort((right, group))
    differs = table[order[1:], reach:] != table[order[:-1], reach:]
    common = np.where(differs.any(axis=1), differs.argmax(axis=1), length)
    common = np.concatenate([[0], np.where(group[order[1:]] == group[order[:-1]], common, 0)])
    out = np.zeros((len(texts), reach), dtype=bool)
    for left in range(reach):
        if left:
            # Second stage: scan the suffixes in order into the buckets of the byte before them.
            bucket = group[order] * 256 + table[order, reach - left]
            scan = np.argsort(bucket, kind="stable")
            same = np.concatenate([[False], bucket[scan[1:]] == bucket[scan[:-1]]])
            longest = common[scan]
            # Neighbours that had others between them share what all of those shared.
            apart = np.flatnonzero(same[1:] & (scan[1:] != scan[:-1] + 1)) + 1
            if len(apart):
                spans = np.stack([scan[apart - 1] + 1, scan[apart] + 1], axis=1).ravel()
                longest[apart] = np.minimum.reduceat(np.append(common, 0), spans)[::2]
            order, common = order[scan], np.where(same, longest + 1, 0)
        fits = (before[order] >= left) & (after[order] + left >= length)
        pairs = np.flatnonzero((common[1:] >= length) & fits[1:] & fits[:-1])
        out[order[pairs], left] = out[order[pairs + 1], left] = True
    return out


def without_repeated_strings(docs: DataFrame, many_parts: int = MANY_PARTS) -> DataFrame:
    """What is left of each document without the bytes of any ``LENGTH``-byte string that also starts elsewhere.

    ``docs`` has ``doc_id`` and ``text``, taken as UTF-8; the other place may be in the same document and may overlap.
    Strings are judged on the texts given. Returns ``doc_id, n_bytes, n_removed, n_spans`` (runs removed) and
    ``kept_sha256``. A null text is empty; repeated rows are documents of their own; other columns are ignored. An empty
    table gives no rows. Anchors in ``many_parts`` parts of the corpus are settled by hashes of their strings.
    """
    parts, n = in_parts(docs.select("doc_id", "text"), PART_BYTES)

    def keys(part: pa.Table) -> np.ndarray:
        return np.unique(_anchors(by_id(part)["text"])["hash"])

    def frequent(found: dict[str, np.ndarray], answers: pa.Table) -> np.ndarray:
        distinct, inverse = np.unique(found["hash"], return_inverse=True)
        return flags_of(distinct, answers, n, "many")[inverse]

    def frequent_strings(part: pa.Table, answers: pa.Table) -> np.ndarray:
        part = by_id(part)
        found = _anchors(part["text"])
        data, offsets = text_buffer(part["text"])
        often = frequent(found, answers)
        return np.unique(_strings(data[offsets[0] :], found["first"][often], found["last"][often])[1])

    def contexts(part: pa.Table, answers: pa.Table) -> pa.Table:
        number, part = part["part"][0].as_py(), by_id(part)
        found = _anchors(part["text"])
        distinct, inverse, counts = np.unique(found["hash"], return_inverse=True, return_counts=True)
        repeated = np.flatnonzero((flags_of(distinct, answers, n) | (counts > 1))[inverse] & ~frequent(found, answers))
        _, once = np.unique(found["text"][repeated], return_index=True)
        sent = {c: v[repeated[once]] for c, v in found.items()}
        data, offsets = text_buffer(part["text"])
        data = data[offsets[0] :]
        texts = [data[a : b + LENGTH].tobytes() for a, b in zip(sent["first"], sent["last"], strict=True)]
        group = (sent["hash"] % np.uint64(n)).astype(np.int64)
        columns = [group, np.full(len(texts), number), sent["hash"].view(np.int64), sent["text"].view(np.int64), sent["anchor"] - sent["first"]]
        return pa.table([*map(pa.array, columns), pa.array(texts, pa.binary())], ["range", "part", "hash", "key", "before", "context"])

    def sort(rows: pa.Table) -> pa.Table:
        rows = rows.sort_by([("hash", "ascending"), ("key", "ascending")]).combine_chunks()
        hashes, key, before = (rows[c].to_numpy() for c in ("hash", "key", "before"))
        new = np.concatenate([[True], (hashes[1:] != hashes[:-1]) | (key[1:] != key[:-1])])
        once, copy = np.flatnonzero(new), np.cumsum(new) - 1
        copies = np.bincount(copy) > 1
        # A text that several parts sent is repeated as a whole; different texts around one anchor are sorted.
        edges = np.flatnonzero(np.concatenate([[True], hashes[once][1:] != hashes[once][:-1], [True]]))
        group = np.repeat(np.arange(len(edges) - 1), np.diff(edges))
        bits: list[bytes] = [b""] * len(once)
        at = 0
        while at < len(edges) - 1:
            to = max(at + 1, int(np.searchsorted(edges, edges[at] + _SORT_ROWS, side="right")) - 1)
            chosen = np.arange(edges[at], edges[to])
            chosen = chosen[np.diff(edges)[group[chosen]] > 1]
            if len(chosen):
                texts = rows["context"].take(pa.array(once[chosen])).to_pylist()
                starts = repeated_starts(texts, before[once[chosen]], group[chosen])
                for i, row in zip(chosen, starts, strict=True):
                    bits[i] = np.packbits(row).tobytes()
            at = to
        columns = [rows["part"], rows["key"], pa.array(copies[copy]), pa.array([bits[i] for i in copy], pa.binary())]
        return pa.table(columns, ["part", "key", "whole", "starts"])

    def apply(part: pa.Table, answers: pa.Table) -> pa.Table:
        part = by_id(part)
        found = _anchors(part["text"])
        data, offsets = text_buffer(part["text"])
        data, offsets = data[offsets[0] :], offsets - offsets[0]
        starts = np.zeros(offsets[-1] + 1, dtype=bool)
        kind = answers["kind"].to_numpy()
        anchors, strings, answers = (answers.filter(pa.array(kind == i)) for i in range(3))
        if any(anchors["many"].to_pylist()):
            often = frequent(found, anchors)
            start, hashes = _strings(data, found["first"][often], found["last"][often])
            distinct, inverse, counts = np.unique(hashes, return_inverse=True, return_counts=True)
            starts[start[(flags_of(distinct, strings, n) | (counts > 1))[inverse]]] = True
        distinct, inverse, counts = np.unique(found["text"], return_inverse=True, return_counts=True)
        whole, bits = counts > 1, [b""] * len(distinct)
        where = np.searchsorted(distinct, answers["key"].to_numpy().view(np.uint64))
        whole[where] |= answers["whole"].to_numpy()
        for i, b in zip(where, answers["starts"].to_pylist(), strict=True):
            bits[i] = b
        for i, anchor, first, last in zip(inverse, found["anchor"], found["first"], found["last"], strict=True):
            if whole[i]:
                starts[first : last + 1] = True
            elif bits[i]:
                left = np.flatnonzero(np.unpackbits(np.frombuffer(bits[i], dtype=np.uint8)))
                starts[anchor - left] = True
        seen = np.concatenate([np.zeros(LENGTH, dtype=np.int64), np.cumsum(starts[:-1])])
        removed = seen[LENGTH:] > seen[:-LENGTH]
        opens = removed.copy()
        opens[1:] &= ~removed[:-1]
        inside = offsets[:-1][offsets[:-1] < offsets[-1]]
        opens[inside] = removed[inside]
        n_removed, n_spans = (np.diff(np.concatenate([[0], np.cumsum(x)])[offsets]) for x in (removed, opens))
        digests = [hashlib.sha256(data[a:b][~removed[a:b]].tobytes()).hexdigest() for a, b in zip(offsets[:-1], offsets[1:], strict=True)]
        return pa.table([part["doc_id"], *map(pa.array, (np.diff(offsets), n_removed, n_spans, digests))], ["doc_id", "n_bytes", "n_removed", "n_spans", "kept_sha256"])

    grouped = parts.groupBy("part")
    anchors = cut_lineage(shared_keys(parts, n, keys, earlier=False, many=many_parts))
    some = not anchors.where("octet_length(many) > 0").isEmpty()
    strings = shared_keys(parts, n, frequent_strings, earlier=False, known=anchors) if some else anchors.limit(0)
    sent = grouped.cogroup(anchors.groupBy("part")).applyInArrow(contexts, "range long, part long, hash long, key long, before long, context binary")
    sorted_texts = sent.groupBy("range").applyInArrow(sort, "part long, key long, whole boolean, starts binary")
    answers = [df.withColumn("kind", F.lit(kind)) for kind, df in enumerate((anchors, strings, sorted_texts))]
    answers = answers[0].unionByName(answers[1]).unionByName(answers[2], allowMissingColumns=True)
    return grouped.cogroup(answers.groupBy("part")).applyInArrow(apply, "doc_id long, n_bytes long, n_removed long, n_spans long, kept_sha256 string")
