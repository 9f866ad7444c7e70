"""Find what texts share, without shuffling a row for every place in them.

Documents are dealt into parts of neighbouring ids, a bounded amount of text each. A part sends the hashes of its
places as sorted arrays, one for each range of hash values, each hash at most once; so a passage that a third of all
documents share costs one entry for each part. Whoever gathers a range answers with one bit for each hash.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

PART_BYTES = 8 << 20

#: Gives the keys of a part, from its documents and what is known of it already (if given).
Keys = Callable[..., np.ndarray]


def in_parts(docs: DataFrame, part_bytes: int = PART_BYTES) -> tuple[DataFrame, int]:
    """``part, doc_id, text`` and ``row`` (the other columns) of ``docs``, and the number of parts. Smaller ids are in smaller parts."""
    others = [F.col(f"`{c}`") for c in docs.columns if c not in ("doc_id", "text")]
    docs = docs.select("doc_id", "text", F.struct(*others).alias("row"))
    size = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    n = max(1, -(-size // part_bytes))
    bounds = docs.agg(F.percentile_approx("doc_id", [i / n for i in range(1, n)], 20 * n)).first()[0] if n > 1 else []
    limits = np.array(bounds or [], dtype=np.int64)

    @F.pandas_udf("long")
    def part(doc_id: pd.Series) -> pd.Series:
        return pd.Series(np.searchsorted(limits, doc_id.fillna(-(1 << 62)).to_numpy(dtype=np.int64)))

    return docs.select(part("doc_id").alias("part"), "*"), n


def by_id(part: pa.Table) -> pa.Table:
    return part.take(pc.sort_indices(part, [("doc_id", "ascending")], null_placement="at_start")).combine_chunks()


def _cuts(keys: np.ndarray, n: int) -> np.ndarray:
    """Bounds of each of ``n`` ranges of hash values in the sorted ``keys``."""
    edges = np.array([(i << 64) // n for i in range(1, n)], dtype=np.uint64)
    return np.concatenate([[0], np.searchsorted(keys, edges), [len(keys)]])


def shared_keys(parts: DataFrame, n: int, keys: Keys, earlier: bool, many: int = 1 << 62, known: DataFrame | None = None) -> DataFrame:
    """Which keys of each part are in another part too (``earlier``: in one with smaller ids), and which are in ``many`` parts.

    ``keys`` gives the sorted distinct 64-bit keys of a part; with a table ``known`` it also gets the rows of that table for the part.
    Returns ``part, range, flags, many``, to be read by :func:`flags_of`.
    """

    def send(part: pa.Table, *more: pa.Table) -> pa.Table:
        found = keys(part, *more)
        cuts = _cuts(found, n)
        blocks = [found[a:b].tobytes() for a, b in zip(cuts[:-1], cuts[1:], strict=True)]
        number = part["part"][0].as_py()
        return pa.table({"range": pa.array(range(n), pa.int64()), "part": pa.array([number] * n, pa.int64()), "keys": pa.array(blocks, pa.binary())})

    def answer(blocks: pa.Table) -> pa.Table:
        blocks = blocks.sort_by("part")
        arrays = [np.frombuffer(b, dtype=np.uint64) for b in blocks["keys"].to_pylist()]
        together = np.concatenate(arrays)
        order = np.argsort(together, kind="stable")
        ordered = together[order]
        same = ordered[1:] == ordered[:-1]
        flags, often = np.zeros(len(together), dtype=bool), np.zeros(len(together), dtype=bool)
        flags[order[1:]] = same
        if not earlier:
            flags[order[:-1]] |= same
        if len(arrays) >= many:
            runs = np.diff(np.flatnonzero(np.concatenate([[True], ~same, [True]])))
            often[order] = np.repeat(runs >= many, runs)
        ends = np.cumsum([len(a) for a in arrays])[:-1]
        packed = [pa.array([np.packbits(f).tobytes() if f.any() else b"" for f in np.split(bits, ends)], pa.binary()) for bits in (flags, often)]
        return pa.table({"part": blocks["part"], "range": blocks["range"], "flags": packed[0], "many": packed[1]})

    sent_as = "range long, part long, keys binary"
    if known is None:
        sent = parts.groupBy("part").applyInArrow(lambda part: send(part), sent_as)
    else:
        sent = parts.groupBy("part").cogroup(known.groupBy("part")).applyInArrow(lambda part, more: send(part, more), sent_as)
    return sent.groupBy("range").applyInArrow(answer, "part long, range long, flags binary, many binary")


def flags_of(keys: np.ndarray, answers: pa.Table, n: int, column: str = "flags") -> np.ndarray:
    """The bit for each of a part's sorted distinct ``keys``."""
    sizes = np.diff(_cuts(keys, n))
    bits = answers.sort_by("range")[column].to_pylist()
    return np.concatenate([np.unpackbits(np.frombuffer(b, dtype=np.uint8), count=size) if b else np.zeros(size, dtype=np.uint8) for b, size in zip(bits, sizes, strict=True)]).astype(bool)
