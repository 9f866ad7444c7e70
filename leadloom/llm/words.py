"""Words of whole texts as arrays: positions and 64-bit hashes straight from Arrow buffers.

A word is a run of bytes other than space, tab, newline, vertical tab, form feed and
carriage return. Texts are never turned into Python strings: a batch of documents is one
byte buffer, so the cost per byte is a few vector operations.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

#: Bytes of text handled at once; a longer document is handled alone.
CHUNK_BYTES = 1 << 20

_SPACE = np.zeros(256, dtype=bool)
_SPACE[[0x20, *range(0x09, 0x0E)]] = True
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_BASE = 0x9E3779B97F4A7C15
_BASE_INVERSE = pow(_BASE, -1, 1 << 64)
BYTE_CODES = np.random.default_rng(20260301).integers(1, 1 << 63, 256, dtype=np.uint64)
_powers = [np.ones(1, dtype=np.uint64), np.ones(1, dtype=np.uint64)]


def mix(h: np.ndarray) -> np.ndarray:
    """Spread a 64-bit hash so that all of its bits depend on all input bits."""
    h = (h ^ (h >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    h = (h ^ (h >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return h ^ (h >> np.uint64(32))


def powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """At least ``n`` powers of the hash base and of its inverse, modulo 2**64."""
    if len(_powers[0]) < n:
        size = 1 << max(10, (n - 1).bit_length())
        for i, base in enumerate((_BASE, _BASE_INVERSE)):
            steps = np.full(size, base, dtype=np.uint64)
            steps[0] = 1
            _powers[i] = np.multiply.accumulate(steps)
    return _powers[0], _powers[1]


def prefix_hash(values: np.ndarray) -> np.ndarray:
    """Prefix sums from which :func:`span_hash` gives the hash of any span of ``values``."""
    out = np.zeros(len(values) + 1, dtype=np.uint64)
    np.cumsum(values * powers(len(values))[0][: len(values)], out=out[1:])
    return out


def span_hash(prefix: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """Hash of each span; equal spans have equal hashes wherever they stand."""
    return mix((prefix[end] - prefix[start]) * powers(len(prefix))[1][start] + (end - start).astype(np.uint64))


@dataclass
class Chunk:
    """Consecutive documents of one record batch."""

    first: int  #: row of the first document in its record batch
    data: np.ndarray  #: bytes of all texts, one after the other
    offsets: np.ndarray  #: document i has the bytes offsets[i] to offsets[i + 1]

    def __len__(self) -> int:
        return len(self.offsets) - 1

    def words(self, gaps: np.ndarray = _SPACE) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Start and end of every word, and bounds: document i has words bounds[i] to bounds[i + 1]. ``gaps`` tells for each byte whether it parts words."""
        solid = np.zeros(len(self.data) + 2, dtype=bool)
        solid[1:-1] = ~gaps[self.data]
        starts, ends = solid[1:-1] & ~solid[:-2], solid[1:-1] & ~solid[2:]
        edge = self.offsets[(self.offsets > 0) & (self.offsets < len(self.data))]
        starts[edge] = solid[edge + 1]
        ends[edge - 1] = solid[edge]
        starts, ends = np.flatnonzero(starts), np.flatnonzero(ends) + 1
        return starts, ends, np.searchsorted(starts, self.offsets)

    def word_hashes(self, lower: bool = False, gaps: np.ndarray = _SPACE) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """As :meth:`words`, with the hash of every word first."""
        starts, ends, bounds = self.words(gaps)
        data = _LOWER[self.data] if lower else self.data
        return span_hash(prefix_hash(BYTE_CODES[data]), starts, ends), starts, ends, bounds


def text_buffer(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Bytes and offsets of a string column; a null text is empty."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    if column.null_count:
        column = column.fill_null("")
    kind = np.int64 if pa.types.is_large_string(column.type) else np.int32
    offsets = np.frombuffer(column.buffers()[1], dtype=kind)[column.offset : column.offset + len(column) + 1]
    data = column.buffers()[2]
    whole = np.frombuffer(data, dtype=np.uint8) if data is not None else np.zeros(0, dtype=np.uint8)
    return whole, offsets.astype(np.int64)


def chunks(column: pa.Array, size: int = CHUNK_BYTES) -> Iterator[Chunk]:
    """Cut a column of texts into runs of whole documents of about ``size`` bytes."""
    if not len(column):
        return
    data, offsets = text_buffer(column)
    i, n = 0, len(column)
    while i < n:
        j = max(i + 1, int(np.searchsorted(offsets, offsets[i] + size, side="right")) - 1)
        yield Chunk(i, data[offsets[i] : offsets[j]], offsets[i : j + 1] - offsets[i])
        i = j


def windows(hashes: np.ndarray, bounds: np.ndarray, n: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hash, first word and document of every run of ``n`` words inside one document."""
    sizes = np.maximum(np.diff(bounds) - n + 1, 0)
    doc = np.repeat(np.arange(len(sizes)), sizes)
    first = np.arange(len(doc)) - np.repeat(np.cumsum(sizes) - sizes, sizes) + bounds[doc]
    return span_hash(prefix_hash(hashes), first, first + n), first, doc
