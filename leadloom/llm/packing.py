"""Pack documents into training sequences of a fixed number of words, best fit first.

Each task packs the documents it holds. A sequence stays open until it is full, and every open one is considered:
a document goes to the tightest one that has neither its duplicate cluster nor its source; failing that, to the
tightest without its cluster; else to a new one.
"""

from __future__ import annotations

from array import array
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

CAPACITY = 2048


class Packer:
    """Best-fit packing under conflicts, one document at a time."""

    def __init__(self, capacity: int) -> None:
        self.capacity, self.made = capacity, 0
        self.room = np.zeros(1024, np.int32)  # words left in each sequence
        # The sequences that each source and each cluster is in.
        self.sources: dict[str, array] = defaultdict(lambda: array("q"))
        self.clusters: dict[str, array] = defaultdict(lambda: array("q"))

    def place(self, size: int, source: str, cluster: str | None) -> int:
        """The number of the sequence that takes ``size`` words; a cluster of None conflicts with nothing."""
        room = self.room[: self.made]
        left = np.where(room >= size, room, self.capacity + 1)
        if cluster in self.clusters:
            left[np.frombuffer(self.clusters[cluster], np.int64)] = self.capacity + 1
        number = self._tightest(left, self.sources.get(source))
        if number is None:
            number = self.made
            self.made += 1
            if number == len(self.room):
                self.room = np.concatenate([self.room, np.zeros_like(self.room)])
            self.room[number] = self.capacity
        self.room[number] -= size
        self.sources[source].append(number)
        if cluster is not None:
            self.clusters[cluster].append(number)
        return number

    def _tightest(self, left: np.ndarray, avoided: array | None) -> int | None:
        """The sequence with the least room ``left``, outside ``avoided`` if possible; None if none has room."""
        if not len(left):
            return None
        if avoided:
            apart = left.copy()
            apart[np.frombuffer(avoided, np.int64)] = self.capacity + 1
            number = int(apart.argmin())
            if apart[number] <= self.capacity:
                return number
        number = int(left.argmin())
        return number if left[number] <= self.capacity else None


def pack_documents(docs: DataFrame, capacity: int = CAPACITY, with_text: bool = False) -> DataFrame:
    """Assign every word of ``docs`` (``doc_id, source, cluster, size``) to a sequence.

    Returns ``sequence, doc_id, first_word, n_words``, a row for each document, or for each piece of a
    document longer than ``capacity``; ``with_text`` adds the piece's ``text`` (from a column of that name; pieces
    of a cut document have single spaces between words). No sequence exceeds ``capacity`` or holds two
    documents of a cluster. A null cluster conflicts with nothing. Null sources are one source.
    Empty documents take no room and have no row; repeated rows are packed each. Other columns are ignored.
    """
    columns = ["doc_id", F.coalesce("source", F.lit("")).alias("source"), F.col("cluster").cast("string").alias("cluster"), "size"]
    rows = docs.select(*columns, *["text"] * with_text).where("size > 0")

    def pack(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        packer, base = Packer(capacity), TaskContext.get().partitionId() << 33
        for batch in batches:
            out = []
            for row in batch.sort_values("size", ascending=False, kind="stable").itertuples(index=False):
                words = row.text.encode().split() if with_text and row.size > capacity else None
                for first in range(0, row.size, capacity):
                    n = min(capacity, row.size - first)
                    piece = [base + packer.place(n, row.source, row.cluster), row.doc_id, first, n]
                    if with_text:
                        piece.append(row.text if words is None else b" ".join(words[first : first + n]).decode())
                    out.append(piece)
            yield pd.DataFrame(out, columns=names)

    names = ["sequence", "doc_id", "first_word", "n_words", *["text"] * with_text]
    return rows.mapInPandas(pack, "sequence long, doc_id long, first_word long, n_words long" + ", text string" * with_text)
