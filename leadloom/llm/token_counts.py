"""Count greedy longest-match word pieces without building them.

A word's pieces are found by always taking the longest vocabulary entry that fits. The vocabulary's trie gets
failure links: where no edge fits the next byte, the link leads to what is left after the pieces that are
then certain, and their number is stored with it. One pass over a word's bytes gives its count.
"""

from __future__ import annotations

import base64
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame

from leadloom.llm.words import text_buffer

#: Distinct words whose counts a task keeps.
REMEMBERED = 1 << 20


class LongestMatch:
    """The automaton for a vocabulary of byte strings. A word starts with a space, as its first piece does."""

    def __init__(self, pieces: list[bytes]) -> None:
        self.edges: dict[int, int] = {}
        ends, nodes = {0: False}, [(0, 0, 0)]  # node, parent, byte
        for piece in pieces:
            at = 0
            for byte in piece:
                key = at << 8 | byte
                if key not in self.edges:
                    self.edges[key] = len(nodes)
                    nodes.append((len(nodes), at, byte))
                at = self.edges[key]
            ends[at] = at > 0
        depth = [0] * len(nodes)
        for node, parent, _ in nodes[1:]:
            depth[node] = depth[parent] + 1
        self.link: list[int | None] = [None] * len(nodes)
        self.popped = [0] * len(nodes)
        for node, parent, byte in sorted(nodes[1:], key=lambda n: depth[n[0]]):
            if ends.get(node):
                self.link[node], self.popped[node] = 0, 1
                continue
            to, popped = self.link[parent], self.popped[parent]
            while to is not None and to << 8 | byte not in self.edges:
                to, popped = self.link[to], popped + self.popped[to]
            if to is not None:
                self.link[node], self.popped[node] = self.edges[to << 8 | byte], popped

    def count(self, word: bytes) -> int:
        """Pieces of ``word``; 1 if the vocabulary can't spell it."""
        at: int | None = 0
        n = 0
        for byte in b" " + word:
            while (to := self.edges.get(at << 8 | byte)) is None:
                n += self.popped[at]
                at = self.link[at]
                if at is None:
                    return 1
            at = to
        while at:
            n += self.popped[at]
            at = self.link[at]
        return 1 if at is None else n


class _Counts(dict):
    def __init__(self, automaton: LongestMatch) -> None:
        self.automaton = automaton

    def __missing__(self, word: bytes) -> int:
        if len(self) >= REMEMBERED:
            self.clear()
        n = self[word] = self.automaton.count(word)
        return n


def read_ranks(path: str) -> list[bytes]:
    """The pieces of a rank file: a base64 piece and its number on each line."""
    with open(path, "rb") as f:
        return [base64.b64decode(line.split()[0]) for line in f if line.strip()]


def count_tokens(docs: DataFrame, pieces: list[bytes]) -> DataFrame:
    """``doc_id, n_words, n_tokens`` of every row of ``docs`` (``doc_id, text``); 0 for a null or blank text.

    The vocabulary is as large as its file whatever the data, and travels with the tasks. Repeated rows are
    counted each; an empty table gives an empty result; other columns are ignored.
    """
    shared = docs.sparkSession.sparkContext.broadcast(pieces)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = _Counts(LongestMatch(shared.value))
        for batch in batches:
            data, offsets = text_buffer(batch.column(1))
            found = [data[a:b].tobytes().split() for a, b in zip(offsets[:-1], offsets[1:], strict=True)]
            n_tokens = [sum(map(counts.__getitem__, words)) for words in found]
            yield pa.record_batch([batch.column(0), pa.array(map(len, found), pa.int64()), pa.array(n_tokens, pa.int64())], ["doc_id", "n_words", "n_tokens"])

    return docs.select("doc_id", "text").mapInArrow(count, "doc_id long, n_words long, n_tokens long")
