"""Find license notices in texts: exact phrases, and blocks of text that hold most words of a notice.

A notice is a set of words, and so is each block of a text: windows that overlap by half, at least twice as long as the
notice, so that a passage of its length always lies whole in one. The join of notices and blocks is exact. Words are
ordered from the rarest to the most frequent over all blocks; a block can hold enough of a notice only if both share a
word among their first ones (prefix filter), the block has enough words (length filter), and enough words stand behind
the shared one on both sides (position filter). What is left is compared in full.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from leadloom.llm.words import BYTE_CODES, Chunk, chunks, prefix_hash, span_hash
from leadloom.session import stored_copy

#: Phrases that name a license by themselves.
PHRASES = [
    ("under the mit license", "mit"),
    ("apache license version 2", "apache-2"),
    ("cc by nc", "cc-by-nc"),
]

#: Usual notices of public licenses.
NOTICES = [
    ("Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files (the \"Software\"), to deal in the Software without restriction", "mit"),
    ("Licensed under the Apache License, Version 2.0 (the \"License\"); you may not use this file except in compliance with the License", "apache-2"),
    ("Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met", "bsd"),
    ("This work is licensed under the GNU General Public License, version 3", "gpl-3"),
    ("This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public License as published by the Free Software Foundation", "gpl"),
    ("This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0", "mpl-2"),
    ("This work is licensed under a Creative Commons Attribution NonCommercial 4.0 International License", "cc-by-nc"),
    ("This work is licensed under a Creative Commons Attribution ShareAlike 4.0 International License", "cc-by-sa"),
    ("To the extent possible under law, the author has waived all copyright and related or neighboring rights to this work", "cc0"),
]

#: Words are runs of digits, letters and characters beyond ASCII.
_GAPS = np.ones(256, dtype=bool)
_GAPS[[*range(0x30, 0x3A), *range(0x41, 0x5B), *range(0x61, 0x7B), *range(0x80, 0x100)]] = False
_WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")

_MEASURES = "n_words long, n_base long, first_word long, last_word long, phrases array<string>, blocks array<struct<width:int,words:array<int>>>"


def notice_words(text: str) -> list[str]:
    """The lower-case words of a phrase or notice in order."""
    return _WORD.findall("".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text))


def _block_width(n_words: int) -> int:
    """Length of the windows that are searched for a notice: a power of two, at least twice the notice."""
    return 1 << (2 * n_words - 1).bit_length()


class _Scanner:
    """Looks for phrases and gathers the blocks that hold enough words of some notice."""

    def __init__(self, phrases: Sequence[tuple[str, str]], vocabulary: list[str], widths: dict[int, tuple[list[int], int]]) -> None:
        data = [np.frombuffer(w.encode(), dtype=np.uint8) for w in vocabulary]
        hashes = np.array([span_hash(prefix_hash(BYTE_CODES[d]), np.array([0]), np.array([len(d)]))[0] for d in data], dtype=np.uint64)
        self.order = np.argsort(hashes)
        self.hashes = hashes[self.order]
        place = {w: i for i, w in enumerate(vocabulary)}
        self.phrases = [([place[w] for w in notice_words(phrase)], label) for phrase, label in phrases]
        self.widths = {width: (np.isin(np.arange(len(vocabulary)), members), least) for width, (members, least) in widths.items()}

    def scan(self, chunk: Chunk) -> dict[str, pa.Array]:
        """The measures of every document of a chunk."""
        hashes, _, _, bounds = chunk.word_hashes(lower=True, gaps=_GAPS)
        at = np.minimum(np.searchsorted(self.hashes, hashes), len(self.hashes) - 1)
        known = np.where(self.hashes[at] == hashes, self.order[at], -1)
        doc = np.repeat(np.arange(len(chunk)), np.diff(bounds))
        n_base = np.zeros(len(chunk), dtype=np.int64)
        first, last = np.full(len(chunk), len(hashes)), np.full(len(chunk), -1)
        labels: list[list[str]] = [[] for _ in range(len(chunk))]
        blocks: list[list[dict]] = [[] for _ in range(len(chunk))]
        for words, label in self.phrases:
            fits = known[: max(0, len(known) - len(words) + 1)] == words[0]
            for i, word in enumerate(words[1:], 1):
                fits &= known[i : i + len(fits)] == word
            found = np.flatnonzero(fits)
            found = found[doc[found] == doc[found + len(words) - 1]]
            owner = doc[found]
            n_base += np.bincount(owner, minlength=len(chunk))
            np.minimum.at(first, owner, found - bounds[owner])
            np.maximum.at(last, owner, found - bounds[owner])
            for i in np.unique(owner):
                labels[i].append(label)
        where = np.flatnonzero(known >= 0)
        for width in self.widths:
            for i, words in self._blocks(width, known[where], doc[where], where - bounds[doc[where]]):
                blocks[i].append({"width": width, "words": words})
        none = n_base == 0
        return {
            "n_words": pa.array(np.diff(bounds), pa.int64()),
            "n_base": pa.array(n_base),
            "first_word": pa.array(first, pa.int64(), mask=none),
            "last_word": pa.array(last, pa.int64(), mask=none),
            "phrases": pa.array(labels, pa.list_(pa.string())),
            "blocks": pa.array(blocks, pa.list_(pa.struct([("width", pa.int32()), ("words", pa.list_(pa.int32()))]))),
        }

    def _blocks(self, width: int, known: np.ndarray, doc: np.ndarray, place: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
        """Document and distinct notice words of every window that has enough of them."""
        members, least = self.widths[width]
        used = members[known]
        window, known, doc = place[used] // (width // 2), known[used], doc[used]
        if not len(window):
            return
        # Each place lies in the window that starts with its half, and in the one before.
        n_windows, n_words = int(window.max()) + 1, len(members)
        key = (doc * n_windows + window) * n_words + known
        keys = np.unique(np.concatenate([key, key[window > 0] - n_words]))
        starts = np.flatnonzero(np.diff(keys // n_words, prepend=-1))
        sizes = np.diff(starts, append=len(keys))
        for start, size in zip(starts[sizes >= least], sizes[sizes >= least], strict=True):
            yield int(keys[start] // n_words // n_windows), keys[start : start + size] % n_words


def scan_licenses(
    docs: DataFrame, phrases: Sequence[tuple[str, str]] = PHRASES, notices: Sequence[tuple[str, str]] = NOTICES, least_share: float = 0.8
) -> DataFrame:
    """The licenses that every text names: by a phrase, or by a block that holds ``least_share`` of a notice's distinct words.

    Returns one row for each row of ``docs``, with its ``doc_id``, ``n_words``, ``n_base`` (places of phrases), ``first_word`` and
    ``last_word`` (the first and last of these places; null without one), ``base_labels`` (of phrases), ``labels`` (of phrases
    and notices; both sorted, distinct and joined by commas) and ``score`` (the largest share of a notice that a block holds, where it is
    large enough; 1 with a phrase, else 0). A null text is empty; an empty one has no words and no labels. Repeated rows and
    rows without an id have results of their own; other columns are not read. ``phrases`` and ``notices`` are short lists
    of (text, label), held by every task.
    """
    wanted = {i: sorted(set(notice_words(text))) for i, (text, _) in enumerate(notices) if notice_words(text)}
    vocabulary = sorted({w for text, _ in phrases for w in notice_words(text)} | {w for words in wanted.values() for w in words} | {""})
    number = {w: i for i, w in enumerate(vocabulary)}
    least = {i: max(1, math.ceil(least_share * len(words) - 1e-9)) for i, words in wanted.items()}
    width = {i: _block_width(len(notice_words(notices[i][0]))) for i in wanted}
    widths = {w: (sorted({number[x] for i in wanted if width[i] == w for x in wanted[i]}), min(least[i] for i in wanted if width[i] == w)) for w in set(width.values())}

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        scanner = _Scanner(phrases, vocabulary, widths)
        for batch in batches:
            for chunk in chunks(batch.column("text")):
                yield pa.record_batch({"doc_id": batch.column("doc_id").slice(chunk.first, len(chunk))} | scanner.scan(chunk))

    id_type = docs.schema["doc_id"].dataType.simpleString()
    scanned = docs.select("doc_id", "text").mapInArrow(measure, f"doc_id {id_type}, {_MEASURES}")
    scanned = stored_copy(scanned.withColumn("row", F.monotonically_increasing_id()), "license-words")
    labels = _notice_labels(scanned, vocabulary, [(width[i], least[i], [number[x] for x in words], notices[i][1]) for i, words in wanted.items()])
    result = scanned.join(labels, "row", "left")
    joined = F.array_sort(F.array_distinct(F.concat("phrases", F.coalesce("labels", F.array().cast("array<string>")))))
    return result.select(
        "doc_id",
        "n_words",
        "n_base",
        "first_word",
        "last_word",
        F.array_join(F.array_sort(F.array_distinct("phrases")), ",").alias("base_labels"),
        F.array_join(joined, ",").alias("labels"),
        F.when(F.col("n_base") > 0, 1.0).otherwise(F.coalesce("share", F.lit(0.0))).alias("score"),
    )


def _notice_labels(scanned: DataFrame, vocabulary: list[str], notices: list[tuple[int, int, list[int], str]]) -> DataFrame:
    """``row, labels, share`` of texts with a block that holds enough of a notice."""
    spark = scanned.sparkSession
    blocks = scanned.select("row", F.explode("blocks").alias("block")).select("row", "block.width", "block.words")
    # One count for each word of the notices, however large the corpus is.
    counts = {r["word"]: r["count"] for r in blocks.select(F.explode("words").alias("word")).groupBy("word").count().collect()}
    rarest_first = sorted(range(len(vocabulary)), key=lambda w: (counts.get(w, 0), w))

    def ordered(words: Column) -> Column:
        return F.array_intersect(F.lit(rarest_first).cast("array<int>"), words)

    table = spark.createDataFrame([(width, least, words, label) for width, least, words, label in notices], "width int, least int, notice array<int>, label string")
    sizes = (F.size("notice"), F.size("words"))
    heads = table.withColumn("notice", ordered(F.col("notice")))
    heads = heads.select("*", F.posexplode(F.slice("notice", 1, sizes[0] - F.col("least") + 1)).alias("notice_at", "word"))
    # The loosest notice of a width decides how many first words of a block can matter.
    loosest = table.groupBy("width").agg(F.min("least").alias("loosest"))
    tails = blocks.join(F.broadcast(loosest), "width").withColumn("words", ordered(F.col("words")))
    tails = tails.select("*", F.posexplode(F.slice("words", 1, sizes[1] - F.col("loosest") + 1)).alias("block_at", "word"))
    behind = F.least(sizes[0] - F.col("notice_at"), sizes[1] - F.col("block_at"))
    pairs = tails.join(F.broadcast(heads), ["width", "word"]).where((sizes[1] >= F.col("least")) & (behind >= F.col("least")))
    common = F.array_intersect("notice", "words")
    found = pairs.where((F.size(common) >= F.col("least")) & (F.get(common, F.lit(0)) == F.col("word")))
    return found.groupBy("row").agg(F.collect_set("label").alias("labels"), F.max(F.size(common) / sizes[0]).alias("share"))
