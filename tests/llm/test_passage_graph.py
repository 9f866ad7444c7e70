"""Passages whose paths branch, end inside each other or repeat themselves, against a plain search. All texts are made up for the test."""

import random

import pytest

from leadloom.llm import passages, text_parts


def plain(rows, k):
    """Words left of each row, by comparing every run of words."""
    first = {}
    for doc_id, text in rows:
        words = (text or "").split()
        for i in range(len(words) - k + 1):
            run = tuple(words[i : i + k])
            first[run] = min(first.get(run, doc_id), doc_id)
    out = []
    for doc_id, text in rows:
        words = (text or "").split()
        gone = {i + j for i in range(len(words) - k + 1) if first[tuple(words[i : i + k])] < doc_id for j in range(k)}
        out.append((doc_id, len(words), len(gone), " ".join(w for i, w in enumerate(words) if i not in gone) if gone else text or ""))
    return sorted(out)


@pytest.mark.parametrize("part_bytes", [60, 4_000])
def test_branching_and_periodic_texts(spark, monkeypatch, part_bytes):
    rng = random.Random(11)
    deal = text_parts.in_parts
    monkeypatch.setattr(passages, "in_parts", lambda docs, *_: deal(docs, part_bytes))
    shared = "a b c d e f g h i j"
    rows = [
        (5, f"x {shared} y"), (3, f"{shared} z"), (9, "c d e f q"), (2, "w d e f g"), (7, "a b c d v f g h i j"),
        (11, "a a a a a a a"), (12, "b a a a a"), (13, "a b a b a b a b"), (14, "b a b a c"), (3, "a b c d"), (3, f"{shared} z"), (15, None), (16, "c d"),
    ]
    rows += [(20 + i, " ".join(rng.choices("abc", k=rng.randint(0, 25)))) for i in range(25)]
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(3)
    found = sorted(tuple(r) for r in passages.repeated_passages(docs, 3).select("doc_id", "n_words", "n_removed", "text").collect())
    assert found == plain(rows, 3)
