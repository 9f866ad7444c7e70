"""License notices against brute force over small tables. All texts are made up for the tests."""

from __future__ import annotations

import random
import re

import pytest

from leadloom.llm import licenses

SCHEMA = "doc_id long, text string, row string, blocks int"


def words_of(text: str | None) -> list[str]:
    lower = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower)


def expected(text, phrases, notices, share):
    words = words_of(text)
    places, base, labels, score = [], set(), set(), 0.0
    for phrase, label in phrases:
        p = words_of(phrase)
        found = [i for i in range(len(words) - len(p) + 1) if words[i : i + len(p)] == p]
        places += found
        base |= {label} if found else set()
    for notice, label in notices:
        n = words_of(notice)
        width = 2
        while width < 2 * len(n):
            width *= 2
        for start in range(0, len(words) or 1, width // 2):
            held = len(set(n) & set(words[start : start + width])) / len(set(n))
            if held >= share - 1e-9:
                labels.add(label)
                score = max(score, held)
    return (len(words), len(places), min(places, default=None), max(places, default=None), ",".join(sorted(base)), ",".join(sorted(base | labels)), 1.0 if places else score)


@pytest.mark.parametrize("share", [0.5, 0.8])
def test_blocks_with_enough_of_a_notice_are_found(spark, share):
    rng = random.Random(3)
    some = [w for text, _ in licenses.NOTICES for w in words_of(text)] + ["other", "wörd", "x1"] * 20
    texts = [None, "", " \n", "CC-BY-NC", "cc by", "nc", "Released under the MIT License. under the mit\nlicense", "Apache License, Version 2.0 cc by nc"]
    texts += [notice for notice, _ in licenses.NOTICES] * 2
    for notice, _ in licenses.NOTICES:
        words = notice.split()
        changed = [w if rng.random() < 0.85 else "changed" for w in words]
        texts.append(" ".join(rng.choices(some, k=rng.randint(0, 90)) + changed + rng.choices(some, k=50)))
    texts += [" ".join(rng.choices(some, k=rng.randint(5, 60))) for _ in range(60)] + [" ".join(rng.choices(some, k=5000))]
    rows = [(None if i % 9 == 0 else i // 2, t, "r", 1) for i, t in enumerate(texts)]
    found = licenses.scan_licenses(spark.createDataFrame(rows, SCHEMA).repartition(3), least_share=share).collect()
    assert sorted(map(tuple, found), key=repr) == sorted([(r[0], *expected(r[1], licenses.PHRASES, licenses.NOTICES, share)) for r in rows], key=repr)


def test_no_texts_and_no_notices(spark):
    assert licenses.scan_licenses(spark.createDataFrame([], SCHEMA)).collect() == []
    one = spark.createDataFrame([(1, "under the mit license", "r", 1)], SCHEMA)
    assert licenses.scan_licenses(one, notices=[]).first()["labels"] == "mit"
    assert licenses.scan_licenses(one, phrases=[], notices=[]).first()["labels"] == ""
