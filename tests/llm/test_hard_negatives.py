"""Hard negatives against brute force over small tables. All vectors are made up for the tests."""

from __future__ import annotations

import numpy as np
import pytest

from leadloom.llm import hard_negatives

SCHEMA = "vec_id long, label long, vector array<long>, row string, low int"


def expected(rows, anchors):
    out = []
    for anchor_id, label, query, *_ in anchors:
        scored = [(-sum(a * b for a, b in zip(query, v, strict=False)), i, other) for i, other, v, *_ in rows if i != anchor_id]
        scored.sort()
        for p, positive, _ in [s for s in scored if s[2] == label][:5]:
            fits = [(i, -n) for n, i, other in scored if other != label and -50 * p <= -100 * n <= -95 * p]
            out += [(anchor_id, positive, rank, i, -p, n) for rank, (i, n) in enumerate(fits[:3], 1)]
    return sorted(out)


@pytest.mark.parametrize("spread", [0.0, 0.15, 3.0])
def test_negatives_in_the_window_are_found(spark, monkeypatch, spread):
    rng = np.random.default_rng(1)
    centres = rng.normal(size=(6, 12))
    rows = []
    for i in range(700):
        v = np.floor(256 * (centres[i % 6] + spread * rng.normal(size=12)) * rng.uniform(0.5, 1.5)).astype(int).tolist()
        rows.append((i, int(rng.integers(4)) if i % 3 else 0, v[: 12 - i % 3], "x", 1))
    rows += [(900, 1, [0] * 12, "x", 1), (901, 2, [], "x", 1), (902, 77, [5, 5], "x", 1), *rows[:20], (905, 1, rows[1][2], "x", 1)]
    anchors = [r for r in rows if r[0] % 20 == 0] + [rows[702]]
    monkeypatch.setattr(hard_negatives, "ANCHOR_ROWS", 10)
    found = hard_negatives.mine_hard_negatives(spark.createDataFrame(rows, SCHEMA), spark.createDataFrame(anchors, SCHEMA)).collect()
    assert sorted(map(tuple, found)) == expected(rows, anchors)


def test_empty_tables(spark):
    empty, one = spark.createDataFrame([], SCHEMA), spark.createDataFrame([(1, 1, [1], "x", 1)], SCHEMA)
    for vectors, anchors in ((empty, empty), (one, empty), (empty, one), (one, one)):
        assert hard_negatives.mine_hard_negatives(vectors, anchors).collect() == []


def test_cover_tree_nests_and_covers():
    vectors = np.random.default_rng(2).integers(-99, 99, (500, 5))
    nodes = hard_negatives.cover_nodes(vectors)
    leaves = nodes[nodes["first"] == nodes["end"]]
    assert sorted(leaves["point"]) == list(range(500))
    for node in nodes[nodes["first"] < nodes["end"]]:
        children = nodes[node["first"] : node["end"]]
        assert node["point"] in children["point"]
        if len(children) > hard_negatives.BUCKET:
            assert (children["angle"] <= node["angle"] / 2 + 1e-6).all()
