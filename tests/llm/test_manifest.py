"""The manifest against a plain tree over small tables. All rows are made up for the tests."""

from __future__ import annotations

import hashlib

import numpy as np
import pytest
from pyspark.sql import functions as F

from leadloom.llm import manifest

SCHEMA = "doc_id long, lang string, text string, hash string, place int, tree string"


def digest(*parts: str) -> str:
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def leaf(doc_id, lang, text) -> str:
    return digest(*["-" if v is None else f"{len(str(v).encode())}:{v}" for v in (doc_id, lang, text)])


def plain_tree(leaves: list[str]) -> tuple[str, list[list[tuple[str, str]]]]:
    """Root of a tree, and the siblings of every leaf with the side they stand on."""
    paths: list[list] = [[] for _ in leaves]
    level, under = leaves, [[i] for i in range(len(leaves))]
    while len(level) > 1:
        above, above_under = [], []
        for i in range(0, len(level), 2):
            run, members = level[i : i + 2], under[i : i + 2]
            for j, nodes in enumerate(members):
                for node in nodes:
                    paths[node].append(run[:j] + ["*"] + run[j + 1 :])
            above.append(digest(*run))
            above_under.append([n for m in members for n in m])
        level, under = above, above_under
    return level[0], paths


def expected(rows: list[tuple], changed) -> list[tuple]:
    groups: dict = {}
    for row in rows:
        groups.setdefault(row[1], []).append(row)
    order = sorted(groups, key=lambda g: (g is not None, (g or "").encode()))
    trees = []
    for g in order:
        members = sorted(groups[g], key=lambda r: (r[0] is not None, r[0] or 0, leaf(*r[:3])))
        trees.append((members, *plain_tree([leaf(*r[:3]) for r in members])))
    root, tops = plain_tree([t[1] for t in trees])
    out = []
    for (members, subroot, paths), top in zip(trees, tops, strict=True):
        for row, path in zip(members, paths, strict=True):
            steps = path + top
            now = leaf(*changed(row))
            for step in steps:
                now = digest(*[now if s == "*" else s for s in step])
            siblings = digest(*[s for step in steps for s in step if s != "*"])
            out.append((row[0], leaf(*row[:3]), subroot, root, siblings, now, now == root))
    return sorted(out, key=repr)


@pytest.mark.parametrize("height", [2, 3, 12])
def test_every_row_has_its_proof(spark, height):
    rows = [(i * 37 % 101, f"l{i % 3 * (i % 2)}", f"text é {i}", "x", 1, "y") for i in range(75)]
    rows += [(None, None, None, None, None, None), (3, None, "", "x", 1, "y"), (500, "alone", "a", "x", 1, "y")] + [rows[5], rows[5], (None, "l0", "b", "x", 1, "y")]

    def changed(row):
        return (row[0], row[1], row[2] + "!" if row[2] and row[0] and row[0] % 5 == 0 else row[2])

    docs = spark.createDataFrame(rows, SCHEMA).repartition(3)
    text = F.when((F.col("doc_id") % 5 == 0) & (F.col("doc_id") != 0) & (F.col("text") != ""), F.concat("text", F.lit("!"))).otherwise(F.col("text"))
    found = manifest.audit_rows(docs, manifest.row_hash("doc_id", "lang", "text"), manifest.row_hash("doc_id", "lang", text), height=height).collect()
    assert sorted(map(tuple, found), key=repr) == expected(rows, changed)


def test_no_rows_no_proofs(spark):
    empty = spark.createDataFrame([], SCHEMA)
    assert manifest.audit_rows(empty, manifest.row_hash("text"), manifest.row_hash("text")).collect() == []


@pytest.mark.parametrize("levels", range(1, 9))
def test_every_node_has_a_place_of_its_own(levels):
    places = np.concatenate([manifest.address(levels, depth, np.arange(1 << depth)) for depth in range(levels)])
    assert sorted(places) == list(range((1 << levels) - 1))
    if levels == 4:  # the root and its children, then the subtrees of their four children
        assert manifest.address(4, 3, np.array([2, 3])).tolist() == [7, 8]
