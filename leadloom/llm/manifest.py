"""Merkle manifest of a dataset: one root hash that vouches for every row, and proofs that check rows one by one.

Rows are the leaves of one tree for each group (a language, say), and the groups' roots are the leaves of one last
tree. A tree is cut into aligned blocks of some levels each; the roots of its blocks are the leaves of the next tier of
blocks, until one block is left. A block is one row, whose hashes lie in van Emde Boas order: the upper half of
its levels first, then each subtree below it as a whole, and so on inside each half. Where a node lies follows from its
level and number alone, so a path from leaf to root touches few places next to each other.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F

from leadloom.operators.positions import add_position
from leadloom.session import stored_copy

#: Levels below the root of a block, unless told otherwise.
HEIGHT = 12

_LEFT, _RIGHT, _ALONE = 0, 1, 2
_STEP = np.dtype([("side", np.uint8), ("hash", np.uint8, 32)])
_BLOCK = "tree long, block long, first long, size long, n long, height int, hashes binary, top string"


def row_hash(*columns: str | Column) -> Column:
    """SHA-256 of a row: each value as its length in UTF-8 bytes, a colon and the value; ``-`` for null."""
    texts = [(F.col(c) if isinstance(c, str) else c).cast("string") for c in columns]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts]), 256)


def combined_hash(hashes: list[str]) -> str:
    return hashlib.sha256("".join(hashes).encode()).hexdigest()


def address(levels: int, depth: int, number: np.ndarray) -> np.ndarray:
    """Places of nodes in van Emde Boas order: ``number`` counts the nodes at ``depth`` of a full tree of ``levels``."""
    if levels == 1:
        return np.zeros_like(number)
    upper = levels // 2
    if depth < upper:
        return address(upper, depth, number)
    lower, below = levels - upper, depth - upper
    subtree = number >> below
    return (1 << upper) - 1 + subtree * ((1 << lower) - 1) + address(lower, below, number - (subtree << below))


def _build_block(nodes: pa.Table, most: int) -> pa.Table:
    """Hash up to ``most`` levels above the nodes of one block; a node without a partner is hashed alone."""
    nodes = nodes.sort_by("position")
    tree, position, size = (nodes[c][0].as_py() for c in ("tree", "position", "size"))
    height = min(most, (size - 1).bit_length())
    level = nodes["hash"].to_pylist()
    store = np.zeros(((2 << height) - 1, 32), dtype=np.uint8)
    for depth in range(height, -1, -1):
        if depth < height:
            level = [combined_hash(level[i : i + 2]) for i in range(0, len(level), 2)]
        store[address(height + 1, depth, np.arange(len(level)))] = np.frombuffer(bytes.fromhex("".join(level)), dtype=np.uint8).reshape(-1, 32)
    columns = {"tree": tree, "block": position >> most, "first": position, "size": size, "n": len(nodes), "height": height, "hashes": store.tobytes(), "top": level[0]}
    return pa.table({name: pa.array([value], pa.int32() if name == "height" else None) for name, value in columns.items()})


def _steps(block: dict, position: np.ndarray) -> np.ndarray:
    """The siblings of nodes at ``position``, one row for each node and one column for each level of the block."""
    height, count = block["height"], block["n"]
    store = np.frombuffer(block["hashes"], dtype=np.uint8).reshape(-1, 32)
    number = position - block["first"]
    steps = np.zeros((len(number), height), dtype=_STEP)
    for i in range(height):
        sibling = number ^ 1
        there = sibling < count
        steps["side"][:, i] = np.where(there, np.where(sibling < number, _LEFT, _RIGHT), _ALONE)
        steps["hash"][there, i] = store[address(height + 1, height - i, sibling[there])]
        number, count = number >> 1, (count + 1) // 2
    return steps


def fold(leaf: str, steps: list[tuple[int, str]]) -> str:
    """The root that follows from a leaf and its siblings."""
    for side, sibling in steps:
        leaf = combined_hash([sibling, leaf] if side == _LEFT else [leaf, sibling] if side == _RIGHT else [leaf])
    return leaf


def _blocks_of(nodes: DataFrame, height: int) -> GroupedData:
    return nodes.groupBy("tree", F.shiftright("position", height))


def _path_of(nodes: DataFrame, blocks: DataFrame, height: int) -> DataFrame:
    """The nodes of a tier with their siblings up to the root."""
    return _blocks_of(nodes, height).cogroup(blocks.groupBy("tree", "block")).applyInArrow(_extend, "tree long, position long, path binary, subroot string, root string")


def build_tiers(nodes: DataFrame, height: int) -> list[DataFrame]:
    """All blocks of every tree, lowest tier first. ``nodes``: ``tree, position, size`` (nodes of the tree) and ``hash``."""
    largest = nodes.agg(F.max("size")).first()[0] or 1
    tiers: list[DataFrame] = []
    while not tiers or largest > 1:
        blocks = _blocks_of(nodes, height).applyInArrow(lambda block: _build_block(block, height), _BLOCK)
        tiers.append(stored_copy(blocks, "manifest-blocks"))
        nodes = tiers[-1].select("tree", F.col("block").alias("position"), F.ceil(F.col("size") / (1 << height)).alias("size"), F.col("top").alias("hash"))
        largest = -(-largest >> height)
    return tiers


def _extend(nodes: pa.Table, blocks: pa.Table) -> pa.Table:
    """Lead every node of a block to the root: its siblings in the block, then those of the block itself."""
    block = blocks.to_pylist()[0]
    steps = _steps(block, nodes["position"].to_numpy())
    paths = pa.array([s.tobytes() + block["path"] for s in steps], pa.binary())
    n = len(nodes)
    return pa.table({"tree": nodes["tree"], "position": nodes["position"], "path": paths, "subroot": [block["subroot"]] * n, "root": [block["root"]] * n})


def descend(tiers: list[DataFrame], above: DataFrame, height: int) -> DataFrame:
    """The lowest blocks with the ``path`` from their top to the root. ``above``: ``tree, path, subroot, root`` for each tree."""
    blocks = tiers[-1].join(above, "tree")
    for lower in reversed(tiers[:-1]):
        paths = _path_of(lower.select("tree", F.col("block").alias("position")), blocks, height)
        blocks = lower.join(paths.withColumnRenamed("position", "block"), ["tree", "block"])
    return blocks


def _check(rows: pa.Table, blocks: pa.Table) -> pa.Table:
    """Fold every row of a block, as it reads now, to the root."""
    block = blocks.to_pylist()[0]
    above = [(int(s["side"]), s["hash"].tobytes().hex()) for s in np.frombuffer(block["path"], dtype=_STEP)]
    proofs, folded = [], []
    for leaf, steps in zip(rows["found"].to_pylist(), _steps(block, rows["position"].to_numpy()), strict=True):
        text = steps["hash"].tobytes().hex()
        path = [(side, text[64 * i : 64 * i + 64]) for i, side in enumerate(steps["side"].tolist())] + above
        proofs.append(combined_hash([sibling for side, sibling in path if side != _ALONE]))
        folded.append(fold(leaf, path))
    n = len(rows)
    columns = {"row": rows["row"], "leaf": rows["hash"], "subroot": [block["subroot"]] * n, "root": [block["root"]] * n}
    return pa.table(columns | {"proof_sha256": proofs, "folded_root": folded})


def audit_rows(docs: DataFrame, recorded: Column, found: Column, group: str = "lang", order: str = "doc_id", height: int = HEIGHT) -> DataFrame:
    """Build the manifest over ``recorded`` row hashes, and check each row's ``found`` hash against it.

    Rows of a group are ordered by ``order``, then by hash; groups by value; nulls come first in both. Every row has one
    result, repeated rows included: ``order``'s column, ``leaf`` (the recorded hash), ``subroot`` (its group's root), ``root``,
    ``proof_sha256`` (hash of its siblings from leaf to root), ``folded_root`` (what the found hash and the siblings lead
    to) and ``verified`` (that this is the root). An empty table gives no rows. No other column is read.
    """
    rows = docs.select(F.col(group).alias("group"), F.struct(F.col(order)).alias("row"), recorded.alias("hash"), found.alias("found"))
    rows = add_position(rows, [F.asc_nulls_first("group"), F.asc_nulls_first("row"), F.asc("hash"), F.asc("found")], "place")
    # A group is known by the place of its first row, so that null needs no care from here on.
    groups = stored_copy(rows.groupBy("group").agg(F.min("place").alias("tree"), F.count("*").alias("size")), "manifest-groups")
    same = F.col("r.group").eqNullSafe(F.col("g.group"))
    leaves = rows.alias("r").join(groups.alias("g"), same).select("tree", (F.col("place") - F.col("tree")).alias("position"), "size", "hash", "found", "row")
    leaves = stored_copy(leaves, "manifest-leaves")
    tiers = build_tiers(leaves.select("tree", "position", "size", "hash"), height)

    subroots = tiers[-1].select(F.col("tree").alias("group"), F.col("top").alias("hash"))
    n_groups = groups.count()
    top = add_position(subroots, [F.col("group")], "position").select(F.lit(0).cast("long").alias("tree"), "position", F.lit(n_groups).cast("long").alias("size"), "group", "hash")
    top = stored_copy(top, "manifest-subroots")
    top_tiers = build_tiers(top.drop("group"), height)
    start = top_tiers[-1].select("tree", F.lit(b"").alias("path"), F.lit("").alias("subroot"), F.col("top").alias("root"))
    above = _path_of(top.select("tree", "position"), descend(top_tiers, start, height), height)
    above = above.select("position", "path", "root").join(top, "position").select(F.col("group").alias("tree"), "path", F.col("hash").alias("subroot"), "root")

    blocks = descend(tiers, above, height)
    result = f"row {leaves.schema['row'].dataType.simpleString()}, leaf string, subroot string, root string, proof_sha256 string, folded_root string"
    checked = _blocks_of(leaves, height).cogroup(blocks.groupBy("tree", "block")).applyInArrow(_check, result)
    return checked.select("row.*", "leaf", "subroot", "root", "proof_sha256", "folded_root", (F.col("folded_root") == F.col("root")).alias("verified"))
