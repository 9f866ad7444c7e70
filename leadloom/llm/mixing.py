"""Mix sources to target weights with a low-discrepancy schedule.

The mix consists of blocks of about equal size. Slot t of the schedule is the golden-ratio point
frac(t * phi), mapped through the cumulative target shares to a source, so that every stretch of
the mix is close to the target shares. The documents of a source lie in a shuffled line that starts over
when it ends; its target, to the word, is cut into as many blocks as the source has slots, and its k-th
slot takes the k-th block. So the schedule gives the order only, never the amount. Everything is DataFrame work: text never leaves the JVM and no source is gathered in one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from leadloom.llm.text_columns import word_count, words

GOLDEN = 0.6180339887498949
#: Slots of the schedule.
SLOTS = 1 << 18
#: Cells of [0, 1) by which points find their source in an equi-join.
_CELLS = 4096
#: Documents of a source summed up in one window group.
_GROUP_ROWS = 10_000
#: Groups that the documents of a source are dealt into when they take up its plan.
_SALTS = 32


def cyclic_weights(sources: DataFrame, weights: list[float]) -> DataFrame:
    """Give the rows of ``sources`` (by code point, null last) the weights in turn."""
    place = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    cycle = F.array(*[F.lit(float(w)) for w in weights])
    return sources.withColumn("weight", F.element_at(cycle, (place % len(weights) + 1).cast("int")))


def targets(sources: DataFrame, max_repeats: int) -> DataFrame:
    """Words to take from each source (``source, n_docs, source_size, weight`` gain ``target``).

    Targets share all words by weight; none exceeds ``max_repeats`` times its source's size, and
    what is above goes to the others by weight. Sorted by size per weight, the sources at their
    limit come first, so one pass of running sums finds the level of the rest.
    """
    everything = Window.partitionBy(F.lit(1))
    by_room = everything.orderBy(F.col("source_size") / F.col("weight"), F.col("source").asc_nulls_last())
    before = by_room.rowsBetween(Window.unboundedPreceding, -1)
    limit = F.col("source_size") * float(max_repeats)
    free = F.sum("source_size").over(everything) - F.coalesce(F.sum(limit).over(before), F.lit(0.0))
    rest = F.sum("weight").over(by_room.rowsBetween(Window.currentRow, Window.unboundedFollowing))
    levelled = sources.withColumn("_level", free / rest).withColumn("_full", limit <= F.col("_level") * F.col("weight"))
    level = F.min(F.when(~F.col("_full"), F.struct(limit / F.col("weight"), F.col("_level")))).over(everything)["_level"]
    target = F.when(F.col("_full"), limit).otherwise(level * F.col("weight"))
    return levelled.withColumn("target", target).drop("_level", "_full")


def schedule(targeted: DataFrame, slots: int = SLOTS) -> DataFrame:
    """The slots of the mix: ``slot, source, turn`` (turn: the slot's place among its source's, from 0).

    A source whose share is too small for any point shares one slot with another source.
    """
    spark = targeted.sparkSession
    line = Window.orderBy(F.col("source").asc_nulls_last())
    top = F.sum("target").over(line.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    total = F.sum("target").over(Window.partitionBy(F.lit(1)))
    shares = targeted.where("target > 0").select("source", (top / total).alias("high"), ((top - F.col("target")) / total).alias("low"))
    shares = shares.withColumn("cell", F.explode(F.sequence(F.floor(F.col("low") * _CELLS), F.floor(F.col("high") * _CELLS))))
    points = spark.range(slots).select(F.col("id").alias("slot"), ((F.col("id") + 0.5) * GOLDEN % 1.0).alias("point"))
    points = points.withColumn("cell", F.floor(F.col("point") * _CELLS))
    found = points.join(shares, "cell").where("point >= low AND point < high").select("slot", "source", F.lit(False).alias("shared"))
    shared = targeted.where("target > 0").select(F.pmod(F.xxhash64("source"), F.lit(slots)).alias("slot"), "source", F.lit(True).alias("shared"))
    found = found.unionByName(shared).withColumn("turn", F.row_number().over(Window.partitionBy("source").orderBy("shared", "slot")) - 1)
    return found.where("NOT shared OR turn = 0").drop("shared")


def mix_sources(
    docs: DataFrame, weights: list[float], max_repeats: int = 3, slots: int = SLOTS, size: Column | None = None, seed: int = 0
) -> DataFrame:
    """Take documents so that sources reach their target weights.

    ``docs`` has ``doc_id`` and ``source``; ``size`` is the number of words (counted in ``text`` if
    not given). Returns a row for each document and pass over its source that takes part of it, and
    one row for each document not taken: ``doc`` (struct of the input row), ``size, source_size,
    target``, ``pass`` (from 0), ``taken`` (words of the document in this pass, from its start or, when
    the mix ends there, up to there; 0 if none) and ``slot`` (where the mix has it; null if not taken).

    Null is a source of its own. Empty documents have size 0 and are not taken. Repeated rows are
    documents of their own. An empty table gives an empty result. Other columns may have any name.
    """
    size = word_count(F.col("text")) if size is None else size
    rows = docs.select(F.struct("*").alias("doc"), F.col("source").alias("source"), size.alias("size"), F.xxhash64("doc_id", F.lit(seed)).alias("shuffle"))
    sizes = docs.select("source", size.alias("size"))
    sources = sizes.groupBy("source").agg(F.count("*").alias("n_docs"), F.sum("size").alias("source_size"))
    targeted = targets(cyclic_weights(sources, weights), max_repeats)
    slotted = schedule(targeted, slots)
    counts = slotted.groupBy("source").agg(F.count("*").alias("n_slots"))
    plan = (
        targeted.join(counts.withColumnRenamed("source", "_source"), F.col("source").eqNullSafe(F.col("_source")), "left")
        .withColumn("quota", F.least(F.ceil("target"), F.col("source_size") * max_repeats).cast("long"))
        .select(F.col("source").alias("_source"), "n_docs", "source_size", "target", "n_slots", "quota")
    )

    rows = rows.withColumn("_salt", F.shiftrightunsigned("shuffle", 32) % _SALTS)
    plan = plan.withColumn("_of", F.explode(F.sequence(F.lit(0), F.lit(_SALTS - 1))))
    rows = rows.join(plan, F.col("source").eqNullSafe(F.col("_source")) & (F.col("_salt") == F.col("_of"))).drop("_source", "_salt", "_of")
    rows = rows.withColumn("part", F.pmod(F.col("shuffle"), F.ceil(F.col("n_docs") / _GROUP_ROWS)))
    parts = rows.groupBy("source", "part").agg(F.sum("size").alias("part_size"))
    earlier = Window.partitionBy("source").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = parts.select(F.col("source").alias("_source"), F.col("part").alias("_part"), F.coalesce(F.sum("part_size").over(earlier), F.lit(0)).alias("offset"))
    inside = Window.partitionBy("source", "part").orderBy("shuffle", "doc.doc_id").rowsBetween(Window.unboundedPreceding, -1)
    rows = rows.withColumn("within", F.coalesce(F.sum("size").over(inside), F.lit(0)))
    rows = rows.join(parts, F.col("source").eqNullSafe(F.col("_source")) & (F.col("part") == F.col("_part")))

    start = F.col("offset") + F.col("within")
    taken = F.array(*[F.greatest(F.lit(0), F.least(F.col("quota") - F.col("source_size") * p - start, F.col("size"))) for p in range(max_repeats)])
    rows = rows.select("doc", "source", "size", "source_size", "target", "quota", "n_slots", start.alias("start"), F.posexplode(taken).alias("pass", "taken"))
    rows = rows.where("taken > 0 OR pass = 0")
    turn = F.floor((F.col("start") + F.col("pass") * F.col("source_size")) / F.col("quota") * F.col("n_slots"))
    rows = rows.withColumn("_turn", F.when(F.col("taken") > 0, F.least(turn, F.col("n_slots") - 1)))
    slotted = slotted.withColumnRenamed("source", "_source")
    placed = rows.join(slotted, F.col("source").eqNullSafe(F.col("_source")) & (F.col("_turn") == F.col("turn")), "left")
    return placed.select("doc", "size", "source_size", "target", "pass", "taken", "slot")


def mixed_documents(docs: DataFrame, weights: list[float], max_repeats: int = 3) -> DataFrame:
    """The mix itself, in the columns of ``docs``: a row for each time a document is taken.

    Where the mix of a source ends inside a document, the row has the words up to there, with single
    spaces between. ``n_chars``, if
    there, is the length of the text taken.
    """
    mixed = mix_sources(docs, weights, max_repeats).where("taken > 0")
    first_words = F.array_join(F.slice(words(F.col("doc.text")), 1, F.col("taken").cast("int")), " ")
    text = F.when(F.col("taken") == F.col("size"), F.col("doc.text")).otherwise(first_words)
    new = {"text": text, "n_chars": F.length(text).cast("long")}
    return mixed.select(*[new.get(c, F.col(f"doc.`{c}`")).alias(c) for c in docs.columns])
