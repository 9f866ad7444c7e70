"""Positions in a total order, computed without funnelling all rows through one task.

A window ``row_number()`` without ``partitionBy`` moves every row into a single
partition. Here the rows are range-partitioned and sorted instead; each partition
numbers its own rows and adds the number of rows held by the partitions before it.
The per-partition counts are one row per partition, so that side table is bounded
by the partition count, not by the data.

The sorted rows are checkpointed once (the counts and the numbering then read the
same materialized rows), and the input is held only while the range partitioner
samples it and the sort runs, so an expensive upstream plan is computed once.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from leadloom.session import cut_lineage

_LOW_BITS = (1 << 33) - 1


def add_position(df: DataFrame, order: Sequence[Column], name: str, base: int = 0) -> DataFrame:
    """Add ``name``: the row's position in ``order`` (which should be total), from ``base``."""
    # The range partitioner samples its input in a job of its own before sorting it:
    # hold the input until the sorted rows are materialized.
    held = df.persist(StorageLevel.MEMORY_AND_DISK)
    tagged = cut_lineage(
        held.orderBy(*order)
        .withColumn("_lp_part", F.spark_partition_id())
        .withColumn("_lp_mid", F.monotonically_increasing_id())
    )
    held.unpersist()
    counts = tagged.groupBy("_lp_part").agg(F.count(F.lit(1)).alias("_lp_n"))
    offsets = counts.select(
        "_lp_part",
        F.coalesce(
            F.sum("_lp_n").over(
                Window.orderBy("_lp_part").rowsBetween(Window.unboundedPreceding, -1)
            ),
            F.lit(0),
        ).alias("_lp_offset"),
    )
    return (
        tagged.join(F.broadcast(offsets), "_lp_part")
        .withColumn(
            name,
            (F.col("_lp_offset") + F.col("_lp_mid").bitwiseAND(F.lit(_LOW_BITS)) + F.lit(base)).cast(
                "long"
            ),
        )
        .drop("_lp_part", "_lp_mid", "_lp_offset")
    )


def top_ranked(
    df: DataFrame, order: Sequence[Column], k: int | None, name: str = "rank", base: int = 0
) -> DataFrame:
    """The first ``k`` rows of ``order`` (all rows when ``k`` is None), numbered from ``base``.

    With a ``k`` this plans as a top-k and numbers the survivors; all rows are numbered
    with :func:`add_position`.
    """
    if k is not None:
        top = df.orderBy(*order).limit(max(k, 0))
        return top.withColumn(name, (F.row_number().over(Window.orderBy(*order)) - 1 + base).cast("int"))
    ranked = add_position(df, order, name, base)
    return ranked.withColumn(name, F.col(name).cast("int"))
