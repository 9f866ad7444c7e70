"""Dashboard counts kept current from a stream of lead inserts and status changes."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from leadloom.streaming.common import BATCH, batch_path, landing_stream, read_batches, run_until_caught_up, write_batch

# A change: an insert carries the lead's source and status, an edit the new status.
# ``ord`` puts the changes of a lead in order, its insert first.
CHANGE_SCHEMA = T.StructType(
    [
        T.StructField("ord", T.LongType()),
        T.StructField("lead_id", T.LongType()),
        T.StructField("is_insert", T.BooleanType()),
        T.StructField("source", T.StringType()),
        T.StructField("status", T.StringType()),
    ]
)
DELTA_SCHEMA = "dimension STRING, value STRING, delta BIGINT"
_CHANGE = T.StructType([CHANGE_SCHEMA["ord"], CHANGE_SCHEMA["source"], CHANGE_SCHEMA["status"]])
# A lead's insert and newest status edit, after a micro-batch and before it.
STANDING_SCHEMA = T.StructType(
    [CHANGE_SCHEMA["lead_id"], *(T.StructField(c, _CHANGE) for c in ("insert", "edit", "insert_before", "edit_before"))]
)
COUNT_SCHEMA = T.StructType(
    [
        T.StructField("dimension", T.StringType()),
        T.StructField("value", T.StringType()),
        T.StructField("count", T.LongType()),
    ]
)


def merge_changes(known: DataFrame, changes: DataFrame) -> DataFrame:
    """Every lead that ``changes`` touch, with its insert and newest status edit before and after them.

    The edit with the greatest ``ord`` sets the status, in whatever order changes arrive. Repeated inserts are one.
    """
    row = F.struct("ord", "source", "status")
    arrived = changes.where("is_insert OR lead_id IS NOT NULL").select(
        "lead_id", F.when(F.col("is_insert"), row).alias("insert"), F.when(~F.col("is_insert"), row).alias("edit"), F.lit(True).alias("new")
    )
    earlier = F.when(~F.col("new"), F.col("insert")), F.when(~F.col("new"), F.col("edit"))
    merged = known.select("lead_id", "insert", "edit", F.lit(False).alias("new")).unionByName(arrived).groupBy("lead_id").agg(
        F.min(earlier[0]).alias("insert_before"), F.max(earlier[1]).alias("edit_before"),
        F.min("insert").alias("insert"), F.max("edit").alias("edit"), F.max("new").alias("new"),
    )
    return merged.where("new").drop("new")


def count_moves(merged: DataFrame) -> DataFrame:
    """What merged changes add to the counts: (dimension, value, delta). Edits of leads that have not arrived don't count yet."""

    def counted(insert: str, edit: str, delta: int) -> DataFrame:
        status = F.when(F.col(edit).isNotNull(), F.col(f"{edit}.status")).otherwise(F.col(f"{insert}.status"))
        values = {"total": F.lit(None).cast("string"), "source": F.col(f"{insert}.source"), "status": status}
        places = [F.struct(F.lit(d).alias("dimension"), v.alias("value"), F.lit(delta).alias("delta")) for d, v in values.items()]
        return merged.where(F.col(insert).isNotNull()).select(F.inline(F.array(*places)))

    moves = counted("insert_before", "edit_before", -1).unionByName(counted("insert", "edit", 1))
    return moves.groupBy("dimension", "value").agg(F.sum("delta").alias("delta")).where("delta <> 0")


def start_lead_stats(
    spark: SparkSession, source_dir: str, out_dir: str, checkpoint: str, files_per_batch: int = 1
) -> StreamingQuery:
    """Keep (dimension, value, count) current; every micro-batch writes the full counts.

    Two streams run one after the other. The first stores how the leads it touches stand, beside its progress, and lands
    what that adds to the counts. The second sums that up; its running counts are state too. Returns the second.
    """
    changes = landing_stream(spark, source_dir, CHANGE_SCHEMA, files_per_batch)
    standings = os.path.join(checkpoint, "standings")
    landed = os.path.join(out_dir, "lead_stats_deltas")

    def merge(batch: DataFrame, batch_id: int) -> None:
        session = batch.sparkSession
        write_batch(merge_changes(read_batches(session, standings, STANDING_SCHEMA, before=batch_id), batch), standings, batch_id)
        merged = session.read.schema(STANDING_SCHEMA).parquet(batch_path(standings, batch_id))
        write_batch(count_moves(merged).coalesce(1), landed, batch_id)

    run_until_caught_up(
        changes.writeStream.foreachBatch(merge)
        .option("checkpointLocation", os.path.join(checkpoint, "changes"))
        .trigger(availableNow=True)
        .start()
    )
    base = os.path.join(out_dir, "lead_stats")
    deltas = spark.readStream.schema(DELTA_SCHEMA).option("recursiveFileLookup", "true").parquet(landed)
    counts = deltas.groupBy("dimension", "value").agg(F.sum("delta").alias("count"))
    return (
        counts.writeStream.outputMode("complete")
        .foreachBatch(lambda batch, batch_id: write_batch(batch, base, batch_id))
        .option("checkpointLocation", os.path.join(checkpoint, "counts"))
        .trigger(availableNow=True)
        .start()
    )


def current_lead_stats(spark: SparkSession, out_dir: str) -> DataFrame:
    """The latest counts, without groups that dropped to zero (the total always stays)."""
    written = read_batches(spark, os.path.join(out_dir, "lead_stats"), COUNT_SCHEMA)
    last = written.agg(F.max(BATCH)).scalar()
    latest = written.filter((F.col(BATCH) == last) & (F.col("count") != 0)).drop(BATCH)
    # The total is there even before the first lead.
    total = latest.filter("dimension = 'total'").agg(F.coalesce(F.sum("count"), F.lit(0)).alias("count"))
    return latest.filter("dimension <> 'total'").unionByName(
        total.select(F.lit("total").alias("dimension"), F.lit(None).cast("string").alias("value"), "count")
    )
