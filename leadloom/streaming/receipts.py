"""Streams over delivery receipts: send counts, delivery health and receipt merging."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from leadloom.operators.changes import record_delivery_receipts
from leadloom.streaming.common import (
    landing_stream,
    latest_per_key,
    read_batches,
    write_batch,
)

LATENESS = "7 days"

SEND_COUNT_SCHEMA = T.StructType(
    [
        T.StructField("day", T.DateType()),
        T.StructField("channel", T.StringType()),
        T.StructField("sent", T.LongType()),
    ]
)
HEALTH_SCHEMA = T.StructType(
    [
        T.StructField("window_start", T.TimestampNTZType()),
        T.StructField("channel", T.StringType()),
        T.StructField("attempts", T.LongType()),
        T.StructField("failures", T.LongType()),
        T.StructField("failure_rate", T.DoubleType()),
    ]
)
LOG_SCHEMA = T.StructType(
    [
        T.StructField("id", T.LongType()),
        T.StructField("lead_id", T.LongType()),
        T.StructField("channel", T.StringType()),
        T.StructField("sent_at", T.TimestampNTZType()),
        T.StructField("day", T.DateType()),
    ]
)
CONTACT_SCHEMA = T.StructType(
    [
        T.StructField("lead_id", T.LongType()),
        T.StructField("contacted_at", T.TimestampNTZType()),
    ]
)


def _event_time(receipts: DataFrame) -> DataFrame:
    """Receipts with ``t``: sent_at as an instant (the session is UTC), for watermarks.

    Repeats are told by ``t`` itself: Spark forgets old keys only if they hold the watermarked time.
    """
    return receipts.withColumn("t", F.col("sent_at").cast("timestamp"))


def start_send_counts(
    spark: SparkSession, source_dir: str, schema: StructType, out_dir: str, checkpoint: str, files_per_batch: int = 1
) -> StreamingQuery:
    """Successful sends per UTC day and channel, kept current as receipts land.

    Repeated sends are dropped with a watermark of seven days, which also bounds
    the de-duplication and window state; each micro-batch writes the days it changed.
    """
    receipts = _event_time(landing_stream(spark, source_dir, schema, files_per_batch))
    sends = (
        receipts.filter(F.col("ok"))
        .withWatermark("t", LATENESS)
        .dropDuplicates(["lead_id", "channel", "t"])
    )
    counts = sends.groupBy(F.window("t", "1 day").alias("w"), "channel").agg(F.count(F.lit(1)).alias("sent"))
    base = os.path.join(out_dir, "send_counts")

    def write(batch: DataFrame, batch_id: int) -> None:
        write_batch(
            batch.select(F.to_date(F.col("w.start")).alias("day"), "channel", "sent"), base, batch_id
        )

    return (
        counts.writeStream.outputMode("update")
        .foreachBatch(write)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )


def current_send_counts(spark: SparkSession, out_dir: str) -> DataFrame:
    """(day, channel, sent) as of the last micro-batch."""
    updates = read_batches(spark, os.path.join(out_dir, "send_counts"), SEND_COUNT_SCHEMA)
    return latest_per_key(updates, ["day", "channel"], ["sent"])


def start_delivery_health(
    spark: SparkSession, source_dir: str, schema: StructType, out_dir: str, checkpoint: str, files_per_batch: int = 1
) -> StreamingQuery:
    """Attempts and failures per channel in tumbling UTC hours, updated every micro-batch."""
    receipts = _event_time(landing_stream(spark, source_dir, schema, files_per_batch))
    once = receipts.withWatermark("t", LATENESS).dropDuplicates(["lead_id", "channel", "t", "ok"])
    hourly = once.groupBy(F.window("t", "1 hour").alias("w"), "channel").agg(
        F.count(F.lit(1)).alias("attempts"), F.count_if(~F.col("ok")).alias("failures")
    )
    base = os.path.join(out_dir, "delivery_health")

    def write(batch: DataFrame, batch_id: int) -> None:
        write_batch(
            batch.select(
                F.col("w.start").cast("timestamp_ntz").alias("window_start"),
                "channel",
                "attempts",
                "failures",
                (F.col("failures") / F.col("attempts")).alias("failure_rate"),
            ),
            base,
            batch_id,
        )

    return (
        hourly.writeStream.outputMode("update")
        .foreachBatch(write)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )


def current_delivery_health(spark: SparkSession, out_dir: str) -> DataFrame:
    """(window_start, channel, attempts, failures, failure_rate) as of the last micro-batch."""
    updates = read_batches(spark, os.path.join(out_dir, "delivery_health"), HEALTH_SCHEMA)
    return latest_per_key(updates, ["window_start", "channel"], ["attempts", "failures", "failure_rate"])


def start_receipt_merge(
    spark: SparkSession,
    source_dir: str,
    schema: StructType,
    leads_path: str,
    out_dir: str,
    checkpoint: str,
    files_per_batch: int = 1,
) -> StreamingQuery:
    """Append each new successful send to the send log once and record the contacts.

    Each micro-batch logs the sends not logged by an earlier batch, and records for
    every known lead its latest successful send in the batch. A replayed batch
    rewrites exactly its own output.
    """
    log_base = os.path.join(out_dir, "send_log")
    contact_base = os.path.join(out_dir, "contacts")
    receipts = landing_stream(spark, source_dir, schema, files_per_batch)

    def merge(batch: DataFrame, batch_id: int) -> None:
        session = batch.sparkSession
        leads = session.read.parquet(leads_path)
        earlier = read_batches(session, log_base, LOG_SCHEMA, before=batch_id)
        contacted, new_log = record_delivery_receipts(leads, batch, after_id=-(1 << 62))
        fresh = new_log.join(earlier.select("lead_id", "channel", "sent_at"), ["lead_id", "channel", "sent_at"], "left_anti")
        write_batch(fresh, log_base, batch_id)
        write_batch(contacted.select(F.col("id").alias("lead_id"), "contacted_at"), contact_base, batch_id)

    return (
        receipts.writeStream.foreachBatch(merge)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )


def current_receipt_merge(spark: SparkSession, out_dir: str) -> DataFrame:
    """(id, status, contacted_at, logged) for every lead the stream marked contacted."""
    contacts = read_batches(spark, os.path.join(out_dir, "contacts"), CONTACT_SCHEMA)
    logged = read_batches(spark, os.path.join(out_dir, "send_log"), LOG_SCHEMA).groupBy("lead_id").agg(
        F.count(F.lit(1)).alias("logged")
    )
    latest = contacts.groupBy("lead_id").agg(F.max("contacted_at").alias("contacted_at"))
    return latest.join(logged, "lead_id", "left").select(
        F.col("lead_id").alias("id"),
        F.lit("contacted").alias("status"),
        "contacted_at",
        F.coalesce(F.col("logged"), F.lit(0)).cast("long").alias("logged"),
    )
