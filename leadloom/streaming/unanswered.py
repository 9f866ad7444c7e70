"""Planned messages that the sender never reports on, found as the outbox and its receipts arrive."""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from leadloom.streaming.common import BATCH, batch_path, landing_stream, read_batches, write_batch
from leadloom.streaming.receipts import LATENESS

UNANSWERED_SCHEMA = T.StructType(
    [
        T.StructField("message_id", T.LongType()),
        T.StructField("lead_id", T.LongType()),
        T.StructField("channel", T.StringType()),
        T.StructField("planned_at", T.TimestampNTZType()),
        T.StructField("due_at", T.TimestampNTZType()),
    ]
)
# A landed message, which has no ``sent_at``, or a landed receipt, which has nothing of a message.
EVENT_SCHEMA = T.StructType([*UNANSWERED_SCHEMA, T.StructField("sent_at", T.TimestampNTZType())])
# The latest times in a micro-batch.
LATEST_SCHEMA = T.StructType([T.StructField(c, T.TimestampNTZType()) for c in ("planned_at", "sent_at")])


def unanswered(messages: DataFrame, receipts: DataFrame) -> DataFrame:
    """Messages without any receipt for their lead and channel sent from ``planned_at`` to ``due_at``, bounds included."""
    sent = receipts.select(F.col("lead_id").alias("_lead"), F.col("channel").alias("_channel"), F.col("sent_at").alias("_sent"))
    same = (F.col("lead_id") == F.col("_lead")) & (F.col("channel") == F.col("_channel"))
    return messages.join(sent, same & F.col("_sent").between(F.col("planned_at"), F.col("due_at")), "left_anti")


def settled_until(latest: DataFrame) -> Column:
    """The time before which no more messages or receipts are expected, after micro-batches with these latest times."""
    planned, sent = latest.agg(F.max("planned_at") - F.expr("INTERVAL 1 HOUR"), F.max("sent_at") - F.expr(f"INTERVAL {LATENESS}")).first()
    return F.lit(str(min(planned, sent) if planned and sent else dt.datetime.min)).cast("timestamp_ntz")


def start_unanswered(
    spark: SparkSession, outbox_dir: str, outbox_schema: StructType, receipts_dir: str, receipts_schema: StructType,
    out_dir: str, checkpoint: str, hours: int = 24, files_per_batch: int = 1,
) -> StreamingQuery:
    """Report every unanswered message once, when its time and the receipts' lateness allowance have passed.

    Time passes with the rows of both streams, so a message is reported only after later messages and receipts have landed.
    Both wait beside the stream's progress. A message is compared with receipts only once, in the micro-batch that settles
    it; rows too old to matter are not read again.
    """
    events_base, latest_base = (os.path.join(checkpoint, p) for p in ("events", "latest"))
    base = os.path.join(out_dir, "unanswered")
    planned = landing_stream(spark, outbox_dir, outbox_schema, files_per_batch).select(
        "message_id", "lead_id", "channel", F.col("planned_at").cast("timestamp_ntz").alias("planned_at")
    ).withColumn("due_at", F.col("planned_at") + F.expr(f"INTERVAL {int(hours)} HOURS"))
    sent = landing_stream(spark, receipts_dir, receipts_schema, files_per_batch).select(
        "lead_id", "channel", F.col("sent_at").cast("timestamp_ntz").alias("sent_at")
    )

    def settle(batch: DataFrame, batch_id: int) -> None:
        session = batch.sparkSession
        write_batch(batch, events_base, batch_id)
        landed = session.read.schema(EVENT_SCHEMA).parquet(batch_path(events_base, batch_id))
        write_batch(landed.agg(F.max("planned_at").alias("planned_at"), F.max("sent_at").alias("sent_at")), latest_base, batch_id)
        latest = read_batches(session, latest_base, LATEST_SCHEMA, before=batch_id + 1)
        before, now = settled_until(latest.where(F.col(BATCH) < batch_id)), settled_until(latest)
        events = read_batches(session, events_base, EVENT_SCHEMA, before=batch_id + 1)
        # Messages whose time has passed since the last micro-batch, or had when they landed.
        due = events.where((F.col("due_at") < now) & ((F.col("due_at") >= before) | (F.col(BATCH) == batch_id)))
        oldest = due.agg(F.coalesce(F.min("planned_at"), now)).first()[0]
        receipts = events.where(F.col("sent_at").between(F.lit(str(oldest)).cast("timestamp_ntz"), now))
        write_batch(unanswered(due, receipts).select(*UNANSWERED_SCHEMA.names), base, batch_id)

    return (
        planned.unionByName(sent, allowMissingColumns=True).writeStream.foreachBatch(settle)
        .option("checkpointLocation", os.path.join(checkpoint, "progress"))
        .trigger(availableNow=True)
        .start()
    )


def current_unanswered(spark: SparkSession, out_dir: str) -> DataFrame:
    """Every message reported so far."""
    return read_batches(spark, os.path.join(out_dir, "unanswered"), UNANSWERED_SCHEMA).drop(BATCH)
