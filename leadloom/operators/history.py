"""Rebuilding the leads table from everything that ever landed."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from leadloom.operators.changes import refresh_leads_state
from leadloom.operators.leads import LEAD_COLUMNS, RAW_FIELDS, apply_insert_defaults, dedupe_key_columns, lead_score
from leadloom.operators.positions import add_position
from leadloom.session import cut_lineage

KEY = ["_k_source", "_k_name", "_k_phone", "_k_job"]


def first_leads(landed: DataFrame, lines: DataFrame, stored: DataFrame) -> DataFrame:
    """The first candidate of each de-duplication key as a new lead, with ``KEY`` and all stored columns.

    ``landed`` has ``seq, at`` and raw lead fields, ``lines`` has ``import_id, at``, the same fields and
    ``priority``. Candidates count by time ``at`` (NULL first), landed responses before lines. A lead takes the
    smallest stored id of its key; leads that are new get ids above every stored one. ``created_at`` is ``at``.
    """
    landed = landed.select("at", F.lit(0).alias("kind"), F.col("seq").alias("n"), *RAW_FIELDS)
    lines = lines.select("at", F.lit(1).alias("kind"), F.col("import_id").alias("n"), *RAW_FIELDS, "priority")
    rows = apply_insert_defaults(landed.unionByName(lines, allowMissingColumns=True))
    rows = rows.where("source IS NOT NULL AND name IS NOT NULL").select("*", *dedupe_key_columns())
    fields = ["at", "kind", "n", *RAW_FIELDS, "priority", "status"]
    firsts = rows.groupBy(*KEY).agg(F.min(F.struct(*fields)).alias("lead")).select(*KEY, "lead.*")
    ids = stored.select("id", *dedupe_key_columns()).groupBy(*KEY).agg(F.min("id").alias("id"))
    known = cut_lineage(firsts.join(ids, KEY, "left").withColumn("score", lead_score()))
    above = stored.agg(F.coalesce(F.max("id"), F.lit(0)).cast("long")).scalar()
    new = add_position(known.where("id IS NULL"), [F.col(c) for c in ("at", "kind", "n", *KEY)], "position", base=1)
    new = new.withColumn("id", above + F.col("position"))
    return known.where("id IS NOT NULL").unionByName(new.select(*known.columns)).select(
        *KEY,
        *[
            F.col("at").cast("timestamp_ntz").alias(c) if c == "created_at"
            else F.lit(None).cast("string").alias(c) if c == "follow_up_date"
            else F.lit(None).cast("timestamp_ntz").alias(c) if c == "contacted_at"
            else F.col(c)
            for c in LEAD_COLUMNS
        ],
    )


def readdress(events: DataFrame, stored: DataFrame, leads: DataFrame) -> DataFrame:
    """``events`` with the id that their lead has in ``leads`` as ``new_id``; NULL if it isn't there.

    An event names a stored lead by ``lead_id``; the stored lead's key tells which rebuilt one it is.
    """
    keys = stored.select(F.col("id").alias("lead_id"), *dedupe_key_columns())
    moved = keys.join(leads.select(*KEY, F.col("id").alias("new_id")), KEY).select("lead_id", "new_id").distinct()
    return events.join(moved, "lead_id", "left")


def replay(leads: DataFrame, stored: DataFrame, edits: DataFrame, receipts: DataFrame) -> DataFrame:
    """Rebuilt leads after all edits and successful receipts; events of other leads change nothing."""

    def own(events: DataFrame) -> DataFrame:
        moved = readdress(events, stored, leads).where("new_id IS NOT NULL")
        return moved.drop("lead_id").withColumnRenamed("new_id", "lead_id")

    return refresh_leads_state(leads.select(*LEAD_COLUMNS), own(edits), own(receipts))


def unmatched_events(leads: DataFrame, stored: DataFrame, edits: DataFrame, receipts: DataFrame) -> DataFrame:
    """``kind, event_id, lead_id`` of edits and receipts that belong to no rebuilt lead."""
    edits = edits.select(F.lit("edit").alias("kind"), F.col("seq").alias("event_id"), "lead_id")
    receipts = receipts.select(F.lit("receipt").alias("kind"), F.col("receipt_id").alias("event_id"), "lead_id")
    lost = readdress(edits.unionByName(receipts), stored, leads).where("new_id IS NULL")
    return lost.select("kind", "event_id", "lead_id")
