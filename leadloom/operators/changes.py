"""Changes to stored leads: user edits, bulk status, delivery receipts.

Parquet tables take no UPDATE, so every change returns new DataFrames that a job
writes as a new snapshot next to the one it read.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from leadloom.operators.leads import LEAD_COLUMNS

EDITABLE_FIELDS = ("status", "priority", "notes", "follow_up_date")


def _last(field: str, order: Column, value: Column) -> Column:
    """The value of the latest event on one field, wrapped so that a NULL value still wins."""
    return F.max(F.when(F.col("field") == field, F.struct(order.alias("o"), value.alias("v"))))


def latest_edits(edits: DataFrame) -> DataFrame:
    """Per lead: the last edit (greatest seq) of each editable field, as structs.

    One grouped aggregation with map-side combining, so a lead with very many
    edits is reduced before the shuffle.
    """
    valid = edits.filter(F.col("field").isin(*EDITABLE_FIELDS))
    return valid.groupBy("lead_id").agg(
        *[_last(f, F.col("seq"), F.col("value")).alias(f"_e_{f}") for f in EDITABLE_FIELDS]
    )


def apply_lead_edits(leads: DataFrame, edits: DataFrame) -> DataFrame:
    """Leads with each field's last edit applied (NULL clears); all other columns kept."""
    last = latest_edits(edits)
    joined = leads.join(last, leads["id"] == last["lead_id"], "left")
    updated = {
        f: F.when(F.col(f"_e_{f}").isNotNull(), F.col(f"_e_{f}.v")).otherwise(F.col(f)) for f in EDITABLE_FIELDS
    }
    return joined.select(*[updated[c].alias(c) if c in updated else F.col(c) for c in LEAD_COLUMNS])


def bulk_set_status(
    leads: DataFrame,
    status: str = "skipped",
    ids: DataFrame | Iterable[int] | None = None,
    created_before: str = "2026-04-01 00:00:00",
) -> DataFrame:
    """Leads with ``status`` set on the given ids (repeats count once; unknown ids do nothing).

    Without ids, the set is the untouched leads: status ``new`` created before
    ``created_before``.
    """
    if ids is None:
        hit = (F.col("status") == "new") & (F.col("created_at") < F.lit(created_before).cast("timestamp_ntz"))
        return leads.select(
            *[F.when(hit, F.lit(status)).otherwise(F.col(c)).alias(c) if c == "status" else F.col(c) for c in LEAD_COLUMNS]
        )
    if not isinstance(ids, DataFrame):
        ids = leads.sparkSession.createDataFrame([(int(i),) for i in ids], "id long")
    marks = ids.select(F.col("id").alias("_hit_id")).distinct()
    joined = leads.join(marks, leads["id"] == marks["_hit_id"], "left")
    return joined.select(
        *[
            F.when(F.col("_hit_id").isNotNull(), F.lit(status)).otherwise(F.col(c)).alias(c) if c == "status" else F.col(c)
            for c in LEAD_COLUMNS
        ]
    )


def record_delivery_receipts(leads: DataFrame, receipts: DataFrame, after_id: int = 0) -> tuple[DataFrame, DataFrame]:
    """Merge the receipts after ``after_id`` into the send log and the leads.

    Returns (``contacted``, ``new_log``). ``contacted`` has one row per known lead
    with a successful receipt in the batch: id, status ``contacted``, contacted_at
    (its latest successful send) and ``logged`` (its newly logged sends).
    ``new_log`` holds the successful sends not logged before, once each. Replaying
    the batch logs nothing new and sets the same times.
    """
    ok = receipts.filter(F.col("ok"))
    before = ok.filter(F.col("receipt_id") <= after_id).select("lead_id", "channel", "sent_at").distinct()
    batch = (
        ok.filter(F.col("receipt_id") > after_id)
        .groupBy("lead_id", "channel", "sent_at")
        .agg(F.min("receipt_id").alias("receipt_id"))
    )
    new_log = batch.join(before, ["lead_id", "channel", "sent_at"], "left_anti").select(
        F.col("receipt_id").alias("id"), "lead_id", "channel", "sent_at", F.to_date("sent_at").alias("day")
    )
    per_lead = batch.groupBy("lead_id").agg(F.max("sent_at").alias("contacted_at"))
    logged = new_log.groupBy("lead_id").agg(F.count(F.lit(1)).alias("logged"))
    contacted = (
        leads.select("id")
        .join(per_lead, F.col("id") == per_lead["lead_id"])
        .drop("lead_id")
        .join(logged, F.col("id") == logged["lead_id"], "left")
        .select(
            "id",
            F.lit("contacted").alias("status"),
            "contacted_at",
            F.coalesce(F.col("logged"), F.lit(0)).cast("long").alias("logged"),
        )
    )
    return contacted, new_log


def apply_contacts(leads: DataFrame, contacted: DataFrame) -> DataFrame:
    """Leads with status and contacted_at taken from ``contacted`` where present."""
    c = contacted.select(F.col("id").alias("_c_id"), F.col("contacted_at").alias("_c_at"))
    joined = leads.join(c, leads["id"] == c["_c_id"], "left")
    hit = F.col("_c_id").isNotNull()
    return joined.select(
        *[
            F.when(hit, F.lit("contacted")).otherwise(F.col(c)).alias(c)
            if c == "status"
            else F.when(hit, F.col("_c_at")).otherwise(F.col(c)).alias(c)
            if c == "contacted_at"
            else F.col(c)
            for c in LEAD_COLUMNS
        ]
    )


def refresh_leads_state(leads: DataFrame, edits: DataFrame, receipts: DataFrame) -> DataFrame:
    """Current state of every lead after replaying edits and successful receipts by time.

    Events apply in event-time order; at equal times receipts come first, then by
    seq or receipt_id. A receipt sets status ``contacted`` and contacted_at. The
    whole replay is one grouped aggregation of ordered structs per lead.
    """
    edit_events = edits.filter(F.col("field").isin(*EDITABLE_FIELDS)).select(
        "lead_id", "field", "value",
        F.struct(F.col("edited_at").alias("t"), F.lit(1).alias("kind"), F.col("seq").alias("n")).alias("order"),
    )
    receipt_events = receipts.filter(F.col("ok")).select(
        "lead_id",
        F.lit("status").alias("field"),
        F.lit("contacted").alias("value"),
        F.struct(F.col("sent_at").alias("t"), F.lit(0).alias("kind"), F.col("receipt_id").alias("n")).alias("order"),
    )
    events = edit_events.unionByName(receipt_events)
    last = events.groupBy("lead_id").agg(
        *[_last(f, F.col("order"), F.col("value")).alias(f"_e_{f}") for f in EDITABLE_FIELDS],
        F.max(F.when(F.col("order.kind") == 0, F.col("order.t"))).alias("_sent"),
    )
    joined = leads.join(last, leads["id"] == last["lead_id"], "left")
    cols = []
    for c in LEAD_COLUMNS:
        if c in EDITABLE_FIELDS:
            cols.append(F.when(F.col(f"_e_{c}").isNotNull(), F.col(f"_e_{c}.v")).otherwise(F.col(c)).alias(c))
        elif c == "contacted_at":
            cols.append(F.coalesce(F.col("_sent"), F.col(c)).alias(c))
        else:
            cols.append(F.col(c))
    return joined.select(*cols)


def lead_status_history(leads: DataFrame, edits: DataFrame, receipts: DataFrame) -> DataFrame:
    """(lead_id, status, valid_from, valid_to): the periods each lead spent in a status, since it was created.

    Every lead starts as ``new``. Events apply as in :func:`refresh_leads_state`; those dated before the
    lead count from its creation. Events of one moment are reduced to the last before the periods are cut.
    """
    created = leads.select(F.col("id").alias("lead_id"), "created_at")
    moved = edits.filter(F.col("field") == "status").select(
        "lead_id", F.struct(F.col("edited_at").alias("t"), F.lit(1).alias("kind"), F.col("seq").alias("n")).alias("order"), "value"
    )
    sent = receipts.filter(F.col("ok")).select(
        "lead_id", F.struct(F.col("sent_at").alias("t"), F.lit(0).alias("kind"), F.col("receipt_id").alias("n")).alias("order"),
        F.lit("contacted").alias("value"),
    )
    events = moved.unionByName(sent).join(created, "lead_id").select(
        "lead_id", F.greatest("order.t", "created_at").alias("valid_from"), "order", "value"
    )
    # A NULL order sorts before every event.
    start = created.select("lead_id", F.col("created_at").alias("valid_from"), F.lit(None).alias("order"), F.lit("new").alias("value"))
    moments = events.unionByName(start).groupBy("lead_id", "valid_from").agg(F.max(F.struct("order", "value")).alias("last"))
    by_time = Window.partitionBy("lead_id").orderBy("valid_from")
    status = F.col("last.value")
    changes = moments.select(
        "lead_id", status.alias("status"), "valid_from",
        (F.row_number().over(by_time) == 1).alias("first"), F.lag(status).over(by_time).alias("before"),
    ).filter(F.col("first") | ~F.col("status").eqNullSafe(F.col("before")))
    return changes.select("lead_id", "status", "valid_from", F.lead("valid_from").over(by_time).alias("valid_to"))


#: Statuses that show that a lead reached a stage, now or before.
STAGES = {"contacted": ("contacted", "replied", "won", "lost"), "replied": ("replied", "won", "lost"), "won": ("won",)}


def conversion_cohorts(history: DataFrame, as_of: str, weeks: int = 12) -> DataFrame:
    """(cohort, week, leads, contacted, replied, won): how far the leads created in one week got within ``week`` weeks of their creation.

    ``history`` is what :func:`lead_status_history` gives. A lead keeps a stage once it reached it. Only weeks that were over
    for the whole cohort on ``as_of`` are given, so young leads don't lower the rates.
    """
    reached = [F.min(F.when(F.col("status").isin(*found), F.col("valid_from"))).alias(stage) for stage, found in STAGES.items()]
    leads = history.groupBy("lead_id").agg(F.min("valid_from").alias("created"), *reached)
    # The week in which a stage was reached, from 1. Leads alike in all of them are counted before weeks are laid out.
    alike = [(F.floor(F.timestamp_diff("MICROSECOND", F.col("created"), F.col(s)) / F.lit(7 * 86_400_000_000)) + 1).alias(s) for s in STAGES]
    counts = leads.groupBy(F.date_trunc("week", "created").cast("date").alias("cohort"), *alike).agg(F.count(F.lit(1)).alias("n"))
    laid_out = counts.withColumn("week", F.explode(F.sequence(F.lit(1), F.lit(weeks))))
    over = F.date_add("cohort", 7 * (F.col("week") + 1)) <= F.lit(as_of).cast("date")
    sums = [F.sum(F.when(F.col(s) <= F.col("week"), F.col("n")).otherwise(0)).alias(s) for s in STAGES]
    return laid_out.where(over).groupBy("cohort", "week").agg(F.sum("n").alias("leads"), *sums)
