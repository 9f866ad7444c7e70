"""Upkeep jobs: edits, receipts, opt-out list and templates, with snapshot writers."""

from __future__ import annotations

import os
from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from leadloom.operators import changes as ch
from leadloom.operators import erasure as er
from leadloom.operators import messages as ms
from leadloom.operators import suppression as sp
from leadloom.operators.leads import LEAD_COLUMNS
from pyspark.errors import AnalysisException

from leadloom.session import read_table, scratch_path, use_utc, write_once

EDIT_OUTPUT = ("id", "status", "priority", "notes", "follow_up_date")

# Template changes applied when none are given: one new default email template,
# two templates made default, one deleted.
DEFAULT_TEMPLATE_ADDS = (("email", None, "Hello {name}", "Hi {name}", None, True),)
DEFAULT_SET_DEFAULT = (2, 12)
DEFAULT_DELETES = (6,)


def apply_lead_edits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Leads' editable fields after the last edit of each."""
    use_utc(spark)
    leads = read_table(spark, data_dir, "leads")
    return ch.apply_lead_edits(leads, read_table(spark, data_dir, "lead_edits")).select(*EDIT_OUTPUT)


def bulk_set_status(spark, data_dir, status: str = "skipped", ids: Iterable[int] | None = None) -> DataFrame:
    """One status on a set of leads (default: archive untouched leads older than April)."""
    use_utc(spark)
    return ch.bulk_set_status(read_table(spark, data_dir, "leads"), status, ids).select("id", "status")


def record_delivery_receipts(spark: SparkSession, data_dir: str, after_id: int = 0) -> DataFrame:
    """Leads newly marked contacted by the receipts after ``after_id``."""
    use_utc(spark)
    contacted, _ = ch.record_delivery_receipts(
        read_table(spark, data_dir, "leads"), read_table(spark, data_dir, "delivery_receipts"), after_id
    )
    return contacted


def refresh_leads_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current state of every lead after replaying edits and receipts by time."""
    use_utc(spark)
    state = ch.refresh_leads_state(
        read_table(spark, data_dir, "leads"),
        read_table(spark, data_dir, "lead_edits"),
        read_table(spark, data_dir, "delivery_receipts"),
    )
    return state.select("id", "status", "priority", "notes", "follow_up_date", "contacted_at")


def blacklist_add(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every opt-out request with whether the list accepted it."""
    use_utc(spark)
    return sp.blacklist_add(read_table(spark, data_dir, "blacklist")).select("id", "accepted", "phone", "email")


def list_blacklist(spark: SparkSession, data_dir: str) -> DataFrame:
    """The opt-out list, newest first."""
    use_utc(spark)
    return sp.list_blacklist(sp.accepted_entries(read_table(spark, data_dir, "blacklist")))


def blacklist_remove(spark, data_dir, ids: Iterable[int] | None = None) -> DataFrame:
    """The list without the given entries (default: those given as wrong numbers)."""
    use_utc(spark)
    requests = read_table(spark, data_dir, "blacklist")
    if ids is None:
        ids = requests.filter(F.col("reason") == "wrong number").select("id")
    return sp.blacklist_remove(sp.accepted_entries(requests), ids).select(
        "id", "phone", "email", "reason", "created_at"
    )


DEFAULT_SINCE = "2026-06-01 00:00:00"


def merge_optout_requests(spark, data_dir, since: str = DEFAULT_SINCE, ids: Iterable[int] | None = None) -> DataFrame:
    """The opt-out list as of ``since``, less the removed entries (default: wrong numbers), with later requests merged in."""
    use_utc(spark)
    requests = read_table(spark, data_dir, "blacklist")
    start = F.lit(str(since)).cast("timestamp_ntz")
    stored = sp.accepted_entries(requests.filter(F.col("created_at") < start))
    if ids is None:
        ids = stored.filter(F.col("reason") == "wrong number").select("id")
    return sp.merge_optouts(stored, requests.filter(F.col("created_at") >= start), ids).select("id", "phone", "email", "reason", "created_at")


def store_optouts(
    spark, requests: DataFrame, out_path: str, stored_path: str | None = None, remove_ids: Iterable[int] = ()
) -> str:
    """Write the opt-out list that follows from the one at ``stored_path`` and new requests, and return its folder.

    The list being read stays as it is. Planning jobs take the new folder as ``optouts``.
    """
    use_utc(spark)
    if stored_path is None:
        return write_once(sp.accepted_entries(requests), out_path)
    return write_once(sp.merge_optouts(spark.read.parquet(stored_path), requests, remove_ids), out_path)


def lead_status_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """The periods that every lead spent in each status."""
    use_utc(spark)
    return ch.lead_status_history(*(read_table(spark, data_dir, name) for name in ("leads", "lead_edits", "delivery_receipts")))


def conversion_cohorts(spark: SparkSession, data_dir: str, as_of: str = "2026-09-01", weeks: int = 12) -> DataFrame:
    """How many leads of each creation week were contacted, replied and were won as the weeks passed."""
    return ch.conversion_cohorts(lead_status_history(spark, data_dir), as_of, weeks)


ERASED_TABLES = ("leads", "lead_edits", "lead_imports", "map_elements", "place_details", "site_pages")


def erase_contacts(spark: SparkSession, data_dir: str, ids: Iterable[int] | None = None, out_dir: str | None = None) -> DataFrame:
    """Write all tables that hold contacts anew, without those of people who asked to be left alone, and return what was erased.

    ``ids`` are those of opt-out requests, accepted or not (default: those that asked to stop). The tables being read and the
    requests stay as they are; the new ones go to ``out_dir`` (default: a new folder under the checkpoint folder).
    """
    use_utc(spark)
    requests = read_table(spark, data_dir, "blacklist")
    chosen = F.col("reason").isin("asked to stop", "STOP") if ids is None else F.col("id").isin(*ids)
    kept, erased = er.erase_contacts({name: read_table(spark, data_dir, name) for name in ERASED_TABLES}, requests.where(chosen))
    out_dir = out_dir or scratch_path(spark, "without-erased")
    for name, table in kept.items():
        table.write.parquet(os.path.join(out_dir, f"{name}.parquet"))
    return erased


def optout_misses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Leads whose number matches a listed phone only after normalization."""
    use_utc(spark)
    return sp.optout_misses(read_table(spark, data_dir, "leads"), sp.accepted_entries(read_table(spark, data_dir, "blacklist")))


def list_templates(spark, data_dir, channel: str = "whatsapp", category: str | None = None) -> DataFrame:
    """A channel's templates, defaults first."""
    use_utc(spark)
    return ms.list_templates(read_table(spark, data_dir, "message_templates"), channel, category)


def apply_template_changes(
    spark, data_dir, adds: Sequence[tuple] = DEFAULT_TEMPLATE_ADDS,
    set_default: Sequence[int] = DEFAULT_SET_DEFAULT, deletes: Iterable[int] = DEFAULT_DELETES,
) -> DataFrame:
    """The template table after additions, default changes and deletions."""
    use_utc(spark)
    return ms.apply_template_changes(read_table(spark, data_dir, "message_templates"), adds, set_default, deletes)




def write_snapshot(df: DataFrame, path: str) -> str:
    """Write a new table snapshot; an existing complete snapshot is kept as it is."""
    return write_once(df, path)


def store_lead_edits(spark, data_dir, out_path: str) -> str:
    """Write the leads snapshot with all edits applied."""
    use_utc(spark)
    leads = read_table(spark, data_dir, "leads")
    return write_snapshot(ch.apply_lead_edits(leads, read_table(spark, data_dir, "lead_edits")), out_path)


def store_refreshed_leads(spark, data_dir, out_path: str) -> str:
    """Write the nightly leads snapshot (edits and receipts replayed)."""
    use_utc(spark)
    state = ch.refresh_leads_state(
        read_table(spark, data_dir, "leads"),
        read_table(spark, data_dir, "lead_edits"),
        read_table(spark, data_dir, "delivery_receipts"),
    )
    return write_snapshot(state.select(*LEAD_COLUMNS), out_path)


def store_receipts(spark, leads_path: str, log_path: str, receipts: DataFrame, out_dir: str, after_id: int = 0) -> dict:
    """Merge a receipt batch: append new sends to the log (partitioned by day) and write
    a new leads snapshot, named for the last receipt it covers. Sends already in the log are skipped, so a replay adds nothing."""
    use_utc(spark)
    leads = spark.read.parquet(leads_path)
    try:
        logged = spark.read.parquet(log_path)
    except AnalysisException:
        logged = None
    contacted, new_log = ch.record_delivery_receipts(leads, receipts, after_id)
    if logged is not None:
        new_log = new_log.join(logged.select("lead_id", "channel", "sent_at"), ["lead_id", "channel", "sent_at"], "left_anti")
    new_log.write.mode("append").partitionBy("day").parquet(log_path)
    last = receipts.agg(F.max("receipt_id")).first()[0] or after_id
    snapshot = write_snapshot(ch.apply_contacts(leads, contacted), os.path.join(out_dir, f"leads_after_{last}"))
    return {"send_log": log_path, "leads": snapshot}
