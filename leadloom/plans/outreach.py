"""Outreach jobs: quotas, queues, opt-outs, messages and the daily outbox."""

from __future__ import annotations

import datetime as dt
import os
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession

from leadloom.operators import messages as ms
from leadloom.operators import outbox as ob
from leadloom.operators import outreach as ot
from leadloom.operators import suppression as sp
from leadloom.operators.leads import LEAD_COLUMNS
from leadloom.operators import ingest as ig
from leadloom.plans.ingest import judged_batch, run_ingest
from leadloom.session import completed_path, read_table, use_utc, write_once

DEFAULT_AS_OF = "2026-08-31"
DEFAULT_RUN_DAY = "2026-09-01"
DEFAULT_SEED = "2026-08-31"


def send_quota(spark, data_dir, as_of: str = DEFAULT_AS_OF, limits: Mapping[str, int] = ot.DEFAULT_LIMITS) -> DataFrame:
    """Today's successful sends and remaining allowance per channel."""
    use_utc(spark)
    return ot.send_quota(read_table(spark, data_dir, "delivery_receipts"), as_of, limits)


def channel_queue(spark, data_dir, channel: str = "whatsapp", limit: int = 20) -> DataFrame:
    """Oldest new contactable leads reachable on a channel."""
    use_utc(spark)
    return ot.channel_queue(read_table(spark, data_dir, "leads"), channel, limit)


def accepted_blacklist(spark: SparkSession, data_dir: str, optouts: str | None = None) -> DataFrame:
    """The opt-out list: the stored one at ``optouts``, or what all requests give."""
    if optouts is not None:
        return spark.read.parquet(optouts)
    return sp.accepted_entries(read_table(spark, data_dir, "blacklist"))


def suppress_blacklisted(spark, data_dir, match_email: bool = True) -> DataFrame:
    """Ids of leads not on the opt-out list."""
    use_utc(spark)
    leads = read_table(spark, data_dir, "leads")
    return sp.suppress_blacklisted(leads, accepted_blacklist(spark, data_dir), match_email).select("id")


def assign_templates(spark, data_dir, channel: str = "whatsapp", seed: str = DEFAULT_SEED) -> DataFrame:
    """One stored template per lead, by category, reproducibly."""
    use_utc(spark)
    leads = read_table(spark, data_dir, "leads").select("id", "category")
    templates = read_table(spark, data_dir, "message_templates")
    return ms.assign_templates(leads, templates, channel, seed).select("id", "template_id")


def render_chat_messages(spark, data_dir, seed: str = DEFAULT_SEED) -> DataFrame:
    """Chat message and recipient of every lead with a whatsapp."""
    use_utc(spark)
    return ms.render_chat_messages(
        read_table(spark, data_dir, "leads"), read_table(spark, data_dir, "message_templates"), seed
    )


def render_emails(spark, data_dir) -> DataFrame:
    """Outreach email of every lead with an email."""
    use_utc(spark)
    return ms.render_emails(read_table(spark, data_dir, "leads"))


def _plan(spark, data_dir, leads, as_of, limits, whatsapp_enabled, seed, optouts=None, suppress_first=False) -> DataFrame:
    return ot.plan_daily_outreach(
        leads,
        accepted_blacklist(spark, data_dir, optouts),
        read_table(spark, data_dir, "delivery_receipts"),
        read_table(spark, data_dir, "message_templates"),
        as_of,
        limits,
        whatsapp_enabled,
        seed,
        suppress_first,
    )


def plan_daily_outreach(
    spark, data_dir, as_of: str = DEFAULT_RUN_DAY, limits: Mapping[str, int] = ot.DEFAULT_LIMITS,
    whatsapp_enabled: bool = False, seed: str = DEFAULT_SEED, optouts: str | None = None, suppress_first: bool = False,
) -> DataFrame:
    """Today's outbox within quotas and opt-outs. ``optouts`` names a stored opt-out list; with ``suppress_first``
    opted-out leads use no slots."""
    use_utc(spark)
    leads = read_table(spark, data_dir, "leads")
    return _plan(spark, data_dir, leads, as_of, limits, whatsapp_enabled, seed, optouts, suppress_first)


def plan_due_followups(
    spark, data_dir, as_of: str = DEFAULT_AS_OF, weekdays: Sequence[int] = (0, 1, 2, 3, 4, 5, 6), seed: str = DEFAULT_SEED
) -> DataFrame:
    """Chat follow-ups for stale contacted leads, on scheduled weekdays."""
    use_utc(spark)
    return ot.plan_due_followups(
        read_table(spark, data_dir, "leads"),
        accepted_blacklist(spark, data_dir),
        read_table(spark, data_dir, "message_templates"),
        as_of,
        weekdays,
        seed,
    )


def followup_run_counts(spark, data_dir, as_of: str = DEFAULT_AS_OF, weekdays=(0, 1, 2, 3, 4, 5, 6)) -> DataFrame:
    """Eligible and total counts of a follow-up run."""
    use_utc(spark)
    return ot.followup_counts(
        read_table(spark, data_dir, "leads"),
        accepted_blacklist(spark, data_dir),
        read_table(spark, data_dir, "message_templates"),
        as_of,
        weekdays,
    )


def outreach_backlog_days(spark, data_dir, limits: Mapping[str, int] = ot.DEFAULT_LIMITS) -> DataFrame:
    """Days of quota each channel's waiting queue needs."""
    use_utc(spark)
    return ot.outreach_backlog_days(read_table(spark, data_dir, "leads"), accepted_blacklist(spark, data_dir), limits)


def daily_scheduled_run(
    spark, data_dir, as_of: str = DEFAULT_RUN_DAY, limits: Mapping[str, int] = ot.DEFAULT_LIMITS,
    whatsapp_enabled: bool = False, seed: str = DEFAULT_SEED,
) -> DataFrame:
    """The day's outbox after the morning ingest (09:00) over the updated leads (10:00).

    Inserted leads are created at 09:00 of the run day, so they are the newest
    and join each queue behind every older qualifying lead.
    """
    use_utc(spark)
    ingest_at = f"{as_of} 09:00:00"
    stored = read_table(spark, data_dir, "leads").select(*LEAD_COLUMNS)
    inserted = ig.new_lead_rows(judged_batch(spark, data_dir), ingest_at).select(*LEAD_COLUMNS)
    return _plan(spark, data_dir, stored.unionByName(inserted), as_of, limits, whatsapp_enabled, seed)


def run_daily(
    spark, data_dir, out_dir: str, as_of: str = DEFAULT_RUN_DAY, limits: Mapping[str, int] = ot.DEFAULT_LIMITS,
    whatsapp_enabled: bool = False, seed: str = DEFAULT_SEED, optouts: str | None = None, suppress_first: bool = False,
    searches: dict | None = None,
) -> dict[str, str]:
    """The scheduled day: ingest (new leads snapshot and report), then write the outbox.

    The outbox is planned over the leads snapshot the ingest wrote. A day whose
    outbox exists already is left as it is.
    """
    use_utc(spark)
    day = dt.date.fromisoformat(str(as_of))
    outbox_path = os.path.join(out_dir, f"outbox_{day.isoformat()}")
    paths = run_ingest(spark, data_dir, out_dir, f"{day.isoformat()} 09:00:00", searches)
    done = completed_path(spark, outbox_path)
    if done is not None:
        return dict(paths, outbox=done)
    leads = spark.read.parquet(paths["leads"])
    plan = _plan(spark, data_dir, leads, day.isoformat(), limits, whatsapp_enabled, seed, optouts, suppress_first)
    outbox = write_once(plan, outbox_path)
    return dict(paths, outbox=outbox)


__all__ = [
    "send_quota", "channel_queue", "suppress_blacklisted", "assign_templates", "render_chat_messages",
    "render_emails", "plan_daily_outreach", "plan_due_followups", "followup_run_counts",
    "outreach_backlog_days", "daily_scheduled_run", "run_daily", "run_followups",
]


def run_followups(
    spark, data_dir, out_dir: str, as_of: str = DEFAULT_AS_OF, weekdays: Sequence[int] = (0, 1, 2, 3, 4, 5, 6),
    seed: str = DEFAULT_SEED,
) -> dict[str, str]:
    """Write the follow-up outbox and its eligible and total counts for one day."""
    use_utc(spark)
    day = dt.date.fromisoformat(str(as_of)).isoformat()
    return {
        "outbox": write_once(
            plan_due_followups(spark, data_dir, day, weekdays, seed), os.path.join(out_dir, f"followups_{day}")
        ),
        "counts": write_once(
            followup_run_counts(spark, data_dir, day, weekdays), os.path.join(out_dir, f"followup_counts_{day}")
        ),
    }


def quota_utilisation(spark: SparkSession, data_dir: str, limits: Mapping[str, int] = ot.DEFAULT_LIMITS) -> DataFrame:
    """Each channel's sends of every day against its daily limit."""
    use_utc(spark)
    return ot.quota_utilisation(read_table(spark, data_dir, "delivery_receipts"), limits)


def sends_after_optout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Messages delivered to people who had already opted out."""
    use_utc(spark)
    sends = ot.send_log(read_table(spark, data_dir, "delivery_receipts"))
    return sp.sends_after_optout(sends, read_table(spark, data_dir, "leads"), read_table(spark, data_dir, "blacklist"))


def outreach_calendar(spark: SparkSession, data_dir: str, as_of: str = DEFAULT_RUN_DAY, limits: Mapping[str, int] = ot.DEFAULT_LIMITS) -> DataFrame:
    """The day on which each waiting lead's turn comes, per channel."""
    use_utc(spark)
    receipts = read_table(spark, data_dir, "delivery_receipts")
    return ot.outreach_calendar(read_table(spark, data_dir, "leads"), accepted_blacklist(spark, data_dir), receipts, as_of, limits)


def template_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reply and win rates by the template that first reached a lead."""
    use_utc(spark)
    tables = (read_table(spark, data_dir, name) for name in ("outbox_history", "delivery_receipts", "leads"))
    return ot.template_performance(*tables)


def settle_outbox(spark, data_dir, as_of: str = "2026-09-01 00:00:00", optouts: str | None = None) -> DataFrame:
    """What became of every planned message: delivered, pending, to be sent again or withdrawn."""
    use_utc(spark)
    tables = [read_table(spark, data_dir, name) for name in ("outbox_history", "delivery_receipts", "leads")]
    return ob.settle_outbox(*tables, accepted_blacklist(spark, data_dir, optouts), as_of)


def run_resend(spark, data_dir, out_dir: str, as_of: str = "2026-09-01 00:00:00", optouts: str | None = None) -> str:
    """Write the messages to send again, as the sender's next outbox; returns its folder."""
    messages = settle_outbox(spark, data_dir, as_of, optouts).where("state = 'send'").select("message_id")
    stamp = str(as_of).replace(" ", "T").replace(":", "")
    return write_once(read_table(spark, data_dir, "outbox_history").join(messages, "message_id", "left_semi"), os.path.join(out_dir, f"resend_{stamp}"))
