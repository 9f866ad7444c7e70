"""Daily quotas, channel queues and the outbox."""

from __future__ import annotations

import datetime as dt
from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from leadloom.functions.text import present
from leadloom.operators.analytics import stale_followups
from leadloom.operators.messages import render_chat_messages, render_emails
from leadloom.operators.positions import add_position, top_ranked
from leadloom.operators.suppression import suppress_blacklisted

DEFAULT_LIMITS = {"whatsapp": 20, "email": 40}
OUTBOX_COLUMNS = ("lead_id", "channel", "position", "recipient", "template_id", "subject", "body")


def send_log(receipts: DataFrame) -> DataFrame:
    """Logged sends: successful receipts, once per (lead_id, channel, sent_at)."""
    return receipts.filter(F.col("ok")).select("lead_id", "channel", "sent_at").distinct()


def _day_bounds(as_of: str | dt.date):
    start = F.lit(str(as_of)).cast("date").cast("timestamp_ntz")
    return start, start + F.expr("INTERVAL 1 DAY")


def send_quota(receipts: DataFrame, as_of: str | dt.date, limits: Mapping[str, int] = DEFAULT_LIMITS) -> DataFrame:
    """Per channel: sends logged on the UTC day ``as_of``, the daily limit and what remains.

    The day is a range on ``sent_at``, so the filter reaches the scan (and prunes
    partitions of a send log stored by day).
    """
    start, end = _day_bounds(as_of)
    today = receipts.filter(F.col("ok") & (F.col("sent_at") >= start) & (F.col("sent_at") < end))
    sent = send_log(today).groupBy("channel").agg(F.count(F.lit(1)).alias("sent"))
    spark = receipts.sparkSession
    limit_rows = spark.createDataFrame([(c, int(n)) for c, n in limits.items()], "channel string, daily_limit int")
    return (
        limit_rows.join(sent, "channel", "left")
        .select(
            "channel",
            F.coalesce(F.col("sent"), F.lit(0)).cast("long").alias("sent"),
            "daily_limit",
            F.greatest(F.lit(0), F.col("daily_limit") - F.coalesce(F.col("sent"), F.lit(0))).cast("int").alias("remaining"),
        )
    )


def quota_utilisation(receipts: DataFrame, limits: Mapping[str, int] = DEFAULT_LIMITS) -> DataFrame:
    """(day, channel, sent, daily_limit, utilisation) for every UTC day from the first logged send to the last.

    Days without sends are included. ``utilisation`` is NULL where the limit is 0.
    """
    sends = send_log(receipts.filter(F.col("channel").isin(*limits) & F.col("sent_at").isNotNull()))
    sent = sends.groupBy(F.to_date("sent_at").alias("day"), "channel").agg(F.count(F.lit(1)).alias("sent"))
    days = sent.agg(F.explode(F.sequence(F.min("day"), F.max("day"))).alias("day"))
    channels = F.array(*[F.struct(F.lit(c).alias("channel"), F.lit(int(n)).alias("daily_limit")) for c, n in limits.items()])
    every = days.select("day", F.inline(channels))
    n = F.coalesce("sent", F.lit(0)).cast("long")
    used = F.when(F.col("daily_limit") != 0, n / F.col("daily_limit"))
    return every.join(sent, ["day", "channel"], "left").select("day", "channel", n.alias("sent"), "daily_limit", used.alias("utilisation"))


def channel_field(channel: str) -> str:
    return "whatsapp" if channel == "whatsapp" else "email"


def queue_candidates(leads: DataFrame, channel: str) -> DataFrame:
    """Contactable ``new`` leads whose channel field is present."""
    return leads.filter(
        (F.col("contactable") == F.lit(True)) & (F.col("status") == "new") & present(channel_field(channel))
    )


def queue_order():
    """Oldest first, ties by id."""
    return [F.col("created_at").asc(), F.col("id").asc()]


def channel_queue(leads: DataFrame, channel: str = "whatsapp", limit: int | None = 20) -> DataFrame:
    """The oldest qualifying leads of a channel, numbered from 0. Score and priority play no part."""
    ranked = top_ranked(queue_candidates(leads, channel), queue_order(), limit, "rank")
    return ranked.select("rank", "id", "name", "category", "city", "source", "whatsapp", "email", "created_at")


def _planned(leads: DataFrame, accepted: DataFrame, channel: str, daily_limit: int, remaining, suppress_first: bool) -> DataFrame:
    """Queue cut to the remaining quota, then listed leads dropped (they still use slots), or the other way round.

    The queue is cut to the literal daily limit first, which plans as a top-k,
    and only then compared with the remainder computed from the data.
    """
    waiting = queue_candidates(leads, channel)
    if suppress_first:
        waiting = suppress_blacklisted(waiting, accepted)
    queue = top_ranked(waiting, queue_order(), daily_limit, "position").filter(F.col("position") < remaining)
    return queue if suppress_first else suppress_blacklisted(queue, accepted)


def plan_daily_outreach(
    leads: DataFrame,
    accepted: DataFrame,
    receipts: DataFrame,
    templates: DataFrame,
    as_of: str | dt.date,
    limits: Mapping[str, int] = DEFAULT_LIMITS,
    whatsapp_enabled: bool = False,
    seed: str = "2026-08-31",
    suppress_first: bool = False,
) -> DataFrame:
    """Today's outbox: chat messages first (when enabled), then emails to the rest.

    Each channel takes the oldest queue entries up to its remaining quota; listed
    leads are dropped after the cut, or with ``suppress_first`` before it, so that they
    use no slots. Emails skip leads already planned for chat.
    """
    quota = send_quota(receipts, as_of, limits)

    def remaining(channel: str):
        return quota.filter(F.col("channel") == channel).select("remaining").scalar()

    parts = []
    pool = leads
    if whatsapp_enabled and "whatsapp" in limits:
        chat = _planned(leads, accepted, "whatsapp", int(limits["whatsapp"]), remaining("whatsapp"), suppress_first)
        rendered = render_chat_messages(chat.select("id", "name", "city", "category", "source", "whatsapp"), templates, seed)
        chat_out = chat.select("id", "position").join(rendered, "id").select(
            F.col("id").alias("lead_id"),
            F.lit("whatsapp").alias("channel"),
            F.col("position").cast("int"),
            "recipient",
            "template_id",
            F.lit(None).cast("string").alias("subject"),
            "body",
        )
        parts.append(chat_out)
        pool = leads.join(chat_out.select(F.col("lead_id").alias("id")), "id", "left_anti")
    if "email" in limits:
        mail = _planned(pool, accepted, "email", int(limits["email"]), remaining("email"), suppress_first)
        rendered = render_emails(mail.select("id", "name", "city", "source", "email"))
        parts.append(
            mail.select("id", "position").join(rendered, "id").select(
                F.col("id").alias("lead_id"),
                F.lit("email").alias("channel"),
                F.col("position").cast("int"),
                "recipient",
                F.lit(None).cast("long").alias("template_id"),
                "subject",
                "body",
            )
        )
    if not parts:
        return leads.sparkSession.createDataFrame(
            [], "lead_id long, channel string, position int, recipient string, template_id long, subject string, body string"
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def weekday_number(day: dt.date) -> int:
    """Day of week with Sunday as 0."""
    return (day.weekday() + 1) % 7


def plan_due_followups(
    leads: DataFrame,
    accepted: DataFrame,
    templates: DataFrame,
    as_of: str | dt.date,
    weekdays=(0, 1, 2, 3, 4, 5, 6),
    seed: str = "2026-08-31",
    days: int = 7,
    k: int = 50,
) -> DataFrame:
    """Chat follow-ups for stale contacted leads on scheduled weekdays.

    Only listed phones are checked (not emails), as for follow-ups the opt-out
    test is on the messaging number alone.
    """
    day = dt.date.fromisoformat(str(as_of))
    schema = "lead_id long, rank int, recipient string, template_id long, body string"
    if weekday_number(day) not in set(int(w) for w in weekdays):
        return leads.sparkSession.createDataFrame([], schema)
    stale = stale_followups(leads, day, days, k).filter(present("whatsapp"))
    kept = suppress_blacklisted(stale, accepted, match_email=False)
    details = leads.select("id", "category", "source")
    with_fields = kept.select("id", "rank", "name", "city", "whatsapp").join(details, "id")
    rendered = render_chat_messages(with_fields, templates, seed)
    return with_fields.select("id", "rank").join(rendered, "id").select(
        F.col("id").alias("lead_id"), "rank", "recipient", "template_id", "body"
    )


def followup_counts(
    leads: DataFrame,
    accepted: DataFrame,
    templates: DataFrame,
    as_of,
    weekdays=(0, 1, 2, 3, 4, 5, 6),
    seed: str = "2026-08-31",
) -> DataFrame:
    """eligible (planned follow-ups) and total (stale leads) for a follow-up run."""
    total = stale_followups(leads, as_of).agg(F.count(F.lit(1))).scalar()
    planned = plan_due_followups(leads, accepted, templates, as_of, weekdays, seed)
    return planned.agg(F.count(F.lit(1)).alias("eligible")).select("eligible", total.alias("total"))


def outreach_backlog_days(leads: DataFrame, accepted: DataFrame, limits: Mapping[str, int] = DEFAULT_LIMITS) -> DataFrame:
    """Per channel: unlisted leads waiting in its queue and the days of quota they need."""
    spark = leads.sparkSession
    parts = []
    for channel, limit in limits.items():
        waiting = suppress_blacklisted(queue_candidates(leads, channel), accepted).agg(
            F.count(F.lit(1)).alias("waiting")
        )
        parts.append(
            waiting.select(
                F.lit(channel).alias("channel"),
                "waiting",
                F.lit(int(limit)).alias("daily_limit"),
                # No allowance means the queue never clears: days is NULL then.
                F.when(F.col("waiting") == 0, F.lit(0))
                .when(F.lit(int(limit)) > 0, F.ceil(F.col("waiting") / F.lit(max(int(limit), 1))))
                .cast("long")
                .alias("days"),
            )
        )
    if not parts:
        return spark.createDataFrame([], "channel string, waiting long, daily_limit int, days long")
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def outreach_calendar(
    leads: DataFrame, accepted: DataFrame, receipts: DataFrame, as_of: str | dt.date, limits: Mapping[str, int] = DEFAULT_LIMITS
) -> DataFrame:
    """(channel, lead_id, position, send_day): every channel's whole queue, laid out over the days from ``as_of``.

    Opted-out leads use no slots. ``as_of`` takes what its quota has left, each later day the full limit.
    A channel without a daily limit gives no rows.
    """
    out = leads.sparkSession.createDataFrame([], "channel string, lead_id long, position long, send_day date")
    quota = send_quota(receipts, as_of, limits)
    for channel, limit in limits.items():
        if int(limit) <= 0:
            continue
        waiting = suppress_blacklisted(queue_candidates(leads, channel), accepted).select("id", "created_at")
        today = quota.filter(F.col("channel") == channel).select("remaining").scalar()
        later = F.floor((F.col("position") - today) / F.lit(int(limit))).cast("int") + 1
        days = F.when(F.col("position") < today, F.lit(0)).otherwise(later)
        out = out.unionByName(
            add_position(waiting, queue_order(), "position").select(
                F.lit(channel).alias("channel"),
                F.col("id").alias("lead_id"),
                "position",
                F.date_add(F.lit(str(as_of)).cast("date"), days).alias("send_day"),
            )
        )
    return out


def template_performance(outbox: DataFrame, receipts: DataFrame, leads: DataFrame) -> DataFrame:
    """Replies and wins by the template of each lead's first delivered message.

    A NULL template is the built-in text, a group of its own in each channel.
    """
    delivered = outbox.join(send_log(receipts), ["lead_id", "channel", "sent_at"], "left_semi")
    first = delivered.groupBy("lead_id").agg(F.min(F.struct("sent_at", "message_id", "channel", "template_id")).alias("m"))
    outcomes = first.join(leads.select(F.col("id").alias("lead_id"), "status"), "lead_id")
    counts = outcomes.groupBy(F.col("m.channel").alias("channel"), F.col("m.template_id").alias("template_id")).agg(
        F.count(F.lit(1)).alias("contacted"),
        F.count_if(F.col("status").isin("replied", "won", "lost")).alias("replied"),
        F.count_if(F.col("status") == "won").alias("won"),
    )
    return counts.select(
        "*",
        (F.col("replied") / F.col("contacted")).alias("reply_rate"),
        (F.col("won") / F.col("contacted")).alias("win_rate"),
    )
