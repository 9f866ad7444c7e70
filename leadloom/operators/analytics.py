"""Dashboard reports over the stored leads."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from leadloom.functions.dates import strict_date
from leadloom.functions.text import present
from leadloom.operators.positions import top_ranked

CLOSED_STATUSES = ("won", "lost")
REACHED_STATUSES = ("contacted", "replied", "won", "lost")
ANSWERED_STATUSES = ("replied", "won", "lost")


def _day(value: str | dt.date) -> F.Column:
    return F.lit(str(value)).cast("date")


def lead_stats(leads: DataFrame) -> DataFrame:
    """(dimension, value, count): the total, each status and each source, in one scan.

    The total row is present even for an empty table.
    """
    per_value = (
        leads.select(
            F.explode(
                F.array(
                    F.struct(F.lit("status").alias("dimension"), F.col("status").alias("value")),
                    F.struct(F.lit("source").alias("dimension"), F.col("source").alias("value")),
                )
            ).alias("d")
        )
        .groupBy(F.col("d.dimension").alias("dimension"), F.col("d.value").alias("value"))
        .agg(F.count(F.lit(1)).alias("count"))
    )
    total = leads.agg(F.count(F.lit(1)).alias("count")).select(
        F.lit("total").alias("dimension"), F.lit(None).cast("string").alias("value"), "count"
    )
    return total.unionByName(per_value)


def daily_leads(leads: DataFrame, as_of: str | dt.date, days: int = 30) -> DataFrame:
    """New leads per UTC creation day since ``as_of - days`` (no upper bound), by day."""
    start = F.date_sub(_day(as_of), days).cast("timestamp_ntz")
    return (
        leads.filter(F.col("created_at") >= start)
        .groupBy(F.to_date("created_at").alias("day"))
        .agg(F.count(F.lit(1)).alias("count"))
        .orderBy("day")
    )


def _top_values(leads: DataFrame, column: str, k: int) -> DataFrame:
    counts = leads.filter(present(column)).groupBy(column).agg(F.count(F.lit(1)).alias("count"))
    ranked = top_ranked(counts, [F.col("count").desc(), F.col(column).asc()], k, "rank", base=1)
    return ranked.select("rank", column, "count")


def top_cities(leads: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` most frequent present cities, grouped exactly as stored."""
    return _top_values(leads, "city", k)


def top_categories(leads: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` most frequent present categories, grouped exactly as stored."""
    return _top_values(leads, "category", k)


def conversion_rate(leads: DataFrame) -> DataFrame:
    """Leads now ``contacted`` and ``won``, and won per 100 contacted to one decimal.

    The rate is rounded half up on the exact ratio, using integer arithmetic.
    """
    counts = leads.agg(
        F.count_if(F.col("status") == "contacted").alias("contacted"),
        F.count_if(F.col("status") == "won").alias("won"),
    )
    tenths = F.expr("(2 * won * 1000 + contacted) div (2 * contacted)")
    return counts.select(
        "contacted",
        "won",
        F.when(F.col("contacted") > 0, tenths / F.lit(10.0)).otherwise(F.lit(0.0)).alias("rate"),
    )


def duplicate_contacts(leads: DataFrame, k: int = 10) -> DataFrame:
    """(phone, email) pairs held by more than one lead, most repeated first."""
    pairs = (
        leads.filter(F.col("phone").isNotNull() | F.col("email").isNotNull())
        .groupBy("phone", "email")
        .agg(F.count(F.lit(1)).alias("count"))
        .filter(F.col("count") > 1)
    )
    order = [F.col("count").desc(), F.col("phone").asc_nulls_first(), F.col("email").asc_nulls_first()]
    return top_ranked(pairs, order, k, "rank", base=1).select("rank", "phone", "email", "count")


def _open_with_due_date(leads: DataFrame) -> DataFrame:
    return leads.withColumn("follow_up_date", strict_date("follow_up_date")).filter(
        F.col("status").isNotNull() & ~F.col("status").isin(*CLOSED_STATUSES)
    )


def upcoming_followups(leads: DataFrame, as_of: str | dt.date, days: int = 7, k: int = 10) -> DataFrame:
    """Open leads whose follow-up date falls from ``as_of`` to ``as_of + days``."""
    day = _day(as_of)
    due = _open_with_due_date(leads).filter(
        F.col("follow_up_date").between(day, F.date_add(day, days))
    )
    ranked = top_ranked(due, [F.col("follow_up_date").asc(), F.col("id").asc()], k, "rank", base=1)
    return ranked.select("rank", "id", "name", "city", "follow_up_date", "status", "whatsapp", "email")


def stale_followups(leads: DataFrame, as_of: str | dt.date, days: int = 7, k: int | None = 50) -> DataFrame:
    """Contacted leads last reached before ``as_of - days`` with no later follow-up planned.

    Leads marked contacted by hand carry no contact time and never qualify.
    """
    day = _day(as_of)
    stale = leads.withColumn("follow_up_date", strict_date("follow_up_date")).filter(
        (F.col("status") == "contacted")
        & F.col("contacted_at").isNotNull()
        & (F.to_date("contacted_at") < F.date_sub(day, days))
        & (F.col("follow_up_date").isNull() | (F.col("follow_up_date") <= day))
    )
    ranked = top_ranked(stale, [F.col("contacted_at").asc(), F.col("id").asc()], k, "rank", base=1)
    return ranked.select("rank", "id", "name", "city", "contacted_at", "follow_up_date", "whatsapp", "email")


def followup_calendar(leads: DataFrame, as_of: str | dt.date, days: int = 30) -> DataFrame:
    """Open follow-ups due per day from ``as_of`` to ``as_of + days``."""
    day = _day(as_of)
    return (
        _open_with_due_date(leads)
        .filter(F.col("follow_up_date").between(day, F.date_add(day, days)))
        .groupBy(F.col("follow_up_date").alias("day"))
        .agg(F.count(F.lit(1)).alias("due"))
        .orderBy("day")
    )


def _reached() -> F.Column:
    return F.col("contacted_at").isNotNull() | F.col("status").isin(*REACHED_STATUSES)


def city_funnel(leads: DataFrame) -> DataFrame:
    """Leads, contacted, replied and won per city (NULL is its own city)."""
    return (
        leads.groupBy("city")
        .agg(
            F.count(F.lit(1)).alias("leads"),
            F.count_if(_reached()).alias("contacted"),
            F.count_if(F.col("status").isin(*ANSWERED_STATUSES)).alias("replied"),
            F.count_if(F.col("status") == "won").alias("won"),
        )
        .withColumn("won_share", F.col("won") / F.col("leads"))
    )


def reply_rate_by_segment(leads: DataFrame) -> DataFrame:
    """Reply and win rates of reached leads per (source, category)."""
    return (
        leads.filter(_reached())
        .groupBy("source", "category")
        .agg(
            F.count(F.lit(1)).alias("contacted"),
            F.count_if(F.col("status").isin(*ANSWERED_STATUSES)).alias("replied"),
            F.count_if(F.col("status") == "won").alias("won"),
        )
        .withColumn("reply_rate", F.col("replied") / F.col("contacted"))
        .withColumn("win_rate", F.col("won") / F.col("contacted"))
    )


def niche_yield(leads: DataFrame, sources=("osm", "google_maps")) -> DataFrame:
    """Per niche of local leads: count, mean score and how many can be reached how."""
    return (
        leads.filter(F.col("source").isin(*sources) & present("category"))
        .groupBy("category")
        .agg(
            F.count(F.lit(1)).alias("leads"),
            F.avg("score").alias("avg_score"),
            F.count_if(present("email")).alias("with_email"),
            F.count_if(present("whatsapp")).alias("with_whatsapp"),
            F.count_if(F.col("contactable")).alias("contactable"),
        )
    )


def funnel_dashboard(leads: DataFrame, as_of: str | dt.date) -> DataFrame:
    """The dashboard bundle as one row: each section a bounded array of records.

    Every section is a small, bounded result (31 days, top 10 lists, one
    conversion row, 10 follow-ups, 10 duplicate pairs), attached as a scalar
    subquery, so nothing is joined row by row.
    """
    def packed(df: DataFrame, *cols: str) -> F.Column:
        return df.agg(F.sort_array(F.collect_list(F.struct(*cols)))).scalar()

    daily = daily_leads(leads, as_of)
    sections = {
        "daily_leads": packed(daily, "day", "count"),
        "top_cities": packed(top_cities(leads), "rank", "city", "count"),
        "top_categories": packed(top_categories(leads), "rank", "category", "count"),
        "conversion": conversion_rate(leads).select(F.struct("contacted", "won", "rate")).scalar(),
        "upcoming_followups": packed(
            upcoming_followups(leads, as_of), "rank", "id", "name", "city", "follow_up_date", "status",
            "whatsapp", "email",
        ),
        "duplicate_contacts": packed(duplicate_contacts(leads), "rank", "phone", "email", "count"),
    }
    anchor = leads.agg(F.count(F.lit(1)).alias("total_leads"))
    return anchor.select(
        F.lit(str(as_of)).cast("date").alias("as_of"),
        "total_leads",
        *[v.alias(k) for k, v in sections.items()],
    )


def source_daily_mix(leads: DataFrame) -> DataFrame:
    """(day, source, leads, share): where the leads created on each UTC day came from."""
    counts = leads.groupBy(F.to_date("created_at").alias("day"), "source").agg(F.count(F.lit(1)).alias("leads"))
    return counts.withColumn("share", F.col("leads") / F.sum("leads").over(Window.partitionBy("day")))
