"""Report jobs over the stored leads: search, export and the dashboard."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from leadloom.operators import analytics as an
from leadloom.operators import leads as ld
from leadloom.operators.positions import top_ranked
from leadloom.session import read_table, use_utc

DEFAULT_AS_OF = "2026-08-31"

# Export columns in file order, with their header names.
EXPORT_COLUMNS = (
    ("id", "ID"), ("name", "Name"), ("source", "Source"), ("category", "Category"), ("city", "City"),
    ("phone", "Phone"), ("whatsapp", "WhatsApp"), ("email", "Email"), ("website", "Website"),
    ("status", "Status"), ("priority", "Priority"), ("notes", "Notes"), ("created_at", "Created At"),
)


def _leads(spark: SparkSession, data_dir: str) -> DataFrame:
    use_utc(spark)
    return read_table(spark, data_dir, "leads")


def search_leads(spark, data_dir, status=None, source=None, priority=None, search=None, limit=200) -> DataFrame:
    """Stored leads by status, source, priority and a text fragment, newest first."""
    return ld.search_leads(_leads(spark, data_dir), status, source, priority, search, limit)


def spam_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Junk likelihood of every stored lead."""
    return ld.spam_scores(_leads(spark, data_dir))


def export_rows(leads: DataFrame, limit: int = 10_000) -> DataFrame:
    """The newest ``limit`` leads as text columns in file order, with 1-based row_no."""
    order = [F.col("created_at").desc(), F.col("id").desc()]
    ranked = top_ranked(leads, order, limit, "row_no", base=1)
    text = {
        "id": F.col("id").cast("string"),
        "created_at": F.date_format("created_at", "yyyy-MM-dd HH:mm:ss"),
    }
    return ranked.select(
        "row_no",
        *[F.coalesce(text.get(c, F.col(c).cast("string")), F.lit("")).alias(c) for c, _ in EXPORT_COLUMNS],
    )


def export_leads_csv(spark: SparkSession, data_dir: str, limit: int = 10_000) -> DataFrame:
    """The rows of the leads CSV export."""
    return export_rows(_leads(spark, data_dir), limit)


def write_leads_csv(rows: DataFrame, path: str) -> str:
    """Write the export as one CSV file with a header, in row order.

    Fields holding a comma, quote or line break are quoted and inner quotes
    doubled; white space is kept. The export is bounded by its limit, so one
    writer task is enough. ``path`` must not exist yet.
    """
    header = [h for _, h in EXPORT_COLUMNS]
    out = rows.repartition(1).sortWithinPartitions("row_no").select(
        *[F.col(c).alias(h) for (c, _), h in zip(EXPORT_COLUMNS, header)]
    )
    (
        out.write.mode("errorifexists")
        .option("header", True)
        .option("quote", '"')
        .option("escape", '"')
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .option("emptyValue", "")
        .option("nullValue", "")
        .csv(path)
    )
    written = rows.sparkSession.read.format("binaryFile").load(path.rstrip("/") + "/part-*.csv").select("path")
    first = written.first()
    return first["path"] if first is not None else path


def lead_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Total, per-status and per-source lead counts."""
    return an.lead_stats(_leads(spark, data_dir))


def daily_leads(spark: SparkSession, data_dir: str, as_of: str = DEFAULT_AS_OF, days: int = 30) -> DataFrame:
    """New leads per day over the last month."""
    return an.daily_leads(_leads(spark, data_dir), as_of, days)


def top_cities(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """Cities with the most leads."""
    return an.top_cities(_leads(spark, data_dir), k)


def top_categories(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """Categories with the most leads."""
    return an.top_categories(_leads(spark, data_dir), k)


def conversion_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Contacted and won counts and the won-per-contacted percentage."""
    return an.conversion_rate(_leads(spark, data_dir))


def duplicate_contacts(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """(phone, email) pairs held by more than one lead."""
    return an.duplicate_contacts(_leads(spark, data_dir), k)


def upcoming_followups(spark, data_dir, as_of: str = DEFAULT_AS_OF, days: int = 7, k: int = 10) -> DataFrame:
    """Open leads due a follow-up within the coming week."""
    return an.upcoming_followups(_leads(spark, data_dir), as_of, days, k)


def stale_followups(spark, data_dir, as_of: str = DEFAULT_AS_OF, days: int = 7, k: int = 50) -> DataFrame:
    """Contacted leads gone quiet and due a follow-up."""
    return an.stale_followups(_leads(spark, data_dir), as_of, days, k)


def funnel_dashboard(spark: SparkSession, data_dir: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """The dashboard bundle in one row."""
    return an.funnel_dashboard(_leads(spark, data_dir), as_of)


def followup_calendar(spark: SparkSession, data_dir: str, as_of: str = DEFAULT_AS_OF, days: int = 30) -> DataFrame:
    """Follow-ups due per day over the coming month."""
    return an.followup_calendar(_leads(spark, data_dir), as_of, days)


def city_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Outreach funnel per city."""
    return an.city_funnel(_leads(spark, data_dir))


def reply_rate_by_segment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reply and win rates by source and category."""
    return an.reply_rate_by_segment(_leads(spark, data_dir))


def niche_yield(spark: SparkSession, data_dir: str) -> DataFrame:
    """Leads, mean score and reachability per niche of local leads."""
    return an.niche_yield(_leads(spark, data_dir))


def source_daily_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Leads created per day and source, and each source's share of the day."""
    return an.source_daily_mix(_leads(spark, data_dir))
