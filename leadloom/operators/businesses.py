"""One record per business, merged from the leads that share its contacts."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from leadloom.functions.text import present
from leadloom.operators.leads import LEAD_COLUMNS, lead_score

DETAILS = ("category", "city", "phone", "whatsapp", "email", "website")


def merge_duplicate_leads(leads: DataFrame, clusters: DataFrame) -> DataFrame:
    """One lead per cluster, with all lead columns and ``merged``, its number of leads.

    The record is the cluster's oldest lead (smallest id). Each contact detail comes from the oldest lead that has
    it. The record is ``new`` only if every lead is; else it takes the status of the lead contacted last. It can be
    contacted if any lead can, and its score follows from the merged details.
    """
    members = leads.join(clusters.select("id", "cluster_id"), "id")
    kept = [c for c in LEAD_COLUMNS if c not in (*DETAILS, "status", "contacted_at", "contactable", "score")]
    moved_on = ~F.col("status").eqNullSafe("new")
    merged = members.groupBy("cluster_id").agg(
        F.min(F.struct(*kept)).alias("oldest"),
        *[F.min(F.when(present(c), F.struct("id", c))).alias(f"_{c}") for c in DETAILS],
        F.max(F.when(moved_on, F.struct("contacted_at", "id", "status"))).alias("_moved"),
        F.max("contacted_at").alias("contacted_at"),
        F.max("contactable").alias("contactable"),
        F.count(F.lit(1)).alias("merged"),
    )
    status = F.when(F.col("_moved").isNull(), F.lit("new")).otherwise(F.col("_moved.status"))
    records = merged.select(
        "oldest.*", *[F.col(f"_{c}.{c}").alias(c) for c in DETAILS], status.alias("status"), "contacted_at", "contactable", "merged"
    )
    return records.withColumn("score", lead_score()).select(*LEAD_COLUMNS, "merged")
