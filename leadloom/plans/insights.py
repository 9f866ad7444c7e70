"""Analysis jobs: identities, near copies, sketches, delivery and the win model."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from leadloom.operators import businesses as bs
from leadloom.operators import enrich as en
from leadloom.operators import insights as ins
from leadloom.operators import niche_model as nm
from leadloom.operators import win_model as wm
from leadloom.session import read_table, use_utc, write_once


def _leads(spark: SparkSession, data_dir: str) -> DataFrame:
    use_utc(spark)
    return read_table(spark, data_dir, "leads")


def contact_identity_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Leads grouped into businesses by shared number, email or website host."""
    return ins.contact_identity_clusters(_leads(spark, data_dir))


def near_duplicate_names(spark: SparkSession, data_dir: str, threshold: float = 0.7) -> DataFrame:
    """Pairs of leads in one city with nearly equal names."""
    return ins.near_duplicate_names(_leads(spark, data_dir), threshold)


def approx_distinct_contacts_by_city(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct messaging numbers per city."""
    return ins.approx_distinct_contacts_by_city(_leads(spark, data_dir))


def frequent_email_domains(spark: SparkSession, data_dir: str, min_share: float = 0.01) -> DataFrame:
    """Email domains holding a large share of lead emails."""
    return ins.frequent_email_domains(_leads(spark, data_dir), min_share)


def contact_latency_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hours from creation to first contact, per source: median, 90th and 99th percentile."""
    return ins.contact_latency_quantiles(_leads(spark, data_dir))


def win_probability_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Out-of-fold chance of winning for every contacted lead."""
    return wm.win_probability_model(_leads(spark, data_dir))


def open_lead_win_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Chance of winning for every contactable new lead, from a model fit on all labelled leads."""
    return wm.score_open_leads(_leads(spark, data_dir))


def channel_delivery_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily delivery attempts, successes and failures per channel."""
    use_utc(spark)
    return ins.channel_delivery_rates(read_table(spark, data_dir, "delivery_receipts"))


def source_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Businesses found by two sources, by shared messaging number."""
    return ins.source_overlap(_leads(spark, data_dir))


def candidate_urls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pages to look at, in order, for leads with a website and no email."""
    return en.candidate_urls(_leads(spark, data_dir))


def enrich_emails(spark: SparkSession, data_dir: str) -> DataFrame:
    """Contact emails found on fetched site pages for website-only leads."""
    leads = _leads(spark, data_dir)
    pages = read_table(spark, data_dir, "site_pages")
    candidates = en.candidate_urls(leads)
    return en.enrich_emails(candidates, en.page_answers(en.pages_asked_for(pages, candidates)))


def enrichment_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per source: website-only leads, those with pages landed and those enriched."""
    return en.enrichment_coverage(_leads(spark, data_dir), read_table(spark, data_dir, "site_pages"))


def run_win_model(spark: SparkSession, data_dir: str, out_dir: str) -> dict[str, object]:
    """Write out-of-fold scores and open-lead scores, and report the out-of-fold ROC area."""
    leads = _leads(spark, data_dir)
    paths = {
        "folds": write_once(wm.win_probability_model(leads), os.path.join(out_dir, "win_folds")),
        "open": write_once(wm.score_open_leads(leads), os.path.join(out_dir, "win_open_leads")),
    }
    return dict(paths, auc=wm.out_of_fold_auc(spark.read.parquet(paths["folds"])))


MERGED_COLUMNS = (
    "id", "source", "name", "category", "city", "phone", "whatsapp", "email", "website", "status", "contacted_at", "merged",
)


def merge_duplicate_leads(spark: SparkSession, data_dir: str) -> DataFrame:
    """One record per business, with all contact details of its leads."""
    leads = _leads(spark, data_dir)
    return bs.merge_duplicate_leads(leads, ins.contact_identity_clusters(leads)).select(*MERGED_COLUMNS)


def run_merge(spark: SparkSession, data_dir: str, out_dir: str) -> dict[str, str]:
    """Write the merged ``leads``, and ``lead_map`` from every lead id to the id that stands for it now."""
    leads = _leads(spark, data_dir)
    clusters = ins.contact_identity_clusters(leads).select("id", "cluster_id")
    lead_map = write_once(clusters, os.path.join(out_dir, "lead_map"))
    merged = bs.merge_duplicate_leads(leads, spark.read.parquet(lead_map)).drop("merged")
    return {"lead_map": lead_map, "leads": write_once(merged, os.path.join(out_dir, "merged_leads"))}


def fill_missing_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """The niche that each local lead's name suggests, beside its known one."""
    return nm.predict_niches(_leads(spark, data_dir), read_table(spark, data_dir, "niche_tags"))


def run_category_fill(spark: SparkSession, data_dir: str, out_dir: str) -> dict[str, object]:
    """Write the leads with absent categories filled, and report the share of known niches predicted right."""
    path = write_once(fill_missing_categories(spark, data_dir), os.path.join(out_dir, "niche_predictions"))
    predictions = spark.read.parquet(path)
    leads = write_once(nm.fill_missing_categories(_leads(spark, data_dir), predictions), os.path.join(out_dir, "categorised_leads"))
    right = predictions.filter("label IS NOT NULL").agg(F.avg((F.col("label") == F.coalesce("predicted", F.lit(""))).cast("double")))
    return {"predictions": path, "leads": leads, "accuracy": right.first()[0]}
