"""One ingest run: raw candidates to enriched, scored, de-duplicated new leads."""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from leadloom.functions.text import present
from leadloom.operators.enrich import candidate_urls, enrich_emails, page_answers, pages_asked_for
from leadloom.operators.leads import LEAD_COLUMNS, RAW_FIELDS, apply_insert_defaults, dedupe_insert, lead_score
from leadloom.operators.positions import add_position

LOCAL_SOURCES = {"osm": (0,), "google": (1,), "both": (0, 1)}


def union_sources(
    osm: DataFrame | None, places: DataFrame, jobs: DataFrame | None, local_source: str = "google", place_columns: Sequence[str] = (),
    list_order: Sequence[str] = (),
) -> DataFrame:
    """One ordered candidate batch: map, then place, then job leads (a bag union).

    ``seq`` is the position in the order: source rank; for map and place leads the
    city and category; then element id and type (map), hit rank (places), or page
    and item (jobs). ``place_columns`` of place leads come along; other leads have NULL there.
    Columns named in ``list_order``, which all three inputs then have, order the leads of a source first.
    Map and job leads may be left out.
    """
    wanted = LOCAL_SOURCES.get((local_source or "").lower(), (1,))
    fields = [F.col(c) for c in (*RAW_FIELDS, *list_order)]
    parts = []
    if 0 in wanted and osm is not None:
        parts.append(osm.select(
            F.lit(0).alias("src_rank"), *fields,
            F.struct(F.col("city").alias("a"), F.col("category").alias("b"), F.col("id").alias("c"),
                     F.col("type").alias("d")).alias("_o"),
        ))
    if 1 in wanted:
        parts.append(places.select(
            F.lit(1).alias("src_rank"), *fields, *place_columns,
            F.struct(F.col("city").alias("a"), F.col("category").alias("b"), F.col("rank").cast("long").alias("c"),
                     F.lit(None).cast("string").alias("d")).alias("_o"),
        ))
    if jobs is not None:
        parts.append(jobs.select(
            F.lit(2).alias("src_rank"), *fields,
            F.struct(F.lit(None).cast("string").alias("a"), F.lit(None).cast("string").alias("b"),
                     F.col("pos").cast("long").alias("c"), F.col("item").cast("string").alias("d")).alias("_o"),
        ))
    batch = parts[0]
    for p in parts[1:]:
        batch = batch.unionByName(p, allowMissingColumns=True)
    # Jobs order by item as a number: pad it so that text order is numeric order.
    batch = batch.withColumn(
        "_o",
        F.when(F.col("src_rank") == 2, F.struct("_o.a", "_o.b", "_o.c", F.lpad("_o.d", 12, "0").alias("d"))).otherwise(
            F.col("_o")
        ),
    )
    ordered = add_position(
        batch,
        [F.col("src_rank"), *list_order, F.col("_o.a"), F.col("_o.b"), F.col("_o.c"), F.col("_o.d")],
        "seq",
    )
    return ordered.select("seq", F.col("src_rank").cast("int"), *RAW_FIELDS, *(c for c in place_columns if c in ordered.columns))


def in_list_order(leads: DataFrame, column: str, listed: DataFrame, position: str) -> DataFrame:
    """Leads whose ``column`` is one of ``listed`` (pos, item), with its place in the list as ``position``."""
    items = listed.select(F.col("item").alias(column), F.col("pos").alias(position))
    return leads.join(items, column)


def enrich_candidates(candidates: DataFrame, site_pages: DataFrame) -> DataFrame:
    """Candidates with a website and no email take the email their site pages give."""
    urls = candidate_urls(candidates, key="seq")
    found = enrich_emails(urls, page_answers(pages_asked_for(site_pages, urls)), key="seq").select(
        "seq", F.col("email").alias("_found")
    )
    return candidates.join(found, "seq", "left").withColumn(
        "email", F.when(present("email"), F.col("email")).otherwise(F.coalesce(F.col("_found"), F.col("email")))
    ).drop("_found")


def judge_candidates(stored: DataFrame, candidates: DataFrame, site_pages: DataFrame) -> DataFrame:
    """Every candidate enriched, defaulted, scored and judged against the stored leads."""
    enriched = enrich_candidates(candidates, site_pages)
    normalized = apply_insert_defaults(enriched).withColumn("score", lead_score())
    return dedupe_insert(stored, normalized, order_col="seq")


def new_lead_rows(judged: DataFrame, as_of: str | dt.datetime) -> DataFrame:
    """Inserted candidates as stored lead rows created at ``as_of``."""
    rows = judged.filter(F.col("outcome") == "inserted").select(
        "seq",
        *[
            F.lit(str(as_of)).cast("timestamp_ntz").alias(c)
            if c == "created_at"
            else F.lit(None).cast("string").alias(c)
            if c == "follow_up_date"
            else F.lit(None).cast("timestamp_ntz").alias(c)
            if c == "contacted_at"
            else F.col(c)
            for c in LEAD_COLUMNS
        ],
    )
    return rows


def ingest_report(judged: DataFrame) -> DataFrame:
    """Counts of one run: local and job candidates, and each outcome. Always one row."""
    return judged.agg(
        F.count_if(F.col("src_rank").isin(0, 1)).alias("local_candidates"),
        F.count_if(F.col("src_rank") == 2).alias("job_candidates"),
        F.count_if(F.col("outcome") == "inserted").alias("inserted"),
        F.count_if(F.col("outcome") == "duplicate").alias("duplicate"),
        F.count_if(F.col("outcome") == "invalid").alias("invalid"),
    )


def places_landed_since(search_pages: DataFrame, since: str | dt.datetime) -> tuple[DataFrame, DataFrame]:
    """The pages fetched before ``since``, and all pages, old and new, of queries with one fetched later."""
    at = F.lit(str(since)).cast("timestamp_ntz")
    fresh = search_pages.filter(F.col("fetched_at") >= at).select("query").distinct()
    return search_pages.filter(F.col("fetched_at") < at), search_pages.join(fresh, "query", "left_semi")
