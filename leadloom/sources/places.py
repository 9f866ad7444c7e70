"""Place searches: capped result pages joined to place details."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from leadloom.functions.phones import messaging_number
from leadloom.functions.text import present

DEFAULT_MAX_PAGES = 3
DEFAULT_MAX_HITS = 15


def cap_search_results(search_pages: DataFrame, max_pages: int = DEFAULT_MAX_PAGES, k: int = DEFAULT_MAX_HITS) -> DataFrame:
    """(query, rank, place_id, name, formatted_address) of the first ``k`` hits per query.

    Pages are read from page 0 upward while the previous page handed out a
    next-page token, at most ``max_pages`` of them. A page landed more than once
    counts once: the latest fetch, then the one with most results. Pages past the
    cap are dropped before any shuffle, so each query's window holds at most
    ``max_pages`` rows however many pages landed.
    """
    best = (
        search_pages.filter((F.col("page_no") >= 0) & (F.col("page_no") < max_pages))
        .groupBy("query", "page_no")
        .agg(
            F.max(
                F.struct(
                    F.col("fetched_at"),
                    F.size("results").alias("n"),
                    F.col("next_page_token").alias("token"),
                    F.col("results"),
                )
            ).alias("p")
        )
    )
    w = Window.partitionBy("query").orderBy("page_no")
    so_far = w.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    before = w.rowsBetween(Window.unboundedPreceding, -1)
    idx = F.row_number().over(w) - 1
    prev_token = F.lag("p.token").over(w)
    reachable = (F.col("page_no") == idx) & ((F.col("page_no") == 0) | present(prev_token))
    pages = best.select(
        "query",
        "page_no",
        F.col("p.results").alias("results"),
        reachable.cast("int").alias("_ok"),
        F.size("p.results").alias("_n"),
    ).select(
        "query",
        "results",
        F.min("_ok").over(so_far).alias("_taken"),
        F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_offset"),
    )
    hits = pages.filter((F.col("_taken") == 1) & (F.col("_offset") < k)).select(
        "query", "_offset", F.posexplode("results").alias("_pos", "hit")
    )
    return hits.select(
        "query",
        (F.col("_offset") + F.col("_pos")).cast("int").alias("rank"),
        F.col("hit.place_id").alias("place_id"),
        F.col("hit.name").alias("name"),
        F.col("hit.formatted_address").alias("formatted_address"),
    ).filter(F.col("rank") < k)


def best_details(place_details: DataFrame) -> DataFrame:
    """One details row per place id: the smallest by its fields, NULLs first."""
    fields = ["name", "formatted_phone_number", "international_phone_number", "website", "formatted_address"]
    return (
        place_details.groupBy("place_id")
        .agg(F.min(F.struct(*fields)).alias("d"))
        .select("place_id", *[F.col(f"d.{f}").alias(f"d_{f}") for f in fields])
    )


def places_leads(hits: DataFrame, place_details: DataFrame) -> DataFrame:
    """Raw place-sourced leads: each capped hit with its details (when any landed)."""
    details = best_details(place_details)
    joined = hits.join(details, "place_id", "left")
    city = F.regexp_extract(F.col("query"), r"(?s)^(.*) in (.*)$", 2)
    niche = F.replace(F.regexp_extract(F.col("query"), r"(?s)^(.*) in (.*)$", 1), F.lit(" "), F.lit("_"))
    phone = F.when(present("d_international_phone_number"), F.col("d_international_phone_number")).when(
        present("d_formatted_phone_number"), F.col("d_formatted_phone_number")
    )
    return joined.select(
        F.lit("google_maps").alias("source"),
        niche.alias("category"),
        F.when(present("d_name"), F.col("d_name")).otherwise(F.col("name")).alias("name"),
        city.alias("city"),
        phone.alias("phone"),
        messaging_number(phone).alias("whatsapp"),
        F.lit(None).cast("string").alias("email"),
        F.when(present("d_website"), F.col("d_website")).alias("website"),
        F.lit(None).cast("string").alias("job_url"),
        F.when(present("d_formatted_address"), F.col("d_formatted_address"))
        .otherwise(F.col("formatted_address"))
        .alias("notes"),
        F.lit(True).alias("contactable"),
        "query",
        "rank",
    )
