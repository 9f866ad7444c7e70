"""Ingest and import jobs, and the stores they write."""

from __future__ import annotations

import os

from collections.abc import Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from leadloom.operators import history as hs
from leadloom.operators import ingest as ig
from leadloom.operators.leads import LEAD_COLUMNS, apply_insert_defaults
from leadloom.operators.leads import dedupe_insert as judge_batch
from leadloom.operators.positions import add_position
from leadloom.plans.collect import landed_sources
from leadloom.session import cut_lineage, read_table, stored_copy, use_utc, write_once
from leadloom.sources import imports as im
from leadloom.sources.places import cap_search_results, places_leads

DEFAULT_INGEST_AT = "2026-08-31 09:00:00"
DEFAULT_IMPORT_AT = "2026-08-31 10:00:00"
DEFAULT_CITIES = "Orvane, Kestrelby,, Owkesoror , Darrmeremereor"


def candidates(spark: SparkSession, data_dir: str, local_source: str = "both") -> DataFrame:
    """The ordered candidate batch of one ingest run."""
    osm, places, jobs = landed_sources(spark, data_dir)
    return ig.union_sources(osm, places, jobs, local_source)


def union_sources(spark: SparkSession, data_dir: str, local_source: str = "both") -> DataFrame:
    """Map, place and job raw leads stacked into one ordered batch."""
    use_utc(spark)
    return candidates(spark, data_dir, local_source)


def judged_batch(spark: SparkSession, data_dir: str, local_source: str = "both") -> DataFrame:
    """Every candidate of the run, enriched, scored and judged against the stored leads."""
    stored = read_table(spark, data_dir, "leads")
    return ig.judge_candidates(stored, candidates(spark, data_dir, local_source), read_table(spark, data_dir, "site_pages"))


def dedupe_insert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Outcome and new id of every candidate of the batch, judged against stored leads.

    Candidates are judged as the sources give them (no email enrichment), since
    the key does not involve the email.
    """
    use_utc(spark)
    stored = read_table(spark, data_dir, "leads")
    batch = apply_insert_defaults(candidates(spark, data_dir))
    return judge_batch(stored, batch, "seq").select("seq", "outcome", "id")


def ingest_new_leads(spark: SparkSession, data_dir: str, as_of: str = DEFAULT_INGEST_AT) -> DataFrame:
    """New lead rows of the daily ingest: enriched, scored, de-duplicated candidates."""
    use_utc(spark)
    return ig.new_lead_rows(judged_batch(spark, data_dir), as_of)


def ingest_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Candidate and outcome counts of the daily ingest."""
    use_utc(spark)
    return ig.ingest_report(judged_batch(spark, data_dir))




def run_ingest(
    spark: SparkSession, data_dir: str, out_dir: str, as_of: str = DEFAULT_INGEST_AT, searches: dict | None = None
) -> dict[str, str]:
    """Run the ingest and store its results under ``out_dir/ingest_<as_of>/``.

    Writes ``leads`` (every stored row unchanged plus the inserted rows, a new
    snapshot beside the one read) and ``report``. The judged batch is written
    first and both outputs are derived from that copy, so they agree. Outputs
    already complete are not written again. Returns the folder of each output.
    ``searches`` limits the run to configured searches, as in :func:`configured_batch`.
    """
    use_utc(spark)
    stamp = str(as_of).replace(" ", "T").replace(":", "")
    base = os.path.join(out_dir, f"ingest_{stamp}")
    batch = judged_batch(spark, data_dir) if searches is None else configured_batch(spark, data_dir, **searches)
    out = {"judged": write_once(batch, os.path.join(base, "judged"))}
    judged = spark.read.parquet(out["judged"])
    stored = read_table(spark, data_dir, "leads").select(*LEAD_COLUMNS)
    new_rows = ig.new_lead_rows(judged, as_of).select(*LEAD_COLUMNS)
    out["leads"] = write_once(stored.unionByName(new_rows), os.path.join(base, "leads"))
    out["report"] = write_once(ig.ingest_report(judged), os.path.join(base, "report"))
    return out


def _listed(spark: SparkSession, items: str | Sequence[str]) -> DataFrame:
    """(pos, item) of a configured list; text is split at commas. Blanks and repeats are dropped."""
    parts = items.split(",") if isinstance(items, str) else items
    unique = dict.fromkeys(p.strip() for p in parts if p.strip())
    return spark.createDataFrame(list(enumerate(unique)), "pos long, item string")


def _all_values(values: DataFrame) -> DataFrame:
    """(pos, item) of every distinct value of a one-column table, ascending."""
    return add_position(values.toDF("item").distinct(), [F.col("item")], "pos")


def configured_batch(
    spark: SparkSession, data_dir: str, cities: str | Sequence[str] = DEFAULT_CITIES, niches: str | Sequence[str] | None = None,
    keywords: str | Sequence[str] | None = None, radius_m: float = 6000, local_source: str = "both",
) -> DataFrame:
    """Every candidate of the configured searches, in the order of the lists, enriched and judged."""
    city_list = _listed(spark, cities)
    niche_list = _all_values(read_table(spark, data_dir, "niche_tags").select("niche")) if niches is None else _listed(spark, niches)
    word_list = _all_values(read_table(spark, data_dir, "job_pages").select("keyword")) if keywords is None else _listed(spark, keywords)
    osm, places, jobs = landed_sources(spark, data_dir, radius_m, city_list.select(F.col("item").alias("city")))
    osm, places = (
        ig.in_list_order(ig.in_list_order(found, "city", city_list, "city_pos"), "category", niche_list, "term_pos")
        for found in (osm, places)
    )
    jobs = ig.in_list_order(jobs, "category", word_list, "term_pos").withColumn("city_pos", F.lit(0).cast("long"))
    batch = ig.union_sources(osm, places, jobs, local_source, list_order=("city_pos", "term_pos"))
    return ig.judge_candidates(read_table(spark, data_dir, "leads"), batch, read_table(spark, data_dir, "site_pages"))


def ingest_configured_searches(spark: SparkSession, data_dir: str, as_of: str = DEFAULT_INGEST_AT, **searches) -> DataFrame:
    """New lead rows of the configured cities, niches and keywords only; ``searches`` as in :func:`configured_batch`."""
    use_utc(spark)
    return ig.new_lead_rows(configured_batch(spark, data_dir, **searches), as_of)


def normalize_leads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Import records read with a fixed schema, with insert defaults applied."""
    use_utc(spark)
    return im.normalize_leads(read_table(spark, data_dir, "lead_imports"))


def score_leads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Contact-completeness score of every import record."""
    use_utc(spark)
    return im.score_imports(read_table(spark, data_dir, "lead_imports"))


def import_lead_file(spark: SparkSession, data_dir: str) -> DataFrame:
    """Outcome, new id and score of every uploaded import line."""
    use_utc(spark)
    return im.import_lead_file(read_table(spark, data_dir, "leads"), read_table(spark, data_dir, "lead_imports"))


def run_import(spark: SparkSession, data_dir: str, out_dir: str, as_of: str = DEFAULT_IMPORT_AT) -> dict[str, str]:
    """Import every landed line: write the new leads snapshot, the quarantine and the counts."""
    use_utc(spark)
    stamp = str(as_of).replace(" ", "T").replace(":", "")
    base = os.path.join(out_dir, f"import_{stamp}")
    stored = read_table(spark, data_dir, "leads")
    lines = read_table(spark, data_dir, "lead_imports")
    out = {"judged": write_once(im.judge_import_lines(stored, lines), os.path.join(base, "judged"))}
    judged = spark.read.parquet(out["judged"])
    out["leads"] = write_once(
        stored.select(*LEAD_COLUMNS).unionByName(im.imported_leads(judged, as_of)), os.path.join(base, "leads")
    )
    out["quarantine"] = write_once(im.quarantine(judged), os.path.join(base, "quarantine"))
    out["counts"] = write_once(
        judged.groupBy("outcome").agg(F.count(F.lit(1)).alias("lines")), os.path.join(base, "counts")
    )
    return out


def _first_leads(spark: SparkSession, data_dir: str) -> DataFrame:
    """The leads that all landed responses and import lines give, before any edit or receipt."""
    osm, places, jobs = landed_sources(spark, data_dir)
    fetched = read_table(spark, data_dir, "search_pages").groupBy(F.col("query").alias("_query")).agg(F.min("fetched_at").alias("at"))
    places = places.join(fetched, F.col("query").eqNullSafe(F.col("_query")), "left")
    batch = ig.union_sources(osm, places, jobs, "both", place_columns=["at"])
    landed = ig.enrich_candidates(batch, read_table(spark, data_dir, "site_pages"))
    lines = im.parse_import_lines(read_table(spark, data_dir, "lead_imports")).where("is_record")
    stored = read_table(spark, data_dir, "leads")
    return cut_lineage(hs.first_leads(landed, lines.withColumnRenamed("landed_at", "at"), stored))


def _history_events(spark: SparkSession, data_dir: str) -> list[DataFrame]:
    return [read_table(spark, data_dir, name) for name in ("leads", "lead_edits", "delivery_receipts")]


def rebuild_leads_from_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill the leads table from all landed responses, import lines, edits and receipts, by time.

    The stored table only tells which lead each id stands for, so that edits and receipts reach the
    right one. Stored leads that no response or line gives don't come back.
    """
    use_utc(spark)
    return hs.replay(_first_leads(spark, data_dir), *_history_events(spark, data_dir)).drop("created_at")


def run_rebuild(spark: SparkSession, data_dir: str, out_dir: str) -> dict[str, str]:
    """Write the rebuilt ``leads`` and the ``unmatched`` edits and receipts under ``out_dir/rebuild/``."""
    use_utc(spark)
    base = os.path.join(out_dir, "rebuild")
    first = write_once(_first_leads(spark, data_dir), os.path.join(base, "first"))
    leads, events = spark.read.parquet(first), _history_events(spark, data_dir)
    return {
        "leads": write_once(hs.replay(leads, *events), os.path.join(base, "leads")),
        "unmatched": write_once(hs.unmatched_events(leads, *events), os.path.join(base, "unmatched")),
    }


def _place_batch(spark: SparkSession, data_dir: str, search_pages: DataFrame, stored: DataFrame) -> DataFrame:
    """The place leads of some search pages, in order, enriched and judged against ``stored``."""
    found = places_leads(cap_search_results(search_pages), read_table(spark, data_dir, "place_details"))
    return ig.judge_candidates(stored, ig.union_sources(None, found, None), read_table(spark, data_dir, "site_pages"))


def ingest_landed_since(spark: SparkSession, data_dir: str, since: str = "2026-06-01 00:00:00", as_of: str = DEFAULT_INGEST_AT) -> DataFrame:
    """New lead rows of the place searches that landed since ``since``, where an earlier run took in all before.

    The earlier run's leads are worked out here; :func:`run_ingest_since` keeps them stored instead.
    """
    use_utc(spark)
    before, fresh = ig.places_landed_since(read_table(spark, data_dir, "search_pages"), since)
    leads = read_table(spark, data_dir, "leads").select(*LEAD_COLUMNS)
    earlier = ig.new_lead_rows(_place_batch(spark, data_dir, before, leads), as_of).select(*LEAD_COLUMNS)
    return ig.new_lead_rows(_place_batch(spark, data_dir, fresh, stored_copy(leads.unionByName(earlier), "leads-so-far")), as_of)


RUNS = "as_of string, landed_until timestamp_ntz, leads string, report string"


def run_ingest_since(spark: SparkSession, data_dir: str, out_dir: str, as_of: str = DEFAULT_INGEST_AT) -> dict:
    """Take in the place searches that landed since the last run, and remember how far they were read.

    ``out_dir/runs`` has a row for every finished run: how far it read, and where its ``leads`` (the whole table, as a new snapshot) and its ``report`` are.
    The first run starts from the stored leads and reads all pages; a later one reads on from the last. A run that broke off is
    done again, and one that finished is not. Pages fetched at the very time that a run ended with are read once more, and add nothing.
    """
    use_utc(spark)
    runs = os.path.join(out_dir, "runs")
    try:
        done = spark.read.schema(RUNS).parquet(runs)
    except AnalysisException:
        done = spark.createDataFrame([], RUNS)
    same = done.where(F.col("as_of") == str(as_of)).first()
    if same is not None:
        return same.asDict()
    last = done.orderBy(F.desc("landed_until"), F.desc("as_of")).first()
    pages = read_table(spark, data_dir, "search_pages")
    until = pages.agg(F.max("fetched_at")).first()[0] or (last and last["landed_until"])
    stored = read_table(spark, data_dir, "leads") if last is None else spark.read.parquet(last["leads"])
    stored = stored.select(*LEAD_COLUMNS)
    # What lands while the run works is left to the next one.
    pages = pages.where(F.col("fetched_at") <= F.lit(until))
    if last is not None:
        pages = ig.places_landed_since(pages, last["landed_until"])[1]
    base = os.path.join(out_dir, "ingest_" + str(as_of).replace(" ", "T").replace(":", ""))
    judged = spark.read.parquet(write_once(_place_batch(spark, data_dir, pages, stored), os.path.join(base, "judged")))
    new_rows = ig.new_lead_rows(judged, as_of).select(*LEAD_COLUMNS)
    leads = write_once(stored.unionByName(new_rows), os.path.join(base, "leads"))
    report = write_once(ig.ingest_report(judged), os.path.join(base, "report"))
    row = (str(as_of), until, leads, report)
    spark.createDataFrame([row], RUNS).write.mode("append").parquet(runs)
    return dict(zip(("as_of", "landed_until", "leads", "report"), row, strict=True))
