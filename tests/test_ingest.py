"""The candidate batch order, and ingest and coverage counts that must agree."""

from pyspark.sql import functions as F

from leadloom.operators import ingest as ig
from leadloom.operators.enrich import candidate_urls, enrich_emails, enrichment_coverage, page_answers
from leadloom.plans.collect import landed_sources
from leadloom.plans.ingest import ingest_report, union_sources
from leadloom.session import read_table


def test_union_order_is_the_stated_order(spark, sf001):
    osm, places, jobs = landed_sources(spark, sf001)
    rows = []
    for r in osm.collect():
        rows.append(((0, r.city, r.category, r.id, r.type), (r.source, r.name, r.city, r.category)))
    for r in places.collect():
        rows.append(((1, r.city, r.category, r.rank, ""), (r.source, r.name, r.city, r.category)))
    for r in jobs.collect():
        rows.append(((2, "", "", r.pos, r.item), (r.source, r.name, r.city, r.category)))
    want = [fields for _, fields in sorted(rows, key=lambda x: x[0])]
    got = union_sources(spark, sf001).orderBy("seq").collect()
    assert [r.seq for r in got] == list(range(len(want)))
    assert [(r.source, r.name, r.city, r.category) for r in got] == want


def test_local_source_choice(spark, sf001):
    osm, places, jobs = landed_sources(spark, sf001)
    ranks = {r.src_rank for r in ig.union_sources(osm, places, jobs, "GOOGLE").select("src_rank").distinct().collect()}
    assert ranks == {1, 2}


def test_report_adds_up(spark, sf001):
    r = ingest_report(spark, sf001).first()
    assert r.inserted + r.duplicate + r.invalid == r.local_candidates + r.job_candidates
    assert r.inserted > 0 and r.duplicate > 0


def test_coverage_agrees_with_enrichment(spark, sf001):
    leads = read_table(spark, sf001, "leads")
    pages = read_table(spark, sf001, "site_pages")
    found = enrich_emails(candidate_urls(leads), page_answers(pages))
    cov = enrichment_coverage(leads, pages).agg(F.sum("candidates"), F.sum("found")).first()
    assert cov[0] == found.count()
    assert cov[1] == found.filter(F.col("email").isNotNull()).count()
