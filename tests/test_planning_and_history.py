"""Queue calendar, template outcomes, stored opt-outs, status periods, merged leads and niches, with
hand-written expected rows. All leads, contacts and messages are made up for the test."""

from __future__ import annotations

import datetime as dt
import os

from leadloom.operators.businesses import merge_duplicate_leads
from leadloom.operators.changes import lead_status_history
from leadloom.operators.insights import contact_identity_clusters
from leadloom.operators.outreach import outreach_calendar, plan_daily_outreach, template_performance
from leadloom.plans import ingest, insights, outreach, upkeep
from leadloom.sources import map_extract as mx

LEAD_SCHEMA = (
    "id long, source string, category string, name string, city string, phone string, whatsapp string, email string, "
    "website string, job_url string, notes string, status string, contactable boolean, priority string, "
    "follow_up_date string, score int, created_at timestamp_ntz, contacted_at timestamp_ntz"
)
RECEIPTS = "receipt_id long, lead_id long, channel string, ok boolean, sent_at timestamp_ntz"
OPTOUTS = "id long, phone string, email string, reason string, created_at timestamp_ntz"


def _at(day: int, hour: int = 0) -> dt.datetime:
    return dt.datetime(2026, 3, day, hour)


def _leads(spark, *rows):
    base = dict.fromkeys(f.split()[0] for f in LEAD_SCHEMA.split(", "))
    base |= {"source": "osm", "status": "new", "contactable": True, "created_at": _at(1), "name": "Shop"}
    return spark.createDataFrame([tuple((base | r).values()) for r in rows], LEAD_SCHEMA)


def _rows(df):
    return sorted((tuple(r) for r in df.collect()), key=str)


def test_calendar_fills_every_day_without_opted_out_leads(spark):
    leads = _leads(spark, *[{"id": i, "email": f"a{i}@x.example"} for i in range(1, 8)])
    listed = spark.createDataFrame([(1, None, "a2@x.example", None, _at(1))], OPTOUTS)
    receipts = spark.createDataFrame([(1, 50, "email", True, _at(9, 8)), (2, 51, "email", False, _at(9, 8))], RECEIPTS)
    got = _rows(outreach_calendar(leads, listed, receipts, "2026-03-09", {"email": 2, "whatsapp": 0}))
    days = [(1, 9), (3, 10), (4, 10), (5, 11), (6, 11), (7, 12)]
    assert got == [("email", lead, n, dt.date(2026, 3, day)) for n, (lead, day) in enumerate(days)]


def test_opted_out_leads_use_slots_unless_suppressed_first(spark):
    leads = _leads(spark, *[{"id": i, "email": f"a{i}@x.example"} for i in range(1, 5)])
    listed = spark.createDataFrame([(1, None, "a1@x.example", None, _at(1))], OPTOUTS)
    receipts = spark.createDataFrame([], RECEIPTS)
    templates = spark.createDataFrame([], "id long, channel string, category string, subject string, message string, is_default boolean")
    for first, expected in ((False, [2]), (True, [2, 3])):
        plan = plan_daily_outreach(leads, listed, receipts, templates, "2026-03-09", {"email": 2}, suppress_first=first)
        assert sorted(r.lead_id for r in plan.collect()) == expected


def test_template_of_the_first_delivered_message(spark):
    leads = _leads(spark, {"id": 1, "status": "won"}, {"id": 2, "status": "lost"}, {"id": 3, "status": None}, {"id": 4, "status": "won"})
    outbox = spark.createDataFrame(
        [(1, 1, "email", None, _at(3)), (2, 1, "whatsapp", 7, _at(2)), (3, 2, "whatsapp", 7, _at(2)), (4, 2, "whatsapp", 8, _at(2)),
         (5, 3, "email", None, _at(4)), (6, 4, "email", 9, None), (7, 9, "email", 9, _at(4))],
        "message_id long, lead_id long, channel string, template_id long, sent_at timestamp_ntz",
    )
    receipts = spark.createDataFrame(
        [(1, 1, "email", True, _at(3)), (2, 1, "whatsapp", False, _at(2)), (3, 2, "whatsapp", True, _at(2)), (4, 2, "whatsapp", True, _at(2)),
         (5, 3, "email", True, _at(4)), (6, 4, "email", True, _at(4)), (7, 9, "email", True, _at(4))],
        RECEIPTS,
    )
    got = _rows(template_performance(outbox, receipts, leads))
    assert got == [("email", None, 2, 1, 1, 0.5, 0.5), ("whatsapp", 7, 1, 1, 0, 1.0, 0.0)]


def test_stored_optouts_take_new_requests_and_replays(spark, tmp_path):
    old = spark.createDataFrame([(1, "p1", "e1", "wrong number", _at(1)), (2, "p2", "", None, _at(1)), (3, "p2", "e3", None, _at(2))], OPTOUTS)
    new = spark.createDataFrame(
        [(4, "p1", "e2", None, _at(5)), (5, "p3", "e2", None, _at(5)), (6, "p3", "e6", None, _at(6)), (7, "p2", "e7", None, _at(6)),
         (8, None, "", None, _at(6))],
        OPTOUTS,
    )
    first = upkeep.store_optouts(spark, old, str(tmp_path / "a"))
    assert sorted(r.id for r in spark.read.parquet(first).collect()) == [1, 2]
    second = upkeep.store_optouts(spark, new, str(tmp_path / "b"), first, [1])
    # 1 is removed, so p1 is free for 4; 4 blocks 5, so p3 is free for 6; 7 meets the stored 2.
    assert sorted(r.id for r in spark.read.parquet(second).collect()) == [2, 4, 6, 8]
    third = upkeep.store_optouts(spark, new, str(tmp_path / "c"), second)
    assert _rows(spark.read.parquet(third)) == _rows(spark.read.parquet(second))


def test_planning_reads_the_stored_optouts(spark, sf0001, tmp_path):
    planned = outreach.plan_daily_outreach(spark, sf0001).select("recipient").first()[0]
    request = spark.createDataFrame([(1, None, planned, None, _at(1))], OPTOUTS)
    stored = upkeep.store_optouts(spark, request, str(tmp_path / "list"))
    assert planned not in {r.recipient for r in outreach.plan_daily_outreach(spark, sf0001, optouts=stored).collect()}


def test_status_periods(spark):
    leads = _leads(spark, {"id": 1, "created_at": _at(2)}, {"id": 2, "created_at": _at(2), "status": "won"})
    edits = spark.createDataFrame(
        [(1, 1, "status", "replied", _at(4)), (2, 1, "status", "replied", _at(5)), (3, 1, "status", None, _at(6)),
         (4, 1, "notes", "x", _at(7)), (5, 1, "status", "lost", _at(8)), (6, 1, "status", "won", _at(8)), (7, 9, "status", "won", _at(8)),
         (8, 1, "status", "skipped", _at(1))],
        "seq long, lead_id long, field string, value string, edited_at timestamp_ntz",
    )
    receipts = spark.createDataFrame([(1, 1, "email", True, _at(3)), (2, 1, "email", True, _at(4)), (3, 1, "email", False, _at(9))], RECEIPTS)
    got = sorted((tuple(r) for r in lead_status_history(leads, edits, receipts).collect()), key=lambda r: (r[0], r[2]))
    assert got == [
        (1, "skipped", _at(2), _at(3)), (1, "contacted", _at(3), _at(4)), (1, "replied", _at(4), _at(6)), (1, None, _at(6), _at(8)),
        (1, "won", _at(8), None), (2, "new", _at(2), None),
    ]


def test_last_period_equals_the_refreshed_state(spark, sf0001):
    last = upkeep.lead_status_history(spark, sf0001).filter("valid_to IS NULL")
    touched = {r.lead_id for r in spark.read.parquet(os.path.join(sf0001, "lead_edits.parquet")).filter("field = 'status'").collect()}
    state = {r.id: r.status for r in upkeep.refresh_leads_state(spark, sf0001).collect()}
    got = {r.lead_id: r.status for r in last.collect()}
    assert got.keys() == state.keys()
    assert all(got[i] == state[i] for i in touched & state.keys())


def test_merged_lead_keeps_every_contact(spark):
    leads = _leads(
        spark,
        {"id": 3, "name": "B", "email": "a@x.example", "city": "Y", "status": None, "contacted_at": _at(4), "contactable": False},
        {"id": 1, "name": "A", "email": "A@x.example ", "phone": "", "city": ""},
        {"id": 2, "name": "C", "email": "a@x.example", "phone": "5", "status": "won", "contacted_at": _at(3)},
        {"id": 4, "name": "D", "phone": ""},
    )
    got = {r.id: r for r in merge_duplicate_leads(leads, contact_identity_clusters(leads)).collect()}
    assert got.keys() == {1, 4}
    one = got[1]
    assert (one.name, one.email, one.phone, one.city, one.status, one.contacted_at, one.merged) == ("A", "A@x.example ", "5", "Y", None, _at(4), 3)
    assert one.contactable and (got[4].status, got[4].phone, got[4].merged) == ("new", None, 1)


def test_merge_keeps_a_map_of_old_ids(spark, sf0001, tmp_path):
    out = insights.run_merge(spark, sf0001, str(tmp_path))
    lead_map, merged = spark.read.parquet(out["lead_map"]), spark.read.parquet(out["leads"])
    stored = spark.read.parquet(os.path.join(sf0001, "leads.parquet"))
    assert lead_map.count() == stored.count()
    assert {r.cluster_id for r in lead_map.collect()} == {r.id for r in merged.collect()}


def test_niches_are_learned_from_names(spark, data_root, tmp_path):
    data = os.path.join(data_root, "sf0.01")
    out = insights.run_category_fill(spark, data, str(tmp_path))
    assert out["accuracy"] >= 0.85
    filled = spark.read.parquet(out["leads"])
    assert filled.filter("source <> 'upwork' AND coalesce(category, '') = ''").count() == 0
    assert filled.count() == spark.read.parquet(os.path.join(data, "leads.parquet")).count()


def test_configured_searches_follow_their_lists(spark, sf0001, tmp_path):
    everything = ingest.candidates(spark, sf0001).collect()
    cities = sorted({r.city for r in everything if r.src_rank == 0})[:3][::-1]
    niches = sorted({r.category for r in everything if r.src_rank < 2 and r.city in cities})[::-1]
    words = sorted({r.category for r in everything if r.src_rank == 2})[:2][::-1]
    searches = {"cities": f" {', ,'.join(cities)},{cities[0]}", "niches": niches, "keywords": words, "radius_m": mx.DEFAULT_RADIUS_M}
    batch = ingest.configured_batch(spark, sf0001, **searches).orderBy("seq").collect()

    def place(r):
        city, terms = (0, words) if r.src_rank == 2 else (cities.index(r.city), niches)
        return r.src_rank, city, terms.index(r.category), r.seq

    listed = [r for r in everything if (r.category in words if r.src_rank == 2 else r.city in cities and r.category in niches)]
    assert [r.seq for r in batch] == list(range(len(batch)))
    assert [(r.src_rank, r.name, r.category) for r in batch] == [(r.src_rank, r.name, r.category) for r in sorted(listed, key=place)]
    first = ingest.run_ingest(spark, sf0001, str(tmp_path), searches=searches)
    assert spark.read.parquet(first["report"]).first().inserted > 0
