"""Rebuilding leads from what landed, with hand-written expected rows."""

from __future__ import annotations

import datetime as dt

from leadloom.operators.history import first_leads, replay, unmatched_events

FIELDS = "source string, category string, name string, city string, phone string, whatsapp string, email string, website string, job_url string, notes string, contactable boolean"


def _day(n: int) -> dt.datetime:
    return dt.datetime(2026, 3, n)


def _lead(name: str, city: str, phone: str | None = None) -> tuple:
    return ("s", None, name, city, phone, None, None, None, None, None, None)


def test_events_reach_the_lead_that_their_id_stood_for(spark):
    landed = spark.createDataFrame(
        [(0, _day(5), *_lead("A", "late")), (1, None, *_lead("B", "map")), (2, _day(1), *_lead("C", "only here"))],
        f"seq long, at timestamp_ntz, {FIELDS}",
    )
    lines = spark.createDataFrame(
        [(7, _day(2), *_lead("A", "early", ""), "high"), (8, _day(1), *_lead("B", "line"), None), (9, _day(1), "s", *[None] * 10, None)],
        f"import_id long, at timestamp_ntz, {FIELDS}, priority string",
    )
    # Ids in the stored table run against the order in which the leads landed.
    stored = spark.createDataFrame(
        [(10, *_lead("B", "x")), (20, *_lead("A", "x")), (15, *_lead("A", "y")), (30, *_lead("gone", "x"))], f"id long, {FIELDS}"
    )
    edits = spark.createDataFrame(
        [(1, 20, "status", "won", _day(9)), (2, 10, "notes", "call", _day(9)), (3, 30, "status", "lost", _day(9)), (4, 15, "status", "lost", _day(8))],
        "seq long, lead_id long, field string, value string, edited_at timestamp_ntz",
    )
    receipts = spark.createDataFrame(
        [(1, 10, "email", _day(7), True), (2, 99, "email", _day(7), True)],
        "receipt_id long, lead_id long, channel string, sent_at timestamp_ntz, ok boolean",
    )
    leads = first_leads(landed, lines, stored)
    got = {r.name: r for r in replay(leads, stored, edits, receipts).collect()}
    assert {n: (r.id, r.city, r.status, r.notes, r.priority, r.contacted_at) for n, r in got.items()} == {
        "A": (15, "early", "won", None, "high", None),
        "B": (10, "map", "contacted", "call", "normal", _day(7)),
        "C": (31, "only here", "new", None, "normal", None),
    }
    lost = unmatched_events(leads, stored, edits, receipts).collect()
    assert sorted(tuple(r) for r in lost) == [("edit", 3, 30), ("receipt", 2, 99)]
