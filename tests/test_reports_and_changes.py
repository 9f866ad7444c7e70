"""Report boundaries, the CSV export, import parsing and merges of changes."""

import csv
import datetime as dt
import json
import os
import tempfile


from leadloom.operators import analytics as an
from leadloom.operators import changes as ch
from leadloom.operators.messages import apply_template_changes
from leadloom.plans.reports import export_rows, write_leads_csv
from leadloom.sources.imports import import_lead_file, normalize_leads

LEADS = (
    "id long, source string, category string, name string, city string, phone string, whatsapp string, "
    "email string, website string, job_url string, notes string, status string, contactable boolean, "
    "priority string, follow_up_date string, score int, created_at timestamp_ntz, contacted_at timestamp_ntz"
)


def lead(i, status="new", created="2026-08-01 00:00:00", contacted=None, due=None, **kw):
    row = dict(id=i, source="osm", category=None, name=f"L{i}", city=None, phone=None, whatsapp=None, email=None,
               website=None, job_url=None, notes=None, status=status, contactable=True, priority="normal",
               follow_up_date=due, score=0, created_at=dt.datetime.fromisoformat(created),
               contacted_at=dt.datetime.fromisoformat(contacted) if contacted else None)
    row.update(kw)
    return tuple(row.values())


def test_conversion_rate_cases(spark):
    def rate(rows):
        return tuple(an.conversion_rate(spark.createDataFrame(rows, LEADS)).first())

    assert rate([lead(i, "won") for i in range(3)] + [lead(9, "contacted"), lead(8, "contacted")]) == (2, 3, 150.0)
    assert rate([lead(i, "won") for i in range(3)]) == (0, 3, 0.0)
    assert rate([lead(i, "contacted") for i in range(2000)] + [lead(5000 + i, "won") for i in range(3)])[2] == 0.2
    assert rate([]) == (0, 0, 0.0)


def test_window_boundaries(spark):
    rows = [
        lead(1, created="2026-07-31 23:59:59"), lead(2, created="2026-08-01 00:00:00"),
        lead(3, "contacted", contacted="2026-08-23 23:59:59"), lead(4, "contacted", contacted="2026-08-24 00:00:00"),
        lead(5, due="2026-08-30"), lead(6, due="2026-08-31"), lead(7, due="2026-09-07"), lead(8, due="2026-09-08"),
        lead(9, "won", due="2026-09-01"), lead(10, None, due="2026-09-01"), lead(11, due="2026-9-1"),
    ]
    df = spark.createDataFrame(rows, LEADS)
    days = {str(r.day) for r in an.daily_leads(df, "2026-08-31").collect()}
    assert "2026-07-31" not in days and "2026-08-01" in days
    assert [r.id for r in an.stale_followups(df, "2026-08-31").collect()] == [3]
    assert [r.id for r in an.upcoming_followups(df, "2026-08-31").collect()] == [6, 7]


def test_duplicate_pairs_need_both_sides(spark):
    rows = [lead(1, phone="1", email="a"), lead(2, phone="1", email="b"), lead(3, phone=None, email="c"),
            lead(4, phone=None, email="c"), lead(5), lead(6)]
    got = [(r.phone, r.email, r["count"]) for r in an.duplicate_contacts(spark.createDataFrame(rows, LEADS)).collect()]
    assert got == [(None, "c", 2)]


def test_lead_stats_on_empty_table(spark):
    assert [tuple(r) for r in an.lead_stats(spark.createDataFrame([], LEADS)).collect()] == [("total", None, 0)]


def test_csv_round_trip(spark):
    # Made-up rows for the test: commas, quotes, line breaks and edge spaces.
    rows = [lead(1, name='Cafe, "The"', city=" Orvane ", notes="line1\nline2", created="2026-08-01 10:00:00"),
            lead(2, name="  padded ", created="2026-08-02 10:00:00")]
    out = export_rows(spark.createDataFrame(rows, LEADS))
    path = write_leads_csv(out, os.path.join(tempfile.mkdtemp(prefix="csv-"), "export"))
    with open(path.replace("file:", ""), newline="") as f:
        got = list(csv.reader(f))
    assert got[0][:3] == ["ID", "Name", "Source"] and got[0][-1] == "Created At"
    assert got[1][0] == "2" and got[1][1] == "  padded "
    assert got[2][1] == 'Cafe, "The"' and got[2][4] == " Orvane " and got[2][11] == "line1\nline2"
    assert got[2][12] == "2026-08-01 10:00:00" and got[2][5] == ""


def imports(spark, bodies):
    rows = [(i + 1, "f.jsonl", i + 1, b, dt.datetime(2026, 8, 1)) for i, b in enumerate(bodies)]
    return spark.createDataFrame(rows, "import_id long, file_name string, line_no int, body string, landed_at timestamp_ntz")


def test_import_parsing_and_outcomes(spark):
    # Made-up upload lines for the test, including broken ones.
    bodies = [
        json.dumps({"source": "csv", "name": "A", "phone": "", "contactable": 0, "id": 99, "score": 5, "status": "won"}),
        json.dumps({"source": "csv", "name": "B", "contactable": False, "priority": "", "city": {"x": 1}}),
        json.dumps({"source": "csv", "name": "C", "contactable": "false", "phone": 3001234567}),
        "[1, 2]",
        "{'source': 'csv', 'name': 'D'}",
        "",
        json.dumps({"source": "csv", "name": None}),
        json.dumps({"source": "csv", "name": "A"}),
        '{"source": "csv", "name": "E", ',
    ]
    df = imports(spark, bodies)
    norm = {r.import_id: r for r in normalize_leads(df).collect()}
    assert sorted(norm) == [1, 2, 3, 7, 8]
    assert norm[1].phone is None and norm[1].contactable is True and norm[1].status == "new"
    assert norm[2].contactable is False and norm[2].priority == "normal" and norm[2].city is None
    assert norm[3].contactable is True and norm[3].phone == "3001234567"
    stored = spark.createDataFrame([lead(50)], LEADS)
    got = {r.import_id: (r.outcome, r.id, r.score) for r in import_lead_file(stored, df).collect()}
    assert {k: v[0] for k, v in got.items()} == {
        1: "inserted", 2: "inserted", 3: "inserted", 4: "rejected", 5: "rejected", 6: "rejected",
        7: "invalid", 8: "duplicate", 9: "rejected",
    }
    assert got[1][1] > 50 and got[1][1] < got[2][1] < got[3][1] and got[3][2] == 30 and got[8][1:] == (None, None)


def test_edits_and_receipts_replay_in_time_order(spark):
    leads = spark.createDataFrame([lead(1, notes="n"), lead(2), lead(3, "contacted", contacted="2026-05-01 00:00:00")], LEADS)
    t = dt.datetime.fromisoformat
    edits = spark.createDataFrame(
        [(1, 1, "status", "won", t("2026-06-01 10:00:00")), (2, 1, "notes", None, t("2026-06-01 10:00:00")),
         (3, 2, "status", "replied", t("2026-06-02 10:00:00")), (4, 1, "Status", "lost", t("2026-06-03 00:00:00")),
         (5, 99, "status", "won", t("2026-06-01 00:00:00"))],
        "seq long, lead_id long, field string, value string, edited_at timestamp_ntz",
    )
    receipts = spark.createDataFrame(
        [(1, 1, "email", True, t("2026-06-01 10:00:00")), (2, 2, "email", True, t("2026-06-03 00:00:00")),
         (3, 3, "email", False, t("2026-06-05 00:00:00")), (4, 2, "email", True, t("2026-06-03 00:00:00"))],
        "receipt_id long, lead_id long, channel string, ok boolean, sent_at timestamp_ntz",
    )
    state = {r.id: (r.status, r.notes, r.contacted_at) for r in ch.refresh_leads_state(leads, edits, receipts).collect()}
    assert state[1] == ("won", None, t("2026-06-01 10:00:00"))  # the receipt applies first at equal times
    assert state[2] == ("contacted", None, t("2026-06-03 00:00:00"))
    assert state[3] == ("contacted", None, t("2026-05-01 00:00:00"))
    contacted, log = ch.record_delivery_receipts(leads, receipts)
    assert {r.id: r.logged for r in contacted.collect()} == {1: 1, 2: 1}
    contacted2, log2 = ch.record_delivery_receipts(leads, receipts, after_id=2)
    assert log2.count() == 0 and {r.id for r in contacted2.collect()} == {2}


def test_template_changes(spark):
    T0 = dt.datetime(2026, 5, 1)
    templates = spark.createDataFrame(
        [(1, "whatsapp", None, None, "a", None, True, T0), (2, "whatsapp", None, None, "b", None, False, T0),
         (3, "email", None, "s", "c", None, True, T0)],
        "id long, channel string, category string, subject string, message string, html_message string, "
        "is_default boolean, created_at timestamp_ntz",
    )
    out = apply_template_changes(templates, [("email", None, "S", "m", None, True)], [2, 42], [1])
    got = {r.id: (r.channel, r.is_default) for r in out.collect()}
    assert got == {2: ("whatsapp", True), 3: ("email", True), 4: ("email", True)}
