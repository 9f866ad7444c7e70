"""A key holding a third of all rows: results stay whole and exact."""

import datetime as dt


from leadloom.operators import changes as ch
from leadloom.operators import insights as ins
from leadloom.operators.leads import dedupe_insert
from leadloom.operators.suppression import blacklist_add

N = 3000


def test_dedupe_with_a_hot_key(spark):
    # Made-up batch: every third row repeats one chain's key.
    rows = [(i, "osm", "Chain" if i % 3 == 0 else f"Shop {i}", None, None, "x") for i in range(N)]
    batch = spark.createDataFrame(rows, "seq long, source string, name string, phone string, job_url string, city string")
    stored = spark.createDataFrame([], "id long, source string, name string, phone string, job_url string")
    got = {r.seq: r.outcome for r in dedupe_insert(stored, batch.repartition(8)).collect()}
    assert got[0] == "inserted"
    assert sum(1 for s, o in got.items() if s % 3 == 0 and o == "duplicate") == N // 3 - 1
    assert sum(1 for o in got.values() if o == "inserted") == 1 + (N - N // 3)


def test_clusters_with_a_hot_number(spark):
    rows = [(i, "923001234567" if i % 3 == 0 else f"92300{i:07d}", None, None, None) for i in range(1, N + 1)]
    leads = spark.createDataFrame(rows, "id long, whatsapp string, phone string, email string, website string")
    got = {r.id: (r.cluster_id, r.cluster_size) for r in ins.contact_identity_clusters(leads).collect()}
    assert got[3] == (3, N // 3) and got[N] == (3, N // 3)
    assert got[1] == (1, 1)


def test_edits_with_a_hot_lead(spark):
    t0 = dt.datetime(2026, 6, 1)
    edits = spark.createDataFrame(
        [(i, 1 if i % 3 else 2, "notes", f"n{i}", t0) for i in range(1, N + 1)],
        "seq long, lead_id long, field string, value string, edited_at timestamp_ntz",
    )
    leads = spark.createDataFrame(
        [(i, "osm", None, f"L{i}", None, None, None, None, None, None, None, "new", True, "normal", None, 0, t0, None)
         for i in (1, 2)],
        "id long, source string, category string, name string, city string, phone string, whatsapp string, "
        "email string, website string, job_url string, notes string, status string, contactable boolean, "
        "priority string, follow_up_date string, score int, created_at timestamp_ntz, contacted_at timestamp_ntz",
    )
    got = {r.id: r.notes for r in ch.apply_lead_edits(leads, edits.repartition(8)).collect()}
    assert got == {1: f"n{N - 1}", 2: f"n{N}"}


def test_blacklist_with_a_hot_phone(spark):
    t0 = dt.datetime(2026, 6, 1)
    rows = [(i, "111" if i % 3 == 0 else None, f"e{i}@x.example", None, t0) for i in range(1, N + 1)]
    table = spark.createDataFrame(rows, "id long, phone string, email string, reason string, created_at timestamp_ntz")
    got = {r.id: r.accepted for r in blacklist_add(table.repartition(8)).collect()}
    assert got[3] is True and sum(1 for i, a in got.items() if i % 3 == 0 and not a) == N // 3 - 1
    assert all(got[i] for i in got if i % 3)
