"""Opt-out acceptance, suppression, template choice and the outbox."""

import datetime as dt
import random

from pyspark.sql import functions as F

from leadloom.operators.messages import assign_templates, render_chat_messages
from leadloom.operators.outreach import plan_daily_outreach
from leadloom.operators.suppression import accepted_entries, blacklist_add
from leadloom.session import read_table

BL = "id long, phone string, email string, reason string, created_at timestamp_ntz"
T0 = dt.datetime(2026, 5, 1)


def accept_in_order(rows):
    """A plain loop over the requests in id order."""
    phones, emails, out = set(), set(), {}
    for i, p, e in sorted(rows):
        p, e = p or None, e or None
        ok = (p is None or p not in phones) and (e is None or e not in emails)
        if ok:
            phones.add(p) if p else None
            emails.add(e) if e else None
        out[i] = ok
    return out


def run_accept(spark, rows, **how):
    df = spark.createDataFrame([(i, p, e, None, T0) for i, p, e in rows], BL)
    return {r.id: r.accepted for r in blacklist_add(df, **how).collect()}


def test_a_long_chain_takes_no_more_jobs_than_a_short_one(spark):
    """Every request of the chain shares its phone with one neighbour and its email with the other."""
    jobs = {}
    tracker = spark.sparkContext.statusTracker()
    for n in (10, 1000):
        rows = [(i, f"p{i // 2}", f"e{(i + 1) // 2}") for i in range(n)]
        spark.sparkContext.setJobGroup(f"chain-{n}", "")
        assert run_accept(spark, rows) == accept_in_order(rows)
        jobs[n] = len(tracker.getJobIdsForGroup(f"chain-{n}"))
    spark.sparkContext.setJobGroup(None, "")
    assert jobs[1000] <= 3 * jobs[10]


def test_groups_too_large_for_a_task_settle_in_rounds(spark):
    rng = random.Random(3)
    rows = [(i, rng.choice([None, "", f"p{rng.randint(0, 9)}"]), rng.choice([None, f"e{rng.randint(0, 9)}"])) for i in range(60)] + [(100, "q", None), (101, "q", "r")]
    assert run_accept(spark, rows, group_rows=5) == accept_in_order(rows)


def test_rejected_request_blocks_nothing(spark):
    assert run_accept(spark, [(1, "p1", "e1"), (2, "p1", "e2"), (3, "p2", "e2")]) == {1: True, 2: False, 3: True}


def test_acceptance_equals_a_loop_on_random_chains(spark):
    rng = random.Random(7)
    rows = [(i, rng.choice(["", None, *[f"p{k}" for k in range(12)]]), rng.choice(["", None, *[f"e{k}" for k in range(12)]]))
            for i in range(1, 120)]
    assert run_accept(spark, rows) == accept_in_order(rows)


def test_acceptance_equals_a_loop_on_the_table(spark, sf001):
    table = read_table(spark, sf001, "blacklist")
    rows = [(r.id, r.phone, r.email) for r in table.collect()]
    got = {r.id: r.accepted for r in blacklist_add(table).collect()}
    assert got == accept_in_order(rows)
    accepted = accepted_entries(table)
    for column in ("phone", "email"):
        dupes = accepted.filter(F.col(column).isNotNull()).groupBy(column).count().filter("count > 1")
        assert dupes.count() == 0


LEADS = ("id long, name string, category string, city string, source string, whatsapp string, email string, "
         "contactable boolean, status string, created_at timestamp_ntz")
TPL = ("id long, channel string, category string, subject string, message string, html_message string, "
       "is_default boolean, created_at timestamp_ntz")
RECEIPTS = "receipt_id long, lead_id long, channel string, ok boolean, sent_at timestamp_ntz"


def test_template_pools(spark):
    templates = spark.createDataFrame([(7, "whatsapp", "gym", None, "Gym {name}", None, True, T0)], TPL)
    leads = spark.createDataFrame(
        [(1, "A", "cafe", None, "osm", "1", None, True, "new", T0), (2, "B", None, None, "osm", "2", None, True, "new", T0)],
        LEADS,
    )
    got = {r.id: r.template_id for r in assign_templates(leads, templates).collect()}
    assert got == {1: None, 2: 7}
    msgs = {r.id: r.body for r in render_chat_messages(leads, templates).collect()}
    assert msgs[2] == "Gym B"
    assert msgs[1] == "Hello A! We have an idea about a website with online booking for you. Open to a short chat?"


def test_values_are_inserted_literally(spark):
    templates = spark.createDataFrame([(1, "whatsapp", None, None, "Hi {name} from {city}", None, False, T0)], TPL)
    leads = spark.createDataFrame([(1, "$& {city}", None, "Lahore", "osm", "1", None, True, "new", T0)], LEADS)
    assert render_chat_messages(leads, templates).first().body == "Hi $& Lahore from Lahore"


def test_listed_leads_use_slots_before_being_dropped(spark):
    leads = spark.createDataFrame(
        [(i, f"L{i}", None, None, "osm", f"9230000000{i}", f"l{i}@x.example", True, "new", T0 + dt.timedelta(hours=i))
         for i in (1, 2, 3)],
        LEADS,
    )
    accepted = spark.createDataFrame(
        [(1, None, "l1@x.example", None, T0), (2, None, "l2@x.example", None, T0)], BL
    )
    templates = spark.createDataFrame([], TPL)
    receipts = spark.createDataFrame(
        [(i, 100 + i, "email", True, dt.datetime(2026, 9, 1, 8, i)) for i in range(38)], RECEIPTS
    )
    out = plan_daily_outreach(leads, accepted, receipts, templates, "2026-09-01")
    assert out.count() == 0  # remaining 2: both slots go to the two listed leads
    out = plan_daily_outreach(leads, accepted, receipts.filter("receipt_id < 37"), templates, "2026-09-01")
    assert [r.lead_id for r in out.collect()] == [3]


def test_outbox_laws_on_the_tables(spark, sf001):
    from leadloom.plans.outreach import accepted_blacklist

    leads = read_table(spark, sf001, "leads")
    out = plan_daily_outreach(
        leads, accepted_blacklist(spark, sf001), read_table(spark, sf001, "delivery_receipts"),
        read_table(spark, sf001, "message_templates"), "2026-09-01", {"whatsapp": 20, "email": 40}, True,
    ).cache()
    assert out.count() == out.select("lead_id").distinct().count()
    per_channel = {r.channel: r["count"] for r in out.groupBy("channel").count().collect()}
    assert per_channel.get("whatsapp", 0) <= 20 and per_channel.get("email", 0) <= 40
    listed = accepted_blacklist(spark, sf001)
    hits = out.join(leads.select(F.col("id").alias("lead_id"), "whatsapp", "email"), "lead_id")
    assert hits.join(listed.select(F.col("phone").alias("whatsapp")), "whatsapp").count() == 0
    assert hits.join(listed.select(F.col("email").alias("email")), "email").count() == 0
