"""Messages settled before a sending round, and ingests that read on from the last one. All rows are made up for the tests."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from leadloom.operators.outbox import settle_outbox
from leadloom.plans import ingest
from leadloom.session import read_table

T0 = dt.datetime(2026, 8, 1)


def test_each_planned_message_is_settled(spark):
    late = dt.datetime(2026, 8, 30)
    outbox = spark.createDataFrame(
        [(1, 1, "email", T0), (2, 1, "whatsapp", None), (3, 2, "email", late), (4, 2, "email", None), (5, 3, "email", T0), (6, 3, "whatsapp", None),
         (7, 3, "email", None), (8, 4, "email", None), (9, 5, "whatsapp", None), (10, 6, "email", None), (11, 99, "email", None), (12, 7, "email", dt.datetime(2026, 8, 25)), (13, 8, "email", late)],
        "message_id long, lead_id long, channel string, sent_at timestamp_ntz",
    )
    # Lead 1 got its message (reported twice); lead 3's and lead 8's attempts failed.
    receipts = spark.createDataFrame([(1, "email", True, T0), (1, "email", True, T0), (3, "email", False, T0), (3, "whatsapp", True, T0), (8, "email", False, late)], "lead_id long, channel string, ok boolean, sent_at timestamp_ntz")
    leads = spark.createDataFrame(
        [(1, "new", True, "1", "a@x"), (2, "new", True, "2", "b@x"), (3, "new", True, None, "c@x"), (4, "won", True, "4", "d@x"), (5, "new", True, "", "e@x"), (6, "new", True, "6", "listed@x"), (7, "new", True, "7", "g@x"), (8, "new", True, "8", "h@x")],
        "id long, status string, contactable boolean, whatsapp string, email string",
    )
    accepted = spark.createDataFrame([(None, "listed@x")], "phone string, email string")
    found = {r.message_id: r.state for r in settle_outbox(outbox, receipts, leads, accepted, "2026-09-01 00:00:00").collect()}
    assert found == {
        1: "delivered", 2: "withdrawn", 3: "pending", 4: "withdrawn", 5: "send", 6: "withdrawn", 7: "withdrawn",
        8: "withdrawn", 9: "withdrawn", 10: "withdrawn", 11: "withdrawn", 12: "send", 13: "send",
    }


def _tables(spark, source, target, pages) -> None:
    for name in ("leads", "place_details", "site_pages"):
        read_table(spark, source, name).write.mode("ignore").parquet(f"{target}/{name}.parquet")
    pages.write.mode("append").parquet(f"{target}/search_pages.parquet")


def test_a_second_run_reads_on_and_equals_one_run_over_everything(spark, sf0001, tmp_path):
    pages, middle = read_table(spark, sf0001, "search_pages"), F.lit("2026-06-01 00:00:00").cast("timestamp_ntz")
    step, whole = str(tmp_path / "step"), str(tmp_path / "whole")
    _tables(spark, sf0001, step, pages.where(F.col("fetched_at") < middle))
    first = ingest.run_ingest_since(spark, step, f"{step}/out", "2026-06-01 09:00:00")
    spark.catalog.clearCache()
    _tables(spark, sf0001, step, pages.where(F.col("fetched_at") >= middle))
    second = ingest.run_ingest_since(spark, step, f"{step}/out", "2026-08-31 09:00:00")
    assert ingest.run_ingest_since(spark, step, f"{step}/out", "2026-08-31 09:00:00") == second
    _tables(spark, sf0001, whole, pages)
    once = ingest.run_ingest_since(spark, whole, f"{whole}/out", "2026-08-31 09:00:00")

    def keys(path):
        return sorted(spark.read.parquet(path).select("source", "name", F.coalesce("phone", F.lit("")), F.coalesce("job_url", F.lit(""))).distinct().collect())

    counts = [spark.read.parquet(r["report"]).first().asDict() for r in (first, second, once)]
    assert keys(second["leads"]) == keys(once["leads"])
    assert counts[0]["inserted"] > 0 and counts[1]["inserted"] > 0
    # The second run took only queries with new pages.
    assert counts[1]["local_candidates"] < counts[2]["local_candidates"]
    assert ingest.ingest_landed_since(spark, sf0001).count() == counts[1]["inserted"]
    again = ingest.run_ingest_since(spark, step, f"{step}/out", "2026-09-01 09:00:00")
    assert spark.read.parquet(again["report"]).first()["inserted"] == 0
