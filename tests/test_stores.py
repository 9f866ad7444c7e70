"""Jobs that write: new snapshots beside the input, reruns that change nothing."""

import tempfile

from pyspark.sql import functions as F

from leadloom.plans import ingest, insights, outreach, upkeep
from leadloom.session import read_table


def test_ingest_writes_a_new_snapshot_and_a_rerun_inserts_nothing(spark, sf0001):
    out = tempfile.mkdtemp(prefix="ingest-")
    paths = ingest.run_ingest(spark, sf0001, out)
    stored = read_table(spark, sf0001, "leads")
    written = spark.read.parquet(paths["leads"])
    report = spark.read.parquet(paths["report"]).first()
    assert written.count() == stored.count() + report.inserted
    assert written.join(stored, "id", "left_anti").count() == report.inserted
    assert ingest.run_ingest(spark, sf0001, out) == paths
    # Judging the same landed responses against the new table inserts nothing.
    from leadloom.operators import ingest as ig
    again = ig.judge_candidates(written, ingest.candidates(spark, sf0001), read_table(spark, sf0001, "site_pages"))
    assert again.filter(F.col("outcome") == "inserted").count() == 0


def test_import_quarantines_bad_lines(spark, sf0001):
    out = tempfile.mkdtemp(prefix="import-")
    paths = ingest.run_import(spark, sf0001, out)
    counts = {r.outcome: r.lines for r in spark.read.parquet(paths["counts"]).collect()}
    quarantined = spark.read.parquet(paths["quarantine"])
    assert quarantined.count() == counts.get("rejected", 0) + counts.get("invalid", 0)
    assert set(quarantined.columns) == {"import_id", "file_name", "line_no", "reason"}
    new_rows = spark.read.parquet(paths["leads"]).join(read_table(spark, sf0001, "leads"), "id", "left_anti")
    assert new_rows.count() == counts.get("inserted", 0)
    assert new_rows.filter(F.col("status") != "new").count() == 0


def test_daily_run_is_idempotent(spark, sf0001):
    out = tempfile.mkdtemp(prefix="daily-")
    paths = outreach.run_daily(spark, sf0001, out)
    first = sorted(tuple(r) for r in spark.read.parquet(paths["outbox"]).collect())
    assert outreach.run_daily(spark, sf0001, out) == paths
    assert sorted(tuple(r) for r in spark.read.parquet(paths["outbox"]).collect()) == first
    assert first == sorted(tuple(r) for r in outreach.daily_scheduled_run(spark, sf0001).collect())


def test_receipt_replay_adds_nothing(spark, sf0001):
    out = tempfile.mkdtemp(prefix="receipts-")
    log = out + "/send_log"
    leads_path = sf0001 + "/leads.parquet"
    receipts = read_table(spark, sf0001, "delivery_receipts")
    upkeep.store_receipts(spark, leads_path, log, receipts, out)
    n = spark.read.parquet(log).count()
    upkeep.store_receipts(spark, leads_path, log, receipts, out + "/again")
    assert spark.read.parquet(log).count() == n
    assert n == receipts.filter("ok").select("lead_id", "channel", "sent_at").distinct().count()


def test_followups_and_model_outputs(spark, sf0001):
    out = tempfile.mkdtemp(prefix="followups-")
    paths = outreach.run_followups(spark, sf0001, out)
    counts = spark.read.parquet(paths["counts"]).first()
    assert counts.eligible == spark.read.parquet(paths["outbox"]).count() <= counts.total
    result = insights.run_win_model(spark, sf0001, out)
    assert 0.0 <= result["auc"] <= 1.0
