"""Dashboard counts over a restart, with edits of leads that arrived on the stream. The changes are made up for the test."""

from __future__ import annotations

from leadloom.streaming.common import run_until_caught_up
from leadloom.streaming.lead_stats import CHANGE_SCHEMA, STANDING_SCHEMA, current_lead_stats, merge_changes, start_lead_stats


def test_edits_of_new_leads_count_after_a_restart(spark, tmp_path):
    landing, out, checkpoint = (str(tmp_path / p) for p in ("landing", "out", "checkpoint"))

    def land(*changes):
        spark.createDataFrame(list(changes), CHANGE_SCHEMA).write.mode("append").parquet(landing)
        run_until_caught_up(start_lead_stats(spark, landing, out, checkpoint))
        return {(r.dimension, r.value): r["count"] for r in current_lead_stats(spark, out).collect()}

    first = land((1, 1, True, "osm", "new"), (2, 2, True, None, "new"), (3, 2, False, None, "won"))
    assert first == {("total", None): 2, ("source", "osm"): 1, ("source", None): 1, ("status", "new"): 1, ("status", "won"): 1}
    # Lead 9 never arrived; lead 1 ends without a status; lead 2 ends as it was.
    second = land((4, 1, False, None, "won"), (5, 1, False, None, None), (6, 9, False, None, "won"), (7, 2, False, None, "new"), (8, 2, False, None, "won"))
    assert second == {("total", None): 2, ("source", "osm"): 1, ("source", None): 1, ("status", None): 1, ("status", "won"): 1}


def test_changes_count_the_same_in_any_order(spark, tmp_path):
    """Edits land before their lead, an older edit after a newer one, and an insert twice, after a run without any change."""
    landing, out, checkpoint = (str(tmp_path / p) for p in ("landing", "out", "checkpoint"))
    spark.createDataFrame([], CHANGE_SCHEMA).write.parquet(landing)
    insert, older, newer = (1, 5, True, "osm", "new"), (2, 5, False, None, "won"), (3, 5, False, None, "lost")
    totals = []
    for change in (None, newer, insert, older, insert):
        if change:
            spark.createDataFrame([change], CHANGE_SCHEMA).coalesce(1).write.mode("append").parquet(landing)
        run_until_caught_up(start_lead_stats(spark, landing, out, checkpoint))
        totals.append(sorted((r.dimension, r.value, r["count"]) for r in current_lead_stats(spark, out).collect()))
    counted = [("source", "osm", 1), ("status", "lost", 1), ("total", None, 1)]
    assert totals == [[("total", None, 0)]] * 2 + [counted] * 3


def test_edited_leads_need_no_call_each(spark):
    """Merging stays in Spark's own operators, as a Python call for each edited lead takes most of the time of a large batch."""
    known, changes = spark.createDataFrame([], STANDING_SCHEMA), spark.range(9).selectExpr("id ord", "id % 3 lead_id", "id < 3 is_insert", "'osm' source", "'new' status")
    merged = merge_changes(known, changes)
    assert merged.count() == 3
    assert "Python" not in merged._jdf.queryExecution().toString() and "Pandas" not in merged._jdf.queryExecution().toString()
