"""What the stream of send counts keeps in its state. All rows are made up for the test."""

import datetime as dt

from leadloom.streaming.common import run_until_caught_up
from leadloom.streaming.receipts import current_send_counts, start_send_counts

SCHEMA = "receipt_id long, lead_id long, channel string, ok boolean, sent_at timestamp_ntz"


def test_old_sends_leave_the_state(spark, tmp_path):
    source, out, checkpoint = (str(tmp_path / p) for p in ("receipts", "out", "checkpoint"))
    start = dt.datetime(2026, 5, 1)
    kept = []
    for day in (0, 3, 20, 21):
        rows = [(day * 10 + i, i, "email", True, start + dt.timedelta(days=day)) for i in (1, 2, 2)]
        spark.createDataFrame(rows, SCHEMA).coalesce(1).write.mode("append").parquet(source)
        run_until_caught_up(start_send_counts(spark, source, spark.read.parquet(source).schema, out, checkpoint))
        operators = spark.read.format("state-metadata").load(checkpoint).where("operatorName = 'dedupe'").select("operatorId").distinct().collect()
        state = spark.read.format("statestore").option("operatorId", operators[0][0]).load(checkpoint)
        kept.append(sorted((r.t.day, r.lead_id) for r in state.select("key.*").collect()))
    # Days 1 and 4 are known until day 21 moves the limit of seven days past them.
    assert kept == [[(1, 1), (1, 2)], [(1, 1), (1, 2), (4, 1), (4, 2)], [(21, 1), (21, 2)], [(21, 1), (21, 2), (22, 1), (22, 2)]]
    assert sorted((r.day.day, r.sent) for r in current_send_counts(spark, out).collect()) == [(1, 2), (4, 2), (21, 2), (22, 2)]
