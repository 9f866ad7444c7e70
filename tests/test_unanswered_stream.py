"""Messages without a receipt, over restarts and different cuts. All rows are made up for the test."""

from __future__ import annotations

import datetime as dt

import pytest

from leadloom.streaming.common import run_until_caught_up
from leadloom.streaming.unanswered import current_unanswered, start_unanswered

OUTBOX = "message_id long, lead_id long, channel string, planned_at timestamp_ntz"
RECEIPTS = "lead_id long, channel string, ok boolean, sent_at timestamp_ntz"
T0 = dt.datetime(2026, 5, 1)


def hours(n: float) -> dt.datetime:
    return T0 + dt.timedelta(hours=n)


MESSAGES = [(1, 10, "email", hours(0)), (2, 10, "email", hours(1)), (3, 10, "whatsapp", hours(1)), (4, 11, "email", hours(2)), (5, 12, "email", hours(3)), (6, 13, "Email", hours(3))]
#: A failed receipt on the last moment for message 1, one just too late for message 4, one before message 5, one repeated.
SENT = [(10, "email", False, hours(24)), (11, "email", True, hours(26.01)), (12, "email", True, hours(2.9)), (13, "email", True, hours(4)), (10, "email", False, hours(24))]
FAR = 24 * 60


@pytest.mark.parametrize("cuts", [1, 3])
def test_each_unanswered_message_is_reported_once(spark, tmp_path, cuts):
    outbox, receipts, out, checkpoint = (str(tmp_path / p) for p in ("outbox", "receipts", "out", "checkpoint"))
    waves = [(MESSAGES[i * 6 // cuts : (i + 1) * 6 // cuts], SENT[i * 5 // cuts : (i + 1) * 5 // cuts]) for i in range(cuts)]
    # Later traffic, after which nothing can change for the messages above.
    waves += [([(99, 99, "email", hours(FAR))], [(98, "email", True, hours(FAR))])] * 2
    reported = []
    for messages, sent in waves:
        spark.createDataFrame(messages, OUTBOX).coalesce(1).write.mode("append").parquet(outbox)
        spark.createDataFrame(sent, RECEIPTS).coalesce(1).write.mode("append").parquet(receipts)
        schemas = spark.read.parquet(outbox).schema, spark.read.parquet(receipts).schema
        run_until_caught_up(start_unanswered(spark, outbox, schemas[0], receipts, schemas[1], out, checkpoint))
        reported.append(current_unanswered(spark, out).count())
    assert reported[: cuts] == [0] * cuts
    rows = sorted((r.message_id, r.lead_id, r.channel, r.planned_at, r.due_at) for r in current_unanswered(spark, out).collect())
    assert rows == [(i, lead, channel, at, at + dt.timedelta(hours=24)) for i, lead, channel, at in MESSAGES if i in (3, 4, 5, 6)]


def test_waiting_messages_are_not_rows_of_a_state_store(spark, tmp_path):
    """Each row of a state store costs far more than a row of a file. A message that lands after its time is reported too."""
    outbox, receipts, out, checkpoint = (str(tmp_path / p) for p in ("outbox", "receipts", "out", "checkpoint"))
    for messages in ([(1, 10, "email", T0), (2, 11, "email", hours(FAR))], [(3, 12, "email", T0), (4, 10, "email", hours(-1))]):
        spark.createDataFrame(messages, OUTBOX).coalesce(1).write.mode("append").parquet(outbox)
        spark.createDataFrame([(10, "email", True, T0), (99, "email", True, hours(FAR))], RECEIPTS).coalesce(1).write.mode("append").parquet(receipts)
        schemas = spark.read.parquet(outbox).schema, spark.read.parquet(receipts).schema
        query = start_unanswered(spark, outbox, schemas[0], receipts, schemas[1], out, checkpoint)
        run_until_caught_up(query)
        assert not query.lastProgress["stateOperators"]
    assert [r.message_id for r in current_unanswered(spark, out).collect()] == [3]
