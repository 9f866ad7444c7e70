"""Sends to people who had opted out, with hand-written expected rows. All contacts are made up for the test."""

from __future__ import annotations

import datetime as dt

from leadloom.operators.suppression import sends_after_optout


def _day(n: int) -> dt.datetime:
    return dt.datetime(2026, 3, n)


def test_earliest_covering_request(spark):
    leads = spark.createDataFrame(
        [(1, "923001234567", None), (2, None, " Ann@Shop.example "), (3, "", ""), (4, "923007654321", "bob@shop.example")],
        "id long, whatsapp string, email string",
    )
    requests = spark.createDataFrame(
        [
            (1, "0300 1234567", None, _day(5)), (2, "923001234567", None, _day(3)), (3, None, "ANN@shop.example", _day(4)),
            (4, "", "", _day(1)), (5, None, "bob@shop.example", _day(6)), (6, "923007654321", None, _day(6)), (7, "923007654321", None, None),
        ],
        "id long, phone string, email string, created_at timestamp_ntz",
    )
    sends = spark.createDataFrame(
        [(1, "email", _day(4)), (1, "email", _day(3)), (2, "whatsapp", _day(9)), (3, "email", _day(9)), (4, "email", _day(7)), (9, "email", _day(9))],
        "lead_id long, channel string, sent_at timestamp_ntz",
    )
    got = sorted(tuple(r) for r in sends_after_optout(sends, leads, requests).collect())
    assert got == [(1, "email", _day(4), 2, _day(3)), (2, "whatsapp", _day(9), 3, _day(4)), (4, "email", _day(7), 5, _day(6))]
