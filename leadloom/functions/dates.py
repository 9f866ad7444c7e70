"""Dates typed by hand: only real calendar dates written as YYYY-MM-DD count."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from leadloom.functions.text import col

_ISO_DATE = r"\A[0-9]{4}-[0-9]{2}-[0-9]{2}\z"


def strict_date(c: str | Column) -> Column:
    """The date written in ``c``, or NULL for any other text (``2026-02-30``, ``2026-8-5``, ...)."""
    c = col(c)
    return F.when(c.rlike(_ISO_DATE), F.try_to_date(c, "yyyy-MM-dd"))


def utc_day_start(day: str) -> Column:
    """Midnight at the start of a ``YYYY-MM-DD`` day, as a timestamp."""
    return F.to_timestamp(F.lit(day + " 00:00:00"))
