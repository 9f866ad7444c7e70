"""Messaging-number form of a raw phone text."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from leadloom.functions.text import col, digits_only

DEFAULT_COUNTRY_CODE = "92"


def messaging_number(phone: str | Column, country_code: str = DEFAULT_COUNTRY_CODE) -> Column:
    """Digits of ``phone`` in international form, or NULL when no digit remains.

    One leading ``0`` becomes the country code; afterwards a ten-digit number not
    already starting with the code gets the code in front. Two numbers written in
    one value are run together, as the digits are simply concatenated.
    """
    digits = digits_only(col(phone))
    code = F.lit(country_code)
    national = F.when(digits.startswith("0"), F.concat(code, F.substring(digits, 2, 1 << 30))).otherwise(digits)
    full = F.when(
        (F.length(national) == 10) & ~national.startswith(country_code), F.concat(code, national)
    ).otherwise(national)
    return F.nullif(full, F.lit(""))
