"""Erasing the contact data of people who asked to be left alone, wherever it is stored."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from leadloom.functions.emails import page_emails
from leadloom.functions.phones import messaging_number
from leadloom.functions.text import trim_space
from leadloom.session import stored_copy
from leadloom.sources.imports import import_field_texts
from leadloom.sources.map_extract import EMAIL_TAGS, PHONE_TAGS, tag
from leadloom.sources.site_pages import mailto_of, may_have_mailto

#: Shorter numbers are too common to tell one person from another.
LEAST_DIGITS = 8


def _contacts(phones: list[Column], emails: Column) -> Column:
    """All contacts of a row in the form in which they are compared; absent and too short ones are left out."""
    numbers = F.transform(F.array(*phones), lambda p: messaging_number(p))
    long = F.transform(F.filter(numbers, lambda n: F.length(n) >= LEAST_DIGITS), lambda n: F.concat(F.lit("phone "), n))
    mails = F.filter(F.transform(emails, lambda e: F.lower(trim_space(e))), lambda e: e != "")
    return F.array_sort(F.array_distinct(F.concat(long, F.transform(mails, lambda e: F.concat(F.lit("email "), e)))))


def _page_contacts(pages: DataFrame) -> DataFrame:
    """The HTML parser is given only pages that may hold a mail link."""
    linked = pages.withColumn("_link", F.when(may_have_mailto("html"), F.col("html")))
    linked = linked.withColumn("_link", mailto_of("_link"))
    return linked.withColumn("_contacts", _contacts([], F.concat(page_emails("html"), F.array("_link")))).drop("_link")


def _with_key(name: str, table: DataFrame) -> DataFrame:
    """``table`` with ``_key``, the text that names a row."""
    key = F.concat_ws("/", "type", F.col("id").cast("string")) if name == "map_elements" else F.col(table.columns[0]).cast("string")
    return table.withColumn("_key", key)


def _with_contacts(name: str, table: DataFrame) -> DataFrame:
    """``table`` with ``_contacts``."""
    if name == "site_pages":
        return _page_contacts(table)
    if name == "lead_imports":
        phone, whatsapp, email = import_field_texts(F.col("body"), ["phone", "whatsapp", "email"])
        return table.withColumn("_contacts", _contacts([phone, whatsapp], F.array(email)))
    phones, emails = {
        "leads": (["phone", "whatsapp"], ["email"]),
        "place_details": (["international_phone_number", "formatted_phone_number"], []),
        "map_elements": (PHONE_TAGS, EMAIL_TAGS),
    }[name]
    column = tag if name == "map_elements" else F.col
    mails = F.array(*[column(c) for c in emails]) if emails else F.array().cast("array<string>")
    return table.withColumn("_contacts", _contacts([column(c) for c in phones], mails))


def erase_contacts(tables: Mapping[str, DataFrame], requests: DataFrame) -> tuple[dict[str, DataFrame], DataFrame]:
    """The tables without the rows that hold a contact of ``requests``, and what was erased.

    ``tables`` has ``leads``, ``lead_edits`` and any of ``lead_imports``, ``map_elements``, ``place_details`` and ``site_pages``.
    Numbers are compared in messaging form, from 8 digits on; email addresses without edge white space and in lower case.
    An erased lead takes its edits along. What was erased is ``table_name, row_key, erased`` (a number of rows, repeated ones
    included). Rows without any contact stay.
    """
    listed = requests.select(F.explode(_contacts([F.col("phone")], F.array("email"))).alias("contact")).distinct()
    kept, erased = {}, []
    for name, table in tables.items():
        if name == "lead_edits":
            continue
        keyed = _with_key(name, table)
        # Rows are read for contacts once; bodies stay where they are.
        held = stored_copy(_with_contacts(name, keyed).select("_key", "_contacts").where(F.size("_contacts") > 0), f"contacts-{name}")
        # Rows with the same key and contacts share their fate.
        each = held.withColumn("contact", F.explode("_contacts"))
        hits = stored_copy(each.join(listed, "contact", "left_semi").select("_key", "_contacts").distinct(), f"erased-{name}")
        erased.append(held.join(hits, ["_key", "_contacts"], "left_semi").select(F.lit(name).alias("table_name"), "_key"))
        keys = hits.select("_key").distinct()
        in_doubt = _with_contacts(name, keyed.join(keys, "_key", "left_semi")).join(hits, ["_key", "_contacts"], "left_anti")
        kept[name] = keyed.join(keys, "_key", "left_anti").select(*table.columns).unionAll(in_doubt.select(*table.columns))
        if name == "leads":
            edits = tables["lead_edits"]
            gone = hits.select(F.col("_key").cast("long").alias("lead_id")).distinct()
            kept["lead_edits"] = edits.join(gone, "lead_id", "left_anti").select(*edits.columns)
            of_gone = edits.join(gone, "lead_id", "left_semi")
            erased.append(of_gone.select(F.lit("lead_edits").alias("table_name"), F.col(edits.columns[0]).cast("string").alias("_key")))
    rows = erased[0]
    for more in erased[1:]:
        rows = rows.unionAll(more)
    return kept, rows.groupBy("table_name", F.col("_key").alias("row_key")).agg(F.count(F.lit(1)).alias("erased"))
