"""Fetched business web pages: addresses and mail links found in them."""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from leadloom.functions.emails import page_emails
from leadloom.sources.html_text import first_mailto

# Pages that could hold a mail link: an href whose value starts with "m" or with an
# entity (which may decode to "m"). Only these pages go to the HTML parser.
_MAY_LINK = r"""[Hh][Rr][Ee][Ff]\s*=\s*["']?(m|&)"""


@F.arrow_udf(T.StringType())
def _first_mailto(html: pa.Array) -> pa.Array:
    """Pages become Python text one at a time, so that a worker holds no second copy of a batch."""
    return pa.array((None if h is None else first_mailto(h) for h in (page.as_py() for page in html)), pa.string())


def distinct_pages(site_pages: DataFrame) -> DataFrame:
    """Pages with exact repeats removed, without shuffling the page bodies.

    Rows are told apart by (url, fetched_at, a SHA-256 of the html); the body
    itself stays in place until the caller has reduced it.
    """
    return site_pages.select("url", "fetched_at", "html", F.sha2("html", 256).alias("_html_sha"))


def extract_emails(site_pages: DataFrame) -> DataFrame:
    """(url, fetched_at, pos, email): addresses in each page, first occurrences, in order."""
    found = distinct_pages(site_pages).select(
        "url", "fetched_at", "_html_sha", page_emails("html").alias("emails")
    ).dropDuplicates(["url", "fetched_at", "_html_sha"])
    return found.select("url", "fetched_at", F.posexplode("emails").alias("pos", "email")).select(
        "url", "fetched_at", F.col("pos").cast("int"), "email"
    )


def may_have_mailto(html_col: str = "html"):
    """Cheap test that rules out pages without any possible mail link."""
    return F.col(html_col).rlike(_MAY_LINK)


def mailto_of(html_col: str = "html"):
    """The first mail link of a page ('' when empty), NULL without one.

    A Python UDF runs for every row that reaches it, whatever condition surrounds
    it, so callers leave out pages that fail :func:`may_have_mailto`, or pass NULL for them.
    """
    return _first_mailto(F.col(html_col))


def extract_mailto(site_pages: DataFrame) -> DataFrame:
    """(url, fetched_at, mailto) for pages that have a mail link.

    Pages without one are dropped last: a filter right after the parser would run it a second time for every page.
    """
    found = (
        distinct_pages(site_pages)
        .filter(may_have_mailto())
        .select("url", "fetched_at", "_html_sha", mailto_of().alias("mailto"))
    )
    once = found.dropDuplicates(["url", "fetched_at", "_html_sha"])
    return once.filter(F.col("mailto").isNotNull()).select("url", "fetched_at", "mailto")
