"""Address-shaped strings in raw page text."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from leadloom.functions.text import col

# Shape of an address, matched left to right in raw HTML.
EMAIL_PATTERN = r"[a-zA-Z0-9._%+-]+@[a-zA-Z0-9.-]+\.[a-zA-Z]{2,}"

# Hosting and tracking domains whose addresses are never a business contact
# (tested as a suffix of the lower-cased address).
IGNORED_EMAIL_DOMAINS = ("example.com", "sentry.io", "wixpress.com", "godaddy.com")


def page_emails(html: str | Column) -> Column:
    """Distinct addresses of a page in first-seen order, minus ignored domains."""
    found = F.array_distinct(F.regexp_extract_all(col(html), F.lit(EMAIL_PATTERN), 0))

    def keep(e: Column) -> Column:
        low = F.lower(e)
        cond = F.lit(True)
        for d in IGNORED_EMAIL_DOMAINS:
            cond = cond & ~low.endswith(d)
        return cond

    return F.filter(found, keep)
