"""Contact emails from landed pages, over restarts. Leads, pages and addresses are made up for the test."""

from __future__ import annotations

import datetime as dt

from leadloom.streaming.common import BATCH, run_until_caught_up
from leadloom.streaming.site_emails import current_site_emails, start_site_emails

PAGES = "url string, html string, fetched_at timestamp_ntz"
EARLY, LATE = dt.datetime(2026, 5, 1), dt.datetime(2026, 5, 2)


def test_latest_page_answers_and_only_changes_are_written(spark, tmp_path):
    leads, landing, out, checkpoint = (str(tmp_path / p) for p in ("leads", "landing", "out", "checkpoint"))
    rows = [(1, "one.test/", None), (2, "http://two.test", None), (3, "three.test", "has@three.test")]
    spark.createDataFrame(rows, "id long, website string, email string").write.parquet(leads)
    waves = [
        ([("https://one.test/about", "b about@one.test", LATE)], {1: ("about@one.test", 3), 2: (None, None)}),
        # A tie with a page of an earlier run goes to the smaller text; an older page changes nothing.
        ([("https://one.test/about", "a other@one.test", LATE), ("https://one.test/about", "a old@one.test", EARLY)], {1: ("other@one.test", 3), 2: (None, None)}),
        ([("https://one.test", "nothing here", EARLY), ("http://two.test", '<a href="mailto:x@two.test">', EARLY)], {1: ("other@one.test", 3), 2: ("x@two.test", 0)}),
        ([("http://two.test", "nothing left", LATE)], {1: ("other@one.test", 3), 2: (None, None)}),
    ]
    for pages, expected in waves:
        spark.createDataFrame(pages, PAGES).coalesce(1).write.mode("append").parquet(landing)
        query = start_site_emails(spark, landing, spark.read.parquet(landing).schema, leads, out, checkpoint)
        run_until_caught_up(query)
        # Page bodies are not kept in the memory of a state store.
        assert not query.lastProgress.stateOperators
        assert {r.id: (r.email, r.found_rank) for r in current_site_emails(spark, leads, out).collect()} == expected
    written = spark.read.parquet(f"{out}/site_emails").orderBy(BATCH).collect()
    assert [(r[BATCH], r.id) for r in written] == [(0, 1), (1, 1), (2, 2), (3, 2)]
