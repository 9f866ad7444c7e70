"""Email enrichment from site pages and the three job-page tiers."""

import json
import re

from leadloom.operators.enrich import candidate_urls, enrich_emails, page_answers
from leadloom.session import read_table
from leadloom.sources.site_pages import extract_emails

LEADS = "id long, website string, email string"
PAGES = "url string, html string, fetched_at timestamp_ntz"


def enrich(spark, leads, pages):
    cands = candidate_urls(spark.createDataFrame(leads, LEADS))
    answers = page_answers(spark.createDataFrame(pages, PAGES))
    return {r.id: (r.email, r.found_rank) for r in enrich_emails(cands, answers).collect()}


def ts(s):
    import datetime as dt

    return dt.datetime.fromisoformat(s)


def test_enrichment_rules(spark):
    t1, t2 = ts("2026-05-01 10:00:00"), ts("2026-05-02 10:00:00")
    got = enrich(
        spark,
        [
            (1, "shop1.example/", None),  # no scheme, trailing slash
            (2, " https://shop2.example ", ""),  # spaces, '' email
            (3, "https://shop3.example", None),
            (4, "https://shop4.example", "has@mail.example"),  # has an email: not a candidate
            (5, "http://shop5.example/?ref=x", None),  # paths go after the query string
            (6, "https://shop6.example", None),
        ],
        [
            ("https://shop1.example", '<a href="mailto:a@example.com">x</a>', t1),
            ("https://shop1.example/contact", "b@shop.example", t1),
            ("https://shop2.example", "logo@2x.png then real@shop2.example", t1),
            ("https://shop3.example", '<a href="mailto:">write</a>', t1),
            ("https://shop3.example/contact", "c@shop3.example", t1),
            ("http://shop5.example/?ref=x/about", "d@shop5.example", t1),
            ("https://shop6.example", "e@shop6.example", t1),
            ("https://shop6.example", "<p>moved</p>", t2),  # a later fetch without content
            ("https://shop6.example/about-us", "f@shop6.example", t1),
        ],
    )
    assert got == {
        1: ("a@example.com", 0),  # the mail link bypasses the ignore list
        2: ("logo@2x.png", 0),
        3: (None, 0),  # an empty mail link ends the search with nothing
        5: ("d@shop5.example", 3),
        6: ("f@shop6.example", 4),
    }


def test_extract_emails_matches_python_regex(spark, sf001):
    pages = read_table(spark, sf001, "site_pages")
    got = sorted((r.url, str(r.fetched_at), r.pos, r.email) for r in extract_emails(pages).collect())
    pattern = re.compile(r"[a-zA-Z0-9._%+-]+@[a-zA-Z0-9.-]+\.[a-zA-Z]{2,}")
    ignored = ("example.com", "sentry.io", "wixpress.com", "godaddy.com")
    want = set()
    for r in pages.collect():
        seen = []
        for m in pattern.findall(r.html):
            if m not in seen:
                seen.append(m)
        kept = [e for e in seen if not e.lower().endswith(ignored)]
        for i, e in enumerate(kept):
            want.add((r.url, str(r.fetched_at), i, e))
    assert got == sorted(want)


JOBS = [{"title": "Build a shop", "ciphertext": "abc", "description": "Long " * 200}, None,
        {"title": None, "ciphertext": None}, {"title": "", "description": "d"}]


def page(pos, html):
    return (pos, f"kw{pos}", html)


def tile(title, link, desc):
    t = f'<h2><a href="{link}">{title}</a></h2>' if title else "<p>no title</p>"
    return f'<article data-test="job-tile">{t}<div class="job-description"> {desc} </div></article>'


def test_pages_fetched_at_the_same_time(spark):
    t1, t2 = ts("2026-05-01 10:00:00"), ts("2026-05-02 10:00:00")
    pages = [
        ("u1", "b a1@shop.example", t2), ("u1", "a a2@shop.example", t2), ("u1", "a a2@shop.example", t2), ("u1", "A a3@shop.example", t1),
        ("u2", "a none", t2), ("u2", "b b1@shop.example", t2),
        ("u3", "c1@shop.example", t2), ("u3", "c2@shop.example", None),
        ("u4", '<a href="mailto:">', t1), ("u5", None, t1),
    ]
    got = {r.url: r.answer for r in page_answers(spark.createDataFrame(pages, PAGES)).collect()}
    assert got == {"u1": "a2@shop.example", "u3": "c2@shop.example", "u4": ""}
