"""Analyses checked against brute-force versions over the sf0.01 tables."""

import math
import re
from collections import Counter, defaultdict

from leadloom.operators import insights as ins
from leadloom.operators.win_model import out_of_fold_auc, win_probability_model
from leadloom.session import read_table

SPACE = re.compile(r"[\s\x85\xa0  -     　﻿]+")


def norm_name(name):
    return SPACE.sub(" ", name.lower()).strip(" \t\n\r\x0b\x0c\x85\xa0                　﻿")


def grams(n):
    return {n} if len(n) < 3 else {n[i:i + 3] for i in range(len(n) - 2)}


def test_near_duplicate_names_equal_all_pairs(spark, sf001):
    leads = read_table(spark, sf001, "leads")
    rows = [(r.id, r.city, norm_name(r.name)) for r in leads.select("id", "city", "name").collect() if r.city is not None]
    by_city = defaultdict(list)
    for i, c, n in rows:
        if n:
            by_city[c].append((i, n, grams(n)))
    want = {}
    for items in by_city.values():
        for x in range(len(items)):
            for y in range(x + 1, len(items)):
                (i, ni, gi), (j, nj, gj) = items[x], items[y]
                if ni != nj:
                    s = len(gi & gj) / len(gi | gj)
                    if s >= 0.7:
                        want[(min(i, j), max(i, j))] = s
    got = {(r.id_a, r.id_b): r.similarity for r in ins.near_duplicate_names(leads).collect()}
    assert set(got) == set(want)
    assert all(math.isclose(got[k], want[k]) for k in want)


def number_of(r):
    from_phone = None
    if r.phone is not None:
        d = re.sub("[^0-9]", "", r.phone)
        if d.startswith("0"):
            d = "92" + d[1:]
        if len(d) == 10 and not d.startswith("92"):
            d = "92" + d
        from_phone = d or None
    n = r.whatsapp if r.whatsapp else from_phone
    return n if n is not None and len(re.sub("[^0-9]", "", n)) >= 8 else None


def test_clusters_equal_union_find(spark, sf001):
    leads = read_table(spark, sf001, "leads")
    parent = {}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    owner = {}
    for r in leads.collect():
        parent.setdefault(r.id, r.id)
        keys = []
        n = number_of(r)
        if n:
            keys.append(("n", n))
        if r.email is not None:
            e = r.email.strip().lower()
            if "@" in e:
                keys.append(("e", e))
        if r.website is not None:
            h = re.sub(r"^https?://", "", r.website.strip().lower())
            h = re.sub(r"^www\.", "", h)
            h = re.split(r"[/?#:]", h)[0]
            if h:
                keys.append(("h", h))
        for k in keys:
            if k in owner:
                a, b = find(owner[k]), find(r.id)
                if a != b:
                    parent[max(a, b)] = min(a, b)
            else:
                owner[k] = r.id
    groups = defaultdict(list)
    for i in parent:
        groups[find(i)].append(i)
    want = {i: (min(g), len(g)) for g in groups.values() for i in g}
    got = {r.id: (r.cluster_id, r.cluster_size) for r in ins.contact_identity_clusters(leads).collect()}
    assert got == want


def test_distinct_numbers_within_tolerance(spark, sf001):
    leads = read_table(spark, sf001, "leads")
    exact = defaultdict(set)
    for r in leads.collect():
        if r.city is not None and r.whatsapp:
            exact[r.city].add(r.whatsapp)
    got = {r.city: r.distinct_numbers for r in ins.approx_distinct_contacts_by_city(leads).collect()}
    assert set(got) == set(exact)
    for c, v in exact.items():
        if len(v) <= 100:
            assert got[c] == len(v)
        else:
            assert abs(got[c] - len(v)) <= 0.05 * len(v)


def test_frequent_domains_exact(spark, sf001):
    leads = read_table(spark, sf001, "leads")
    emails = [r.email for r in leads.collect() if r.email and "@" in r.email]
    counts = Counter(e.rsplit("@", 1)[1].strip().lower() for e in emails)
    got = {r.domain: r.share for r in ins.frequent_email_domains(leads).collect()}
    want = {d: n / len(emails) for d, n in counts.items() if n / len(emails) >= 0.01}
    assert set(got) == set(want) and all(abs(got[d] - want[d]) < 1e-12 for d in want)


def test_latency_quantiles_rank_error(spark, sf001):
    leads = read_table(spark, sf001, "leads")
    waits = defaultdict(list)
    for r in leads.collect():
        if r.contacted_at is not None and r.contacted_at >= r.created_at:
            waits[r.source].append((r.contacted_at - r.created_at).total_seconds() / 3600)
    for r in ins.contact_latency_quantiles(leads).collect():
        xs = sorted(waits[r.source])
        assert r.n == len(xs)
        for q, v in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            target = math.ceil(q * len(xs))
            lo = sum(1 for x in xs if x < v) + 1
            hi = sum(1 for x in xs if x <= v)
            assert lo - 0.01 * len(xs) - 1 <= target <= hi + 0.01 * len(xs) + 1


def test_source_overlap_exact(spark, sf001):
    leads = read_table(spark, sf001, "leads")
    holders = defaultdict(set)
    for r in leads.collect():
        n = number_of(r)
        if n:
            holders[n].add(r.source)
    want = Counter()
    for sources in holders.values():
        s = sorted(sources)
        for i in range(len(s)):
            for j in range(i + 1, len(s)):
                want[(s[i], s[j])] += 1
    got = {(r.source_a, r.source_b): r.shared for r in ins.source_overlap(leads).collect()}
    assert got == dict(want)


def test_win_model_out_of_fold_auc(spark, sf001):
    scored = win_probability_model(read_table(spark, sf001, "leads")).cache()
    assert scored.filter("p_win < 0 or p_win > 1").count() == 0
    assert out_of_fold_auc(scored) >= 0.62
