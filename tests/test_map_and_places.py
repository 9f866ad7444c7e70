"""Map radius search, nearest centres, niche matching and capped place searches."""

import math

from leadloom.session import read_table
from leadloom.sources import map_extract as mx
from leadloom.sources.places import cap_search_results

R = 6_371_000.0


def hav(a, b, c, d):
    p1, p2 = math.radians(a), math.radians(c)
    x = math.sin((p2 - p1) / 2) ** 2 + math.cos(p1) * math.cos(p2) * math.sin(math.radians(d - b) / 2) ** 2
    return 2 * R * math.asin(min(1.0, math.sqrt(x)))


def positions(elements):
    out = set()
    for r in elements.collect():
        if r.type == "node" and r.lat is not None and r.lon is not None:
            out.add((r.type, r.id, r.lat, r.lon))
        elif r.type == "way" and r.center is not None and r.center.lat is not None and r.center.lon is not None:
            out.add((r.type, r.id, r.center.lat, r.center.lon))
    return out


def test_within_radius_equals_all_distances(spark, sf001):
    elements = read_table(spark, sf001, "map_elements")
    centres = mx.geocode_cities(elements).collect()
    want = {}
    for t, i, la, lo in positions(elements):
        for c in centres:
            d = hav(la, lo, c.lat, c.lon)
            if d <= 6000:
                k = (c.city, t, i)
                want[k] = min(d, want.get(k, d))
    got = {(r.city, r.type, r.id): r.distance_m for r in mx.within_radius(elements, mx.geocode_cities(elements)).collect()}
    assert set(got) == set(want)
    assert all(abs(got[k] - want[k]) < 1e-6 for k in want)


def test_radius_search_near_the_antimeridian_and_pole(spark):
    elements = spark.createDataFrame(
        [(1, "node", 10.0, 179.99, None, {"amenity": "cafe"}), (2, "node", 10.0, -179.99, None, {"amenity": "cafe"}),
         (3, "node", 89.99, 0.0, None, {"amenity": "cafe"}), (4, "node", 89.99, 180.0, None, {"amenity": "cafe"}),
         (5, "way", None, None, (10.0, -179.96), {"amenity": "cafe"}), (6, "relation", None, None, (10.0, 179.99), {})],
        "id long, type string, lat double, lon double, center struct<lat: double, lon: double>, tags map<string,string>",
    )
    centres = spark.createDataFrame([("East", 0, 10.0, 179.995), ("Pole", 1, 89.995, 90.0)], "city string, pos int, lat double, lon double")
    got = {(r.city, r.id) for r in mx.within_radius(elements, centres).collect()}
    assert got == {("East", 1), ("East", 2), ("East", 5), ("Pole", 3), ("Pole", 4)}


def test_uncovered_businesses_nearest_centre(spark, sf001):
    elements = read_table(spark, sf001, "map_elements")
    niche_tags = read_table(spark, sf001, "niche_tags")
    centres = mx.geocode_cities(elements).collect()
    got = {(r.type, r.id): (r.nearest_city, r.distance_m) for r in mx.uncovered_businesses(
        elements, niche_tags, mx.geocode_cities(elements)).collect()}
    niche_pairs = {(r.tag_key, r.tag_value) for r in niche_tags.collect()}
    profile = {(r.type, r.id): r.tags for r in mx.element_profiles(elements).collect()}
    tagged = {(r.type, r.id) for r in elements.collect() if any((k, v) in niche_pairs for k, v in (r.tags or {}).items())}
    nearest = {}
    for t, i, la, lo in positions(elements):
        name = profile[(t, i)].get("name")
        if not name or (t, i) not in tagged:
            continue
        d = min((hav(la, lo, c.lat, c.lon), c.city) for c in centres)
        nearest[(t, i)] = min(d, nearest.get((t, i), d))
    # An element with several positions is covered when any of them is within the radius.
    want = {k: (c, d) for k, (d, c) in nearest.items() if d > 6000}
    assert set(got) == set(want)
    assert all(got[k][0] == want[k][0] and abs(got[k][1] - want[k][1]) < 1e-6 for k in want)


def test_page_caps(spark):
    def hit(n):
        return [(f"p{n}_{i}", f"n{i}", None) for i in range(7)]

    pages = spark.createDataFrame(
        [
            ("cafe in A", 0, "t1", hit(0), "2026-05-01 00:00:00"),
            ("cafe in A", 1, "t2", hit(1), "2026-05-01 00:00:00"),
            ("cafe in A", 2, "t3", hit(2), "2026-05-01 00:00:00"),
            ("cafe in A", 3, None, hit(3), "2026-05-01 00:00:00"),
            ("gym in B", 0, "", hit(0), "2026-05-01 00:00:00"),  # '' token: no next page
            ("gym in B", 1, None, hit(1), "2026-05-01 00:00:00"),
            ("spa in C", 1, None, hit(1), "2026-05-01 00:00:00"),  # page 0 missing
            ("bar in D", 0, "t", [], "2026-05-01 00:00:00"),
            ("bar in D", 1, None, hit(1), "2026-05-01 00:00:00"),
            ("bar in D", 1, None, hit(0)[:2], "2026-04-01 00:00:00"),  # older copy of page 1
        ],
        "query string, page_no int, next_page_token string, "
        "results array<struct<place_id: string, name: string, formatted_address: string>>, fetched_at string",
    ).selectExpr("query", "page_no", "next_page_token", "results", "cast(fetched_at as timestamp_ntz) as fetched_at")
    got = {}
    for r in cap_search_results(pages).collect():
        got.setdefault(r.query, []).append((r.rank, r.place_id))
    assert sorted(got["cafe in A"]) == [(i, f"p{i // 7}_{i % 7}") for i in range(15)]
    assert sorted(got["gym in B"]) == [(i, f"p0_{i}") for i in range(7)]
    assert "spa in C" not in got
    assert sorted(got["bar in D"]) == [(i, f"p1_{i}") for i in range(7)]
