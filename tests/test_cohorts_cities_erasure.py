"""Cohorts, the order of search cities, erased contacts, pages asked for. All names, numbers and addresses are made up for the test."""

import datetime as dt
import random

from leadloom.operators import changes, enrich, erasure
from leadloom.plans import upkeep
from leadloom.sources import map_extract

T = dt.datetime


def test_cohorts_count_stages_by_week(spark):
    history = spark.createDataFrame(
        [
            (1, "new", T(2026, 6, 1)), (1, "contacted", T(2026, 6, 7, 23, 59)), (1, "skipped", T(2026, 6, 9)), (1, "won", T(2026, 6, 15)),
            (2, "new", T(2026, 6, 7, 23, 59, 59)), (2, "lost", T(2026, 6, 14, 23, 59, 59)),
            (3, "new", T(2026, 6, 8)), (3, "Contacted", T(2026, 6, 9)),
        ],
        "lead_id long, status string, valid_from timestamp_ntz",
    )
    found = sorted(tuple(r) for r in changes.conversion_cohorts(history, "2026-06-29", 12).collect())
    first, second = dt.date(2026, 6, 1), dt.date(2026, 6, 8)
    # Lead 1 is won exactly 14 days after its creation, so in its third week; lead 2 is lost exactly after 7 days.
    assert found == [(first, 1, 2, 1, 0, 0), (first, 2, 2, 2, 1, 0), (first, 3, 2, 2, 2, 1), (second, 1, 1, 0, 0, 0), (second, 2, 1, 0, 0, 0)]


def test_cities_are_ranked_as_by_picking_one_after_another(spark):
    rng = random.Random(3)
    centres = [(f"city {i:02}", 10 + rng.random(), 20 + rng.random()) for i in range(14)] + [("far", -40.0, 20.0), ("twin", -40.0, 20.0)]
    places = [("node", i, 10 + rng.random(), 20 + rng.random(), {"name": f"n{i}", "shop": "bakery"}) for i in range(300)]
    places += [("node", 900, -40.0, 20.0, {"name": "n", "shop": "bakery"})] * 2 + [("node", 901, 10.5, 20.5, {"shop": "bakery"}), ("node", 902, 10.5, 20.5, {"name": "x"})]
    elements = spark.createDataFrame(
        [(i, kind, lat, lon, None, tags) for kind, i, lat, lon, tags in places],
        "id long, type string, lat double, lon double, center struct<lat: double, lon: double>, tags map<string, string>",
    )
    niches = spark.createDataFrame([("bakery", "shop", "bakery")], "niche string, tag_key string, tag_value string")
    table = spark.createDataFrame(centres, "city string, lat double, lon double")
    near: dict[str, set] = {}
    for r in map_extract.within_radius(elements, table, 30_000).collect():
        if r["id"] < 901:
            near.setdefault(r["city"], set()).add(r["id"])
    expected, reached = [], set()
    while True:
        city = min(near, key=lambda c: (-len(near[c] - reached), c))
        added = len(near[city] - reached)
        if not added:
            break
        reached |= near[city]
        expected.append((len(expected) + 1, city, added, len(reached)))
    found = map_extract.rank_search_cities(elements, niches, table, 30_000)
    assert sorted(tuple(r) for r in found.collect()) == expected and len(expected) > 5
    assert not map_extract.rank_search_cities(elements.limit(0), niches, table).count()


def test_contacts_are_erased_everywhere_and_once(spark):
    requests = spark.createDataFrame([("0300-1234567", None), (None, " Me@Shop.pk "), ("123", "")], "phone string, email string")
    tables = {
        "leads": spark.createDataFrame(
            [(1, "+92 300 1234567", None, None), (2, None, "923001234567", None), (3, "123", None, "ME@shop.pk"), (4, "123", None, ""), (5, None, None, None)],
            "id long, phone string, whatsapp string, email string",
        ),
        "lead_edits": spark.createDataFrame([(10, 1), (11, 4), (12, 3), (12, 3)], "seq long, lead_id long"),
        "lead_imports": spark.createDataFrame(
            [(1, '{"name": "a", "phone": 3001234567}'), (2, '{"email": "me@shop.pk"'), (3, '{"email": "me@shop.pk"}'), (4, None)], "import_id long, body string"
        ),
        "map_elements": spark.createDataFrame(
            [(7, "node", {"phone": "1", "contact:mobile": "03001234567"}), (7, "way", {"name": "x"}), (8, "way", {"contact:email": "me@shop.pk"})],
            "id long, type string, tags map<string, string>",
        ),
        "place_details": spark.createDataFrame([("p", "0300 1234567", None), ("q", None, "042 1")], "place_id string, formatted_phone_number string, international_phone_number string"),
        "site_pages": spark.createDataFrame(
            [("u", "<a href='mailto:me@shop.pk'>x</a>"), ("u", "nothing"), ("v", "write to you@shop.pk or me@shop.pk"), ("w", None)], "url string, html string"
        ),
    }
    kept, erased = erasure.erase_contacts(tables, requests)
    expected = {
        ("leads", "1", 1), ("leads", "2", 1), ("leads", "3", 1), ("lead_edits", "10", 1), ("lead_edits", "12", 2), ("lead_imports", "1", 1), ("lead_imports", "3", 1),
        ("map_elements", "node/7", 1), ("map_elements", "way/8", 1), ("place_details", "p", 1), ("site_pages", "u", 1), ("site_pages", "v", 1),
    }
    assert {tuple(r) for r in erased.collect()} == expected
    assert {name: t.count() for name, t in kept.items()} == {"leads": 2, "lead_edits": 1, "lead_imports": 2, "map_elements": 1, "place_details": 1, "site_pages": 2}
    assert all(kept[name].columns == t.columns for name, t in tables.items())
    assert not erasure.erase_contacts(kept, requests)[1].count()


def test_erased_tables_are_written_beside_the_old_ones(spark, sf0001, tmp_path):
    erased = {r["table_name"]: r["n"] for r in upkeep.erase_contacts(spark, sf0001, out_dir=str(tmp_path)).groupBy("table_name").agg({"erased": "sum"}).toDF("table_name", "n").collect()}
    for name in upkeep.ERASED_TABLES:
        before, after = (spark.read.parquet(f"{folder}/{name}.parquet").count() for folder in (sf0001, tmp_path))
        assert before - after == erased.get(name, 0)


def test_only_pages_asked_for_are_searched(spark):
    pages = spark.range(20_000).selectExpr("concat('https://site/', id) url", "'' html")
    candidates = spark.range(0, 40_000, 20).selectExpr("concat('https://site/', id) url")
    found = enrich.pages_asked_for(pages, candidates)
    assert found.join(candidates, "url").count() == 1000
    assert found.count() < 1010 and found.columns == ["url", "html"]
