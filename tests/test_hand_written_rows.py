"""Operators against rows worked out by hand. All names, numbers and addresses are made up for the tests."""

from __future__ import annotations

import datetime as dt

from leadloom.operators import analytics, changes, messages, outreach, suppression
from leadloom.operators.leads import LEAD_COLUMNS, search_leads
from leadloom.sources import map_extract, places

LEAD = (
    "id long, source string, category string, name string, city string, phone string, whatsapp string, email string, website string, job_url string, "
    "notes string, status string, contactable boolean, priority string, follow_up_date string, score int, created_at timestamp_ntz, contacted_at timestamp_ntz"
)
ELEMENT = "id long, type string, lat double, lon double, center struct<lat: double, lon: double>, tags map<string,string>"
T0 = dt.datetime(2026, 5, 1)


def leads(spark, *rows: dict):
    usual = {"source": "osm", "name": "N", "status": "new", "contactable": True, "priority": "normal", "score": 0, "created_at": T0}
    return spark.createDataFrame([tuple((usual | r).get(c) for c in LEAD_COLUMNS) for r in rows], LEAD)


def test_search_leads(spark):
    table = leads(
        spark,
        {"id": 1, "name": "Blue CAFE", "created_at": T0},
        {"id": 2, "name": "x", "email": "blue@cafe.test", "created_at": T0},
        {"id": 3, "name": "BLÜE Cafe", "priority": "hot", "created_at": T0 + dt.timedelta(days=1)},
        {"id": 4, "name": "blu-e cafe", "phone": "55 100%", "status": "won"},
    )

    def ids(**filters):
        found = search_leads(table, **filters).orderBy("rank").collect()
        assert [r["rank"] for r in found] == list(range(len(found)))
        return [r.id for r in found]

    assert ids() == [3, 4, 2, 1]
    assert ids(search="BLUE") == [2, 1]
    assert ids(search="blü") == [] and ids(search="blÜ") == [3]  # only ASCII letters fold case
    assert ids(search="bl_e c") == [3, 1] and ids(search="blu%cafe") == [4, 2, 1] and ids(search="0%") == [4]
    assert ids(status="won") == [4] and ids(status="Won") == [] and ids(priority="hot", source="osm", search="") == [3]
    assert ids(limit=2) == [3, 4] and ids(limit=0) == [] and ids(limit=-1) == ids(limit=None) == [3, 4, 2, 1]


def test_top_cities_and_categories(spark):
    table = leads(spark, *[{"id": i, "city": c, "category": k} for i, (c, k) in enumerate([("B", "x"), ("A", ""), ("B", "y"), ("A", "y"), (" B", None), (None, "x"), ("", "x")])])
    assert [(r["rank"], r.city, r["count"]) for r in analytics.top_cities(table, 2).orderBy("rank").collect()] == [(1, "A", 2), (2, "B", 2)]
    assert [(r.category, r["count"]) for r in analytics.top_categories(table).orderBy("rank").collect()] == [("x", 3), ("y", 2)]


def test_bulk_set_status(spark):
    old = dt.datetime(2026, 3, 31, 23, 59, 59)
    table = leads(spark, {"id": 1, "created_at": old}, {"id": 2, "created_at": dt.datetime(2026, 4, 1)}, {"id": 3, "status": "New", "created_at": old}, {"id": 4, "status": None, "created_at": old})

    def status(**how):
        return {r.id: r.status for r in changes.bulk_set_status(table, **how).collect()}

    assert status() == {1: "skipped", 2: "new", 3: "New", 4: None}
    assert status(status="won", ids=[2, 2, 4, 77]) == {1: "new", 2: "won", 3: "New", 4: "won"}


def test_opt_out_list_is_listed_and_cut(spark):
    day = dt.timedelta(days=1)
    rows = [(1, "p1", None, None, T0), (2, "p2", None, None, T0 + day), (3, "p1", "e3", None, T0 + day), (4, None, "e3", None, T0)]
    accepted = suppression.accepted_entries(spark.createDataFrame(rows, "id long, phone string, email string, reason string, created_at timestamp_ntz"))
    assert [(r["rank"], r.id) for r in suppression.list_blacklist(accepted).orderBy("rank").collect()] == [(0, 2), (1, 4), (2, 1)]
    # Entry 1 is gone, but request 3, which it once blocked, stays out.
    assert sorted(r.id for r in suppression.blacklist_remove(accepted, [1, 1, 9]).collect()) == [2, 4]


def templates(spark):
    day = dt.timedelta(days=1)
    rows = [
        (1, "whatsapp", "cafe", None, "Hi {name}", None, False, T0), (2, "whatsapp", None, None, "Hello", None, None, T0 + day), (3, "whatsapp", "Cafe", None, "x", None, True, T0),
        (4, "whatsapp", "", None, "y", None, False, T0 + day), (5, "email", "cafe", "s", "z", None, True, T0), (6, "whatsapp", None, None, "w", None, True, T0),
    ]
    return spark.createDataFrame(rows, "id long, channel string, category string, subject string, message string, html_message string, is_default boolean, created_at timestamp_ntz")


def test_list_templates(spark):
    def ids(**how):
        return [r.id for r in messages.list_templates(templates(spark), **how).orderBy("rank").collect()]

    assert ids() == [6, 3, 4, 2, 1] and ids(category="") == ids()
    assert ids(category="cafe") == [6, 2, 1] and ids(channel="email", category="bar") == []


def test_render_emails(spark):
    table = leads(spark, {"id": 1, "name": "A & {city}", "city": "Orvane", "email": " a@x "}, {"id": 2, "name": "", "city": "", "email": "b@x", "source": "upwork"}, {"id": 3, "email": ""}, {"id": 4})
    found = {r.id: r for r in messages.render_emails(table).collect()}
    assert set(found) == {1, 2}
    assert found[2].subject == "Quick idea for there" and found[1].recipient == " a@x "
    assert found[2].body == 'Hello,\n\nI came across "there" and have an idea about web and automation development.\n\nWould a short call suit you?\n'
    assert found[1].body.split("\n")[2] == 'I came across "A & {city}" in Orvane and have an idea about a modern website with online booking.'


def test_follow_ups_only_on_scheduled_weekdays(spark):
    contacted = {"status": "contacted", "contacted_at": T0}
    table = leads(spark, {"id": 1, "whatsapp": "111", **contacted}, {"id": 2, "whatsapp": "222", "email": "listed@x", **contacted}, {"id": 3, "whatsapp": "333", **contacted}, {"id": 4, "email": "a@x", **contacted})
    accepted = spark.createDataFrame([("333", None), (None, "listed@x")], "phone string, email string")

    def planned(as_of, weekdays):
        return sorted(r.lead_id for r in outreach.plan_due_followups(table, accepted, templates(spark), as_of, weekdays).collect())

    # 2026-08-30 is a Sunday.
    assert planned("2026-08-30", [0]) == [1, 2] and planned("2026-08-30", [1, 2, 3, 4, 5, 6]) == []
    assert planned("2026-08-31", [1]) == [1, 2] and planned("2026-08-31", [0]) == planned("2026-08-31", []) == []


def test_map_leads(spark):
    cafe = {"amenity": "cafe", "name": "Café"}
    elements = spark.createDataFrame(
        [
            (9, "node", 10.0, 10.0, None, {"place": "city", "name": "Orvane"}), (8, "node", 50.0, 50.0, None, {"place": "town", "name": "Orvane"}), (7, "node", 1.0, 1.0, None, {"place": "hamlet", "name": "Small"}),
            (7, "way", None, None, (10.0, 10.0), {"place": "city", "name": "Way"}),
            (1, "node", 50.01, 50.0, None, cafe | {"phone": "", "contact:phone": "+44 20 7946 0000", "mobile": "1", "url": "u.test", "addr:street": "High St 1", "addr:city": "", "addr:suburb": "West"}),
            (1, "way", None, None, (50.0, 50.01), cafe | {"addr:city": "Orvane"}), (1, "way", None, None, (50.0, 50.01), cafe | {"addr:city": "Orvane", "email": "a@x"}),
            (2, "node", 50.0, 50.0, None, {"amenity": "cafe", "name": ""}), (3, "node", 51.0, 50.0, None, cafe), (4, "node", 50.0, 50.0, None, {"amenity": "Cafe", "name": "No niche"}),
        ],
        ELEMENT,
    )
    niches = spark.createDataFrame([("cafe", "amenity", "cafe"), ("coffee_shop", "amenity", "cafe"), ("bar", "amenity", "bar")], "niche string, tag_key string, tag_value string")
    centres = map_extract.geocode_cities(elements)
    assert [tuple(r) for r in centres.collect()] == [("Orvane", 0, 50.0, 50.0)]
    listed = map_extract.geocode_cities(elements, map_extract.city_list(spark, ["orvane", "Small", "Orvane"]))
    assert [tuple(r) for r in listed.collect()] == [("Orvane", 2, 50.0, 50.0)]
    matched = {(r.type, r.id, r.niche) for r in map_extract.match_niches(elements, niches).collect()}
    assert matched == {(t, i, n) for t, i in (("node", 1), ("way", 1), ("node", 2), ("node", 3)) for n in ("cafe", "coffee_shop")}
    addresses = {(r.type, r.id): r.address for r in map_extract.build_addresses(elements).collect()}
    assert len(addresses) == 9 and addresses["node", 1] == "High St 1, West" and addresses["way", 1] == "Orvane" and addresses["node", 3] is None
    found = {(r.type, r.id, r.category): r for r in map_extract.osm_leads(elements, niches, centres).collect()}
    assert set(found) == {(t, 1, n) for t in ("node", "way") for n in ("cafe", "coffee_shop")}
    node, way = found["node", 1, "cafe"], found["way", 1, "cafe"]
    assert (node.phone, node.whatsapp, node.website, node.email, node.contactable) == ("+44 20 7946 0000", "442079460000", "u.test", None, True)
    assert (way.phone, way.email, way.notes, way.city, way.source, way.job_url) == (None, "a@x", "Orvane", "Orvane", "osm", None)


def test_search_grid(spark):
    cities = spark.createDataFrame([(0, "B"), (1, "A")], "pos int, city string")
    niches = map_extract.niche_list(spark.createDataFrame([("hair_and_nails",), ("bar",), ("bar",)], "niche string"))
    grid = [(r.ord, r.city, r.niche, r.query) for r in map_extract.search_grid(cities, niches).orderBy("ord").collect()]
    assert grid == [(0, "B", "bar", "bar in B"), (1, "B", "hair_and_nails", "hair and nails in B"), (2, "A", "bar", "bar in A"), (3, "A", "hair_and_nails", "hair and nails in A")]


def test_place_leads_take_one_details_row(spark):
    hits = spark.createDataFrame([("hair salon in Bad in Town", 0, "p1", "Hit", "Old St"), ("hair salon in Bad in Town", 1, "p2", "Alone", None)], "query string, rank int, place_id string, name string, formatted_address string")
    details = spark.createDataFrame(
        [("p1", "Full", "020 1", "", "b.test", ""), ("p1", "Full", "020 1", "", "a.test", ""), ("p9", "Other", None, None, None, None)],
        "place_id string, name string, formatted_phone_number string, international_phone_number string, website string, formatted_address string",
    )
    one, two = places.places_leads(hits, details).orderBy("rank").collect()
    assert (one.name, one.phone, one.website, one.notes, one.city, one.category) == ("Full", "020 1", "a.test", "Old St", "Town", "hair_salon_in_Bad")
    assert (two.name, two.phone, two.website, two.notes, two.contactable) == ("Alone", None, None, None, True)
