"""Map extracts: city centres, niche tags, radius search and map-sourced leads.

A map element is identified by (type, id); node and way ids overlap. Nodes carry
their position in lat/lon, ways and relations in ``center``.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from leadloom.functions.phones import messaging_number
from leadloom.functions.text import blank_to_null, present
from leadloom.operators.positions import add_position
from leadloom.session import cut_lineage

EARTH_RADIUS_M = 6_371_000.0
DEFAULT_RADIUS_M = 6000.0
PLACE_KINDS = ("city", "town", "village")

# Tags read for contact fields, in order of preference.
PHONE_TAGS = ("phone", "contact:phone", "mobile", "contact:mobile")
WEBSITE_TAGS = ("website", "contact:website", "url")
EMAIL_TAGS = ("email", "contact:email")


def tag(name: str, tags: str = "tags") -> Column:
    """A tag's value, NULL when the element lacks it."""
    return F.try_element_at(F.col(tags), F.lit(name))


def first_present_tag(names: Sequence[str], tags: str = "tags") -> Column:
    return F.coalesce(*[blank_to_null(tag(n, tags)) for n in names])


def place_nodes(elements: DataFrame) -> DataFrame:
    """Nodes tagged as a city, town or village, with their name."""
    return elements.filter(
        (F.col("type") == "node") & tag("place").isin(*PLACE_KINDS) & tag("name").isNotNull()
    ).select(tag("name").alias("name"), "id", "lat", "lon")


def default_cities(elements: DataFrame) -> DataFrame:
    """Every distinct place name, ascending by code point, with its 0-based position."""
    names = place_nodes(elements).select(F.col("name").alias("city")).distinct()
    return add_position(names, [F.col("city").asc()], "pos").withColumn("pos", F.col("pos").cast("int"))


def city_list(spark, cities: Sequence[str]) -> DataFrame:
    """An explicit ordered list; a repeated name keeps its first position."""
    seen: dict[str, int] = {}
    for i, c in enumerate(cities):
        seen.setdefault(c, i)
    return spark.createDataFrame([(p, c) for c, p in seen.items()], "pos int, city string")


def _first_hits(elements: DataFrame) -> DataFrame:
    return place_nodes(elements).groupBy("name").agg(F.min(F.struct("id", "lat", "lon")).alias("h"))


def geocode_cities(elements: DataFrame, cities: DataFrame | None = None) -> DataFrame:
    """Each listed city's centre: the lowest-id place node named exactly like it.

    ``cities`` has (pos, city); default :func:`default_cities`. Cities without a
    hit give no row.
    """
    if cities is None:
        cities = default_cities(elements)
    first_hit = _first_hits(elements)
    return cities.join(first_hit, cities["city"] == first_hit["name"]).select(
        "city", F.col("pos").cast("int"), F.col("h.lat").alias("lat"), F.col("h.lon").alias("lon")
    )


def all_centres(elements: DataFrame) -> DataFrame:
    """(city, lat, lon) of every place name: the default city list without positions,
    for jobs that search around every centre and need no list order."""
    return _first_hits(elements).select(
        F.col("name").alias("city"), F.col("h.lat").alias("lat"), F.col("h.lon").alias("lon")
    )


def match_niches(elements: DataFrame, niche_tags: DataFrame) -> DataFrame:
    """(type, id, niche) for every niche whose exact tag pair an element carries.

    The lookup is small and fixed, so the join is a broadcast hash join and the
    only shuffle is the final de-duplication of repeated element rows.
    """
    pairs = elements.select("type", "id", F.explode("tags").alias("tag_key", "tag_value"))
    lookup = niche_tags.select("niche", "tag_key", "tag_value").distinct()
    return pairs.join(F.broadcast(lookup), ["tag_key", "tag_value"]).select("type", "id", "niche").distinct()


def element_positions(elements: DataFrame) -> DataFrame:
    """Distinct positions of nodes and ways (relations take no part)."""
    lat = F.when(F.col("type") == "node", F.col("lat")).otherwise(F.col("center.lat"))
    lon = F.when(F.col("type") == "node", F.col("lon")).otherwise(F.col("center.lon"))
    return (
        elements.filter(F.col("type").isin("node", "way"))
        .select("type", "id", lat.alias("plat"), lon.alias("plon"))
        .filter(F.col("plat").isNotNull() & F.col("plon").isNotNull())
        .distinct()
    )


def haversine_m(lat1: Column, lon1: Column, lat2: Column, lon2: Column) -> Column:
    """Great-circle distance in metres on a sphere of radius 6,371 km."""
    p1, p2 = F.radians(lat1), F.radians(lat2)
    dp = p2 - p1
    dl = F.radians(lon2) - F.radians(lon1)
    a = F.pow(F.sin(dp / 2), 2) + F.cos(p1) * F.cos(p2) * F.pow(F.sin(dl / 2), 2)
    return F.lit(2 * EARTH_RADIUS_M) * F.asin(F.least(F.lit(1.0), F.sqrt(a)))


def _grid(radius_m: float) -> tuple[float, int]:
    """Cell size in degrees (about the radius, dividing 360 evenly) and cells per circle of latitude."""
    cell = max(math.degrees(radius_m / EARTH_RADIUS_M), 1e-4)
    n_lon = int(math.ceil(360.0 / cell))
    return 360.0 / n_lon, n_lon


def _lon_cell(lon: Column, cell: float, n_lon: int) -> Column:
    return F.pmod(F.floor((lon + F.lit(180.0)) / F.lit(cell)), F.lit(n_lon))


def centre_cells(centres: DataFrame, radius_m: float, cell: float, n_lon: int) -> DataFrame:
    """Each centre once per grid cell its search circle can reach.

    Latitude widens by the angular radius; longitude by asin(sin(r)/cos(lat)),
    wrapping at the antimeridian, and every longitude when the circle reaches a pole.
    """
    ang = radius_m / EARTH_RADIUS_M
    dlat = math.degrees(ang) * 1.000001 + 1e-9
    clat, clon = F.col("lat"), F.col("lon")
    lat_lo = F.floor(F.greatest(clat - dlat, F.lit(-90.0)) / F.lit(cell))
    lat_hi = F.floor(F.least(clat + dlat, F.lit(90.0)) / F.lit(cell))
    cos_lat = F.cos(F.radians(clat))
    polar = (F.abs(clat) + F.lit(dlat) >= F.lit(90.0)) | (F.lit(math.sin(ang)) >= cos_lat)
    dlon = F.degrees(F.asin(F.least(F.lit(1.0), F.lit(math.sin(ang)) / cos_lat))) * 1.000001 + 1e-9
    lon_lo = F.floor((clon - dlon + F.lit(180.0)) / F.lit(cell))
    lon_hi = F.floor((clon + dlon + F.lit(180.0)) / F.lit(cell))
    lon_cells = F.when(polar, F.sequence(F.lit(0).cast("long"), F.lit(n_lon - 1).cast("long"))).otherwise(
        F.transform(F.sequence(lon_lo, lon_hi), lambda x: F.pmod(x, F.lit(n_lon).cast("long")))
    )
    return (
        centres.select(
            "city", F.col("lat").alias("clat"), F.col("lon").alias("clon"),
            F.explode(F.sequence(lat_lo, lat_hi)).alias("cell_lat"), lon_cells.alias("_lons"),
        )
        .select("city", "clat", "clon", "cell_lat", F.explode(F.array_distinct("_lons")).alias("cell_lon"))
    )


def within_radius(elements: DataFrame, centres: DataFrame, radius_m: float = DEFAULT_RADIUS_M) -> DataFrame:
    """(city, type, id, distance_m) for nodes and ways within ``radius_m`` of a centre.

    A range join: elements fall into one grid cell each, centres are copied into
    the few cells their circle reaches, the equi-join on the cell pairs them and
    the haversine test keeps the true hits. Elements with several distinct
    positions report their smallest qualifying distance.
    """
    cell, n_lon = _grid(radius_m)
    pos = element_positions(elements).select(
        "type", "id", "plat", "plon",
        F.floor(F.col("plat") / F.lit(cell)).alias("cell_lat"),
        _lon_cell(F.col("plon"), cell, n_lon).alias("cell_lon"),
    )
    cells = centre_cells(centres, radius_m, cell, n_lon)
    dist = haversine_m(F.col("plat"), F.col("plon"), F.col("clat"), F.col("clon"))
    return (
        pos.join(cells, ["cell_lat", "cell_lon"])
        .select("city", "type", "id", dist.alias("distance_m"))
        .filter(F.col("distance_m") <= F.lit(float(radius_m)))
        .groupBy("city", "type", "id")
        .agg(F.min("distance_m").alias("distance_m"))
    )


def address_of(tags: str = "tags") -> Column:
    """Street, then city (or suburb), joined by ', '; NULL when neither is present."""
    street = blank_to_null(tag("addr:street", tags))
    town = F.coalesce(blank_to_null(tag("addr:city", tags)), blank_to_null(tag("addr:suburb", tags)))
    return F.nullif(F.concat_ws(", ", street, town), F.lit(""))


def element_profiles(elements: DataFrame) -> DataFrame:
    """One row per (type, id) with its representative tags.

    Of differing rows of one element, the one with the most tags wins, then the
    smallest tag list in key order. A grouped minimum, combined map-side.
    """
    best = elements.groupBy("type", "id").agg(
        F.min(
            F.struct((-F.size("tags")).alias("n"), F.array_sort(F.map_entries("tags")).alias("entries"))
        ).alias("b")
    )
    return best.select("type", "id", F.map_from_entries("b.entries").alias("tags"))


def build_addresses(elements: DataFrame) -> DataFrame:
    """(type, id, address) for every element."""
    return element_profiles(elements).select("type", "id", address_of().alias("address"))


def osm_leads(elements: DataFrame, niche_tags: DataFrame, centres: DataFrame, radius_m: float = DEFAULT_RADIUS_M) -> DataFrame:
    """Raw map-sourced leads: named businesses of each niche near each city centre."""
    near = within_radius(elements, centres, radius_m).select("city", "type", "id")
    niches = match_niches(elements, niche_tags)
    profiles = element_profiles(elements).select(
        "type",
        "id",
        tag("name").alias("name"),
        first_present_tag(PHONE_TAGS).alias("phone"),
        first_present_tag(WEBSITE_TAGS).alias("website"),
        first_present_tag(EMAIL_TAGS).alias("email"),
        address_of().alias("notes"),
    ).filter(present("name"))
    found = near.join(niches, ["type", "id"]).join(profiles, ["type", "id"])
    return found.select(
        F.lit("osm").alias("source"),
        F.col("niche").alias("category"),
        "name",
        "city",
        "phone",
        messaging_number("phone").alias("whatsapp"),
        "email",
        "website",
        F.lit(None).cast("string").alias("job_url"),
        "notes",
        (F.col("phone").isNotNull() | F.col("email").isNotNull() | F.col("website").isNotNull()).alias("contactable"),
        "type",
        "id",
    )


def niche_list(niche_tags: DataFrame) -> DataFrame:
    """Every niche of the lookup, ascending, with its 0-based position."""
    names = niche_tags.select("niche").distinct()
    return add_position(names, [F.col("niche").asc()], "pos").withColumn("pos", F.col("pos").cast("int"))


def search_grid(cities: DataFrame, niches: DataFrame) -> DataFrame:
    """Every (city, niche) pair, city-major, with the search text ``<niche> in <city>``.

    ``cities`` and ``niches`` carry (pos, city) and (pos, niche). The niche list is
    a small lookup; it is attached to each city as one array (a scalar subquery)
    and exploded, so no join is planned.
    """
    packed = niches.agg(F.array_sort(F.collect_list(F.struct("pos", "niche")))).scalar()
    n = niches.agg(F.count(F.lit(1))).scalar()
    grid = cities.select(F.col("pos").alias("city_pos"), "city", F.posexplode(packed).alias("niche_pos", "n"))
    return grid.select(
        "city",
        F.col("n.niche").alias("niche"),
        F.concat(F.replace(F.col("n.niche"), F.lit("_"), F.lit(" ")), F.lit(" in "), F.col("city")).alias("query"),
        F.col("city_pos").cast("int"),
        F.col("niche_pos").cast("int"),
        (F.col("city_pos").cast("long") * n + F.col("niche_pos")).cast("long").alias("ord"),
    )


def named_businesses(elements: DataFrame, niche_tags: DataFrame) -> DataFrame:
    """(type, id, name) of the elements that have a name and a niche."""
    profiles = element_profiles(elements).select("type", "id", tag("name").alias("name")).filter(present("name"))
    return profiles.join(match_niches(elements, niche_tags).select("type", "id").distinct(), ["type", "id"], "left_semi")


def uncovered_businesses(
    elements: DataFrame,
    niche_tags: DataFrame,
    centres: DataFrame,
    radius_m: float = DEFAULT_RADIUS_M,
    levels_deg: Sequence[float] = (1.0, 10.0, 180.0),
) -> DataFrame:
    """Named niche businesses outside every search circle, with their nearest centre.

    The nearest centre is found ring by ring on coarser and coarser grids (cell
    sizes dividing 360): an element looks at the centres in its own and the eight
    neighbouring cells, and the best one is final once it is closer than any
    centre outside that block could be. Only elements still open go on to the
    next grid. On the last grid (180 degree cells) the block is the whole globe,
    so it settles whatever is left; it is reached only by elements with no centre
    within thousands of kilometres.
    """
    candidates = element_positions(elements).join(named_businesses(elements, niche_tags), ["type", "id"])
    covered = within_radius(elements, centres, radius_m).select("type", "id").distinct()
    remaining = cut_lineage(candidates.join(covered, ["type", "id"], "left_anti"))
    results = []
    for level, size in enumerate(levels_deg):
        n_lon = int(round(360.0 / size))
        elems = remaining.select(
            "*",
            F.floor(F.col("plat") / F.lit(size)).alias("gl"),
            _lon_cell(F.col("plon"), size, n_lon).alias("gn"),
        )
        cells = centres.select(
            "city",
            F.col("lat").alias("clat"),
            F.col("lon").alias("clon"),
            F.explode(F.sequence(F.lit(-1), F.lit(1))).alias("dl"),
        ).select(
            "city",
            "clat",
            "clon",
            (F.floor(F.col("clat") / F.lit(size)) + F.col("dl")).alias("gl"),
            F.explode(
                F.array_distinct(
                    F.transform(
                        F.sequence(F.lit(-1), F.lit(1)),
                        lambda d: F.pmod(_lon_cell(F.col("clon"), size, n_lon) + d, F.lit(n_lon)),
                    )
                )
            ).alias("gn"),
        )
        dist = haversine_m(F.col("plat"), F.col("plon"), F.col("clat"), F.col("clon"))
        best = (
            elems.join(cells, ["gl", "gn"])
            .select("type", "id", "name", "plat", "plon", "gl",
                    F.struct(dist.alias("d"), F.col("city").alias("c")).alias("m"))
            .groupBy("type", "id", "name", "plat", "plon", "gl")
            .agg(F.min("m").alias("m"))
        )
        if level == len(levels_deg) - 1:
            done = best
        else:
            # Lower bounds on the distance to any centre outside the 3x3 block:
            # two cell rows away in latitude, or two cell columns away in longitude
            # (the distance to a meridian that far round, asin(cos(lat) sin(dlon))).
            lat_gap = F.least(
                F.col("plat") - F.col("gl") * F.lit(size), (F.col("gl") + 1) * F.lit(size) - F.col("plat")
            ) + F.lit(size)
            lat_bound = F.lit(EARTH_RADIUS_M) * F.radians(lat_gap)
            lon_bound = F.lit(EARTH_RADIUS_M) * F.asin(
                F.cos(F.radians(F.col("plat"))) * F.lit(math.sin(math.radians(min(size, 90.0))))
            )
            done = best.filter(F.col("m.d") <= F.least(lat_bound, lon_bound))
        done = cut_lineage(done)
        results.append(
            done.select("type", "id", "name", F.col("m.c").alias("nearest_city"), F.col("m.d").alias("distance_m"))
        )
        if level < len(levels_deg) - 1:
            remaining = cut_lineage(remaining.join(done.select("type", "id"), ["type", "id"], "left_anti"))
    out = results[0]
    for r in results[1:]:
        out = out.unionByName(r)
    # An element with several positions reports its closest one.
    return (
        out.groupBy("type", "id", "name")
        .agg(F.min(F.struct("distance_m", "nearest_city")).alias("m"))
        .select("type", "id", "name", "m.nearest_city", "m.distance_m")
    )


def rank_search_cities(
    elements: DataFrame, niche_tags: DataFrame, centres: DataFrame, radius_m: float = DEFAULT_RADIUS_M
) -> DataFrame:
    """(rank, city, added, reached): cities in the order in which each adds the most businesses to those already reached.

    Businesses are first counted by the set of cities that reach them. A city that adds more than every other one with which it
    shares a business (ties: the smaller name) comes before all of those, so what it adds is settled; all such cities are
    settled at once, and the rounds grow with chains of overlapping cities, not with their number. What a city adds never
    rises, so the order of picking is that of the settled numbers.
    """
    near = within_radius(elements, centres, radius_m).join(named_businesses(elements, niche_tags), ["type", "id"], "left_semi")
    sets = near.groupBy("type", "id").agg(F.array_sort(F.collect_set("city")).alias("cities"))
    sets = cut_lineage(sets.groupBy("cities").agg(F.count(F.lit(1)).alias("n")))
    settled = []
    while not sets.isEmpty():
        pairs = sets.select("cities", "n", F.explode("cities").alias("city"))
        gains = pairs.groupBy("city").agg(F.sum("n").alias("added"))
        first = F.min(F.struct(-F.col("added"), "city")).over(Window.partitionBy("cities"))
        judged = pairs.join(gains, "city").select("city", "added", (first["city"] == F.col("city")).alias("first"))
        picked = cut_lineage(judged.groupBy("city", "added").agg(F.bool_and("first").alias("first")).where("first").drop("first"))
        settled.append(picked)
        done = pairs.join(picked, "city", "left_semi").select("cities").distinct()
        sets = cut_lineage(sets.join(done, "cities", "left_anti"))
    if not settled:
        return sets.select(F.lit(0).alias("rank"), F.lit("").alias("city"), F.col("n").alias("added"), F.col("n").alias("reached"))
    cities = settled[0]
    for more in settled[1:]:
        cities = cities.unionAll(more)
    # One row for each city: few enough to be numbered in one task.
    order = Window.orderBy(F.desc("added"), "city")
    return cities.select(F.row_number().over(order).alias("rank"), "city", "added", F.sum("added").over(order).alias("reached"))
