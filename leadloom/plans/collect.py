"""Collection jobs: landed map, place and job responses become raw leads."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from leadloom.operators.leads import with_phone_number
from leadloom.session import read_table, use_utc
from leadloom.sources import job_pages as jp
from leadloom.sources import map_extract as mx
from leadloom.sources import places as pl
from leadloom.sources.site_pages import extract_emails as _extract_emails
from leadloom.sources.site_pages import extract_mailto as _extract_mailto


def _cities(spark: SparkSession, elements: DataFrame, cities: Sequence[str] | None) -> DataFrame:
    return mx.default_cities(elements) if cities is None else mx.city_list(spark, cities)


def geocode_cities(spark: SparkSession, data_dir: str, cities: Sequence[str] | None = None) -> DataFrame:
    """Centre of each searched city: its lowest-id place node with that exact name."""
    use_utc(spark)
    elements = read_table(spark, data_dir, "map_elements")
    return mx.geocode_cities(elements, _cities(spark, elements, cities))


def match_niches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map elements with the niches whose tag pair they carry."""
    use_utc(spark)
    return mx.match_niches(read_table(spark, data_dir, "map_elements"), read_table(spark, data_dir, "niche_tags"))


def within_radius(spark: SparkSession, data_dir: str, radius_m: float = mx.DEFAULT_RADIUS_M) -> DataFrame:
    """Map elements within the search radius of each geocoded city centre."""
    use_utc(spark)
    elements = read_table(spark, data_dir, "map_elements")
    return mx.within_radius(elements, mx.all_centres(elements), radius_m)


def build_addresses(spark: SparkSession, data_dir: str) -> DataFrame:
    """One-line address of every map element."""
    use_utc(spark)
    return mx.build_addresses(read_table(spark, data_dir, "map_elements"))


def normalize_phones(spark: SparkSession, data_dir: str, country_code: str = "92") -> DataFrame:
    """Stored phones in messaging-number form."""
    use_utc(spark)
    return with_phone_number(read_table(spark, data_dir, "leads"), country_code)


def osm_leads(spark: SparkSession, data_dir: str, radius_m: float = mx.DEFAULT_RADIUS_M) -> DataFrame:
    """Raw map-sourced leads for every city and niche."""
    use_utc(spark)
    elements = read_table(spark, data_dir, "map_elements")
    niche_tags = read_table(spark, data_dir, "niche_tags")
    return mx.osm_leads(elements, niche_tags, mx.all_centres(elements), radius_m)


def search_grid(
    spark: SparkSession, data_dir: str, cities: Sequence[str] | None = None, niches: Sequence[str] | None = None
) -> DataFrame:
    """Ordered grid of (city, niche) searches with their query text."""
    use_utc(spark)
    elements = read_table(spark, data_dir, "map_elements")
    if niches is None:
        niche_df = mx.niche_list(read_table(spark, data_dir, "niche_tags"))
    else:
        seen: dict[str, int] = {}
        for i, n in enumerate(niches):
            seen.setdefault(n, i)
        niche_df = spark.createDataFrame([(p, n) for n, p in seen.items()], "pos int, niche string")
    return mx.search_grid(_cities(spark, elements, cities), niche_df)


def uncovered_businesses(spark: SparkSession, data_dir: str, radius_m: float = mx.DEFAULT_RADIUS_M) -> DataFrame:
    """Named niche businesses no city search reaches, with their nearest city centre."""
    use_utc(spark)
    elements = read_table(spark, data_dir, "map_elements")
    niche_tags = read_table(spark, data_dir, "niche_tags")
    return mx.uncovered_businesses(elements, niche_tags, mx.all_centres(elements), radius_m)


def rank_search_cities(spark: SparkSession, data_dir: str, radius_m: float = mx.DEFAULT_RADIUS_M) -> DataFrame:
    """Cities in the order in which searching them adds the most businesses."""
    use_utc(spark)
    elements = read_table(spark, data_dir, "map_elements")
    return mx.rank_search_cities(elements, read_table(spark, data_dir, "niche_tags"), mx.all_centres(elements), radius_m)


def cap_search_results(spark: SparkSession, data_dir: str, max_pages: int = 3, k: int = 15) -> DataFrame:
    """Each place query's hits in page order, capped."""
    use_utc(spark)
    return pl.cap_search_results(read_table(spark, data_dir, "search_pages"), max_pages, k)


def places_leads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw place-sourced leads from capped hits and place details."""
    use_utc(spark)
    hits = pl.cap_search_results(read_table(spark, data_dir, "search_pages"))
    return pl.places_leads(hits, read_table(spark, data_dir, "place_details"))


def jobs_from_json(spark: SparkSession, data_dir: str, site_root: str = jp.DEFAULT_SITE_ROOT) -> DataFrame:
    """Jobs embedded as JSON in landed job-search pages."""
    use_utc(spark)
    return jp.jobs_from_json(read_table(spark, data_dir, "job_pages"), site_root)


def jobs_from_tiles(spark: SparkSession, data_dir: str, site_root: str = jp.DEFAULT_SITE_ROOT) -> DataFrame:
    """Jobs read from job-tile markup."""
    use_utc(spark)
    return jp.jobs_from_tiles(read_table(spark, data_dir, "job_pages"), site_root)


def jobs_from_headings(spark: SparkSession, data_dir: str, site_root: str = jp.DEFAULT_SITE_ROOT) -> DataFrame:
    """Job links following headings in the raw page text."""
    use_utc(spark)
    return jp.jobs_from_headings(read_table(spark, data_dir, "job_pages"), site_root)


def job_leads(spark: SparkSession, data_dir: str, site_root: str = jp.DEFAULT_SITE_ROOT) -> DataFrame:
    """Raw job leads from the first successful tier of each page."""
    use_utc(spark)
    return jp.job_leads(read_table(spark, data_dir, "job_pages"), site_root)


def extract_emails(spark: SparkSession, data_dir: str) -> DataFrame:
    """Addresses found in fetched web pages."""
    use_utc(spark)
    return _extract_emails(read_table(spark, data_dir, "site_pages"))


def extract_mailto(spark: SparkSession, data_dir: str) -> DataFrame:
    """First mail link of each fetched web page."""
    use_utc(spark)
    return _extract_mailto(read_table(spark, data_dir, "site_pages"))


def landed_sources(spark: SparkSession, data_dir: str, radius_m: float = mx.DEFAULT_RADIUS_M, cities: DataFrame | None = None):
    """(map leads, place leads, job leads) from the landed responses in ``data_dir``; map leads around ``cities`` only, if given."""
    elements = read_table(spark, data_dir, "map_elements")
    niche_tags = read_table(spark, data_dir, "niche_tags")
    centres = mx.all_centres(elements)
    if cities is not None:
        centres = centres.join(cities, "city", "left_semi")
    osm = mx.osm_leads(elements, niche_tags, centres, radius_m)
    hits = pl.cap_search_results(read_table(spark, data_dir, "search_pages"))
    places = pl.places_leads(hits, read_table(spark, data_dir, "place_details"))
    jobs = jp.job_leads(read_table(spark, data_dir, "job_pages"))
    return osm, places, jobs


__all__ = [
    "geocode_cities", "match_niches", "within_radius", "build_addresses", "normalize_phones", "osm_leads",
    "search_grid", "uncovered_businesses", "cap_search_results", "places_leads", "jobs_from_json",
    "jobs_from_tiles", "jobs_from_headings", "job_leads", "extract_emails", "extract_mailto", "landed_sources",
]
