"""Filling missing contact emails from fetched web pages."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from leadloom.functions.emails import page_emails
from leadloom.functions.text import present, trim_space
from leadloom.session import stored_copy
from leadloom.sources.site_pages import mailto_of, may_have_mailto

# Paths tried on a lead's site, in order.
CONTACT_PATHS = ("", "/contact", "/contact-us", "/about", "/about-us")

# Size of the map of candidate urls: blocks, and bits in each (as Spark's bitmap functions have them).
_BLOCKS, _BLOCK_BITS = 4096, 32768


def candidate_urls(leads: DataFrame, key: str = "id") -> DataFrame:
    """(key, rank, url): the pages to look at for leads with a website and no email."""
    site = trim_space("website")
    with_scheme = F.when(site.startswith("http"), site).otherwise(F.concat(F.lit("https://"), site))
    base = F.regexp_replace(with_scheme, "/$", "")
    # The site is worked out before its paths are laid out, so once for each lead.
    wanted = leads.filter(present("website") & ~present("email")).select(key, base.alias("_base"))
    paths = wanted.select(key, "_base", F.posexplode(F.array(*[F.lit(p) for p in CONTACT_PATHS])).alias("rank", "_path"))
    return paths.select(key, F.col("rank").cast("int"), F.concat("_base", "_path").alias("url"))


def _answer(pages: DataFrame, *keep: Column) -> DataFrame:
    """``keep`` and ``answer``: the first address in ``html``, else its first mail link, else NULL."""
    read = pages.select(*keep, "html", F.get(page_emails("html"), 0).alias("_email"))
    # The HTML parser is given only pages without an address that may hold a mail link.
    unread = F.when(F.col("_email").isNull() & may_have_mailto("html"), F.col("html"))
    read = read.withColumn("html", unread).withColumn("answer", F.coalesce("_email", mailto_of("html")))
    return read.drop("html", "_email")


def pages_asked_for(site_pages: DataFrame, candidates: DataFrame) -> DataFrame:
    """The pages whose url is a candidate's, with a few others: a cheap test to run before pages are searched.

    The candidates' hashed urls are set in a map of bits, at most 4,096 blocks of 4 KB however many there are, so it can be
    sent to every task and page bodies stay where they are. No page that is asked for is lost.
    """
    place = F.pmod(F.xxhash64("url"), F.lit(_BLOCKS * _BLOCK_BITS))
    block, bit = F.bitmap_bucket_number(place).alias("_block"), F.bitmap_bit_position(place)
    blocks = candidates.groupBy(block).agg(F.bitmap_construct_agg(bit).alias("_bits"))
    byte = F.conv(F.hex(F.substring("_bits", (bit / 8).cast("int") + 1, F.lit(1))), 16, 10).cast("int")
    found = site_pages.withColumn("_block", block).join(F.broadcast(blocks), "_block")
    return found.where(F.getbit(byte, (bit % 8).cast("int")) == 1).select(*site_pages.columns)


def _fetch_time() -> Column:
    """When a page was fetched, as ``t``; one without a fetch time counts as the latest."""
    return F.coalesce(F.unix_micros(F.col("fetched_at").cast("timestamp")), F.lit((1 << 63) - 1)).alias("t")


def search_pages(site_pages: DataFrame, *keep: Column) -> DataFrame:
    """(url, t, body, answer) of every fetch, searched where it is stored; ``body`` tells different pages apart."""
    return _answer(site_pages, F.col("url"), _fetch_time(), F.xxhash64("html").alias("body"), *keep)


def latest_answers(searched: DataFrame, bodies: DataFrame) -> DataFrame:
    """(url, answer) of the latest of the ``searched`` fetches of each url; ``bodies`` (url, t, html) are read only for ties."""
    fetches = searched.groupBy("url", "t").agg(F.min("answer").alias("answer"), (F.min("body") != F.max("body")).alias("tied"))
    latest = fetches.groupBy("url").agg(F.max(F.struct("t", "answer", "tied")).alias("p")).select("url", "p.*")
    latest = stored_copy(latest, "page-answers")
    # Stored too, so that Spark knows how few there are when it plans the join with the pages.
    ties = stored_copy(latest.where("tied").select("url", "t"), "page-ties")
    tied = bodies.join(ties, ["url", "t"], "left_semi")
    smallest = _answer(tied.groupBy("url").agg(F.min(F.struct("html")).alias("p")).select("url", "p.html"), F.col("url"))
    return latest.where("NOT tied").select("url", "answer").unionByName(smallest).where("answer IS NOT NULL")


def page_answers(site_pages: DataFrame) -> DataFrame:
    """Per url, what its latest fetch answers: (url, answer), answer '' meaning "stop, none".

    The latest fetch wins (ties: the smallest html). A page answers with its first
    address, else with its first mail link; a page with neither gives no row. Pages are
    reduced to their answers where they are stored. Only different pages of one url that were
    fetched at the same, latest time are shuffled to be compared.
    """
    return latest_answers(search_pages(site_pages), site_pages.select("url", _fetch_time(), "html"))


def enrich_emails(candidates: DataFrame, answers: DataFrame, key: str = "id") -> DataFrame:
    """(key, email, found_rank) per candidate lead: the answer of its first answering page."""
    hits = candidates.join(answers, "url").groupBy(key).agg(
        F.min(F.struct(F.col("rank").alias("r"), F.col("answer").alias("a"))).alias("h")
    )
    leads = candidates.select(key).distinct()
    return leads.join(hits, key, "left").select(
        key,
        F.nullif(F.col("h.a"), F.lit("")).alias("email"),
        F.col("h.r").alias("found_rank"),
    )


def enrichment_coverage(leads: DataFrame, site_pages: DataFrame) -> DataFrame:
    """Per source: website-only leads, those with any page landed, and those enriched."""
    cands = candidate_urls(leads)
    landed = site_pages.select("url").distinct()
    with_pages = cands.join(landed, "url", "left_semi").select("id").distinct().withColumn("_landed", F.lit(True))
    found = enrich_emails(cands, page_answers(pages_asked_for(site_pages, cands)))
    per_lead = (
        leads.select("id", "source")
        .join(found, "id")
        .join(with_pages, "id", "left")
    )
    return per_lead.groupBy("source").agg(
        F.count(F.lit(1)).alias("candidates"),
        F.count_if(F.col("_landed").isNotNull()).alias("with_pages"),
        F.count_if(F.col("email").isNotNull()).alias("found"),
    ).withColumn("found_share", F.col("found") / F.col("candidates"))
