"""Deeper analyses of the lead table: identities, near copies, sketches and models."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from leadloom.functions.phones import messaging_number
from leadloom.functions.text import collapse_space, present, trim_space
from leadloom.operators.graph import connected_components
from leadloom.operators.positions import add_position
from leadloom.session import cut_lineage

MIN_NUMBER_DIGITS = 8


def lead_number():
    """A lead's messaging number: its whatsapp, else its phone in messaging form."""
    return F.when(present("whatsapp"), F.col("whatsapp")).otherwise(messaging_number("phone"))


def website_host():
    """Lower-cased host of the website: no scheme, no ``www.``, cut at / ? # or :."""
    site = F.lower(trim_space("website"))
    no_scheme = F.regexp_replace(site, "^https?://", "")
    no_www = F.regexp_replace(no_scheme, r"^www\.", "")
    return F.nullif(F.regexp_extract(no_www, "^([^/?#:]*)", 1), F.lit(""))


def contact_keys(leads: DataFrame) -> DataFrame:
    """(id, kind, key) for every identifying key of a lead: number, email and host."""
    number = lead_number()
    email = F.lower(trim_space("email"))
    keys = F.array(
        F.struct(F.lit("number").alias("kind"),
                 F.when(F.length(F.regexp_replace(number, "[^0-9]", "")) >= MIN_NUMBER_DIGITS, number).alias("key")),
        F.struct(F.lit("email").alias("kind"), F.when(email.contains("@"), email).alias("key")),
        F.struct(F.lit("host").alias("kind"), website_host().alias("key")),
    )
    return leads.select("id", F.explode(keys).alias("k")).select("id", "k.kind", "k.key").filter(
        F.col("key").isNotNull()
    )


def contact_identity_clusters(leads: DataFrame) -> DataFrame:
    """(id, cluster_id, cluster_size): connected components of leads sharing a key.

    Every lead is linked to the smallest id that holds each of its keys, so a key shared
    by a third of all leads gives one link per lead, not one per pair.
    """
    keys = contact_keys(leads).distinct()
    first = keys.groupBy("kind", "key").agg(F.min("id").alias("first"))
    links = cut_lineage(keys.join(first, ["kind", "key"]).select("id", "first").filter("id <> first").distinct())
    labels = connected_components(links, "id", "first").select(F.col("node").alias("id"), F.col("component").alias("label"))
    all_ids = leads.select("id").distinct()
    assigned = all_ids.join(labels, "id", "left").select(
        "id", F.coalesce(F.col("label"), F.col("id")).alias("cluster_id")
    )
    sizes = assigned.groupBy("cluster_id").agg(F.count(F.lit(1)).alias("cluster_size"))
    return assigned.join(sizes, "cluster_id").select("id", "cluster_id", "cluster_size")


def name_grams(norm: str) -> Column:
    """The set of 3-character pieces of a normalized name; a shorter name is its own only piece."""
    n = F.length(norm)
    pieces = F.transform(F.sequence(F.lit(1), n - 2), lambda i: F.substring(F.col(norm), i, 3))
    return F.when(n < 3, F.array(norm)).otherwise(F.array_distinct(pieces))


def similar_sets(sets: DataFrame, threshold: float) -> DataFrame:
    """(name_a, name_b, similarity) for sets of one city with a Jaccard similarity of at least ``threshold``.

    ``sets`` has ``name, city, ranks, bits``: a number of its own, the members as sorted numbers, the rarest first, and
    a long in which every member has set one bit. Two
    similar sets share one of the first |A| - ceil(t |A|) + 1 members of each, so sets meet only through those. A pair
    is compared where it meets first and nowhere else: no pairs are exchanged between tasks, only sets are.
    """
    size = F.size("ranks")
    prefix_len = size - F.ceil(size * F.lit(threshold) - F.lit(1e-9)) + 1
    keys = sets.select("city", "name", "ranks", "bits", F.posexplode(F.slice("ranks", 1, prefix_len)).alias("i", "g"))
    # A fixed number of parts: the sets are few beside their pairs, so parts merged by size would leave tasks idle.
    parts = int(sets.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    keys = keys.repartition(parts, "city", "g")
    a, b = (keys.select("city", "g", *[F.col(c).alias(f"{c}_{side}") for c in ("name", "ranks", "bits", "i")]) for side in "ab")
    size_a, size_b = F.size("ranks_a"), F.size("ranks_b")
    # Length filter, and the positional filter: at the first shared member, the overlap can be at most 1 plus the
    # members left after it in either set. Each bit that differs stands for a member that only one of the sets has.
    needed = F.ceil((size_a + size_b) * F.lit(threshold / (1 + threshold)) - F.lit(1e-9))
    reachable = F.least(size_a - F.col("i_a"), size_b - F.col("i_b"))
    met = a.join(b.hint("merge"), ["city", "g"]).where(
        (F.col("name_a") < F.col("name_b"))
        & (size_a >= size_b * F.lit(threshold) - F.lit(1e-9))
        & (size_b >= size_a * F.lit(threshold) - F.lit(1e-9))
        & (reachable >= needed)
        & (F.bit_count(F.col("bits_a").bitwiseXOR(F.col("bits_b"))) <= size_a + size_b - needed * 2)
    )
    # Exploding an array of one keeps the intersection from being computed anew for each use.
    shared = F.explode(F.array(F.array_intersect("ranks_a", "ranks_b"))).alias("shared")
    compared = met.select("name_a", "name_b", "g", (size_a + size_b).alias("n"), shared).where(F.get("shared", 0) == F.col("g"))
    inter = F.size("shared")
    return compared.select("name_a", "name_b", (inter / (F.col("n") - inter)).alias("similarity")).where(
        F.col("similarity") >= F.lit(threshold) - F.lit(1e-12))


def near_duplicate_names(leads: DataFrame, threshold: float = 0.7) -> DataFrame:
    """(id_a, id_b, similarity): leads of one city whose names are near copies.

    Every distinct name of a city is compared once, exactly, by its set of 3-character pieces; similar names are
    then expanded to the leads holding each. Identical names are never paired.
    """
    norm = collapse_space(F.lower(F.col("name")))
    named = cut_lineage(leads.where("city IS NOT NULL").select("id", "city", norm.alias("norm")).where("norm <> ''"))
    # Numbers stand for names and pieces from here on; they are stored, so that they stay the same.
    names = cut_lineage(named.select("city", "norm").distinct().withColumn("name", F.monotonically_increasing_id()))
    pieces = names.select("city", "name", F.explode(name_grams("norm")).alias("gram"))
    rarest_first = [F.col("f"), F.col("gram")]
    ranks = add_position(pieces.groupBy("gram").agg(F.count("*").alias("f")), rarest_first, "rank").select("gram", "rank")
    bits = F.bit_or(F.expr("shiftleft(1L, CAST(rank % 64 AS INT))")).alias("bits")
    sets = pieces.join(ranks, "gram").groupBy("name", "city").agg(F.sort_array(F.collect_list("rank")).alias("ranks"), bits)
    similar = cut_lineage(similar_sets(sets, threshold))
    ids = named.join(names, ["city", "norm"])
    left, right = (ids.select(F.col("id").alias(f"i{side}"), F.col("name").alias(f"name_{side}")) for side in "ab")
    return similar.join(left, "name_a").join(right, "name_b").select(
        F.least("ia", "ib").alias("id_a"), F.greatest("ia", "ib").alias("id_b"), "similarity"
    )


def approx_distinct_contacts_by_city(leads: DataFrame, lg_k: int = 14) -> DataFrame:
    """(city, distinct_numbers): a mergeable HyperLogLog estimate of distinct whatsapp values.

    The sketch keeps exact coupons at small counts, so small cities are exact;
    large ones stay within a fraction of a percent.
    """
    return (
        leads.filter(F.col("city").isNotNull() & present("whatsapp"))
        .groupBy("city")
        .agg(F.hll_sketch_agg("whatsapp", lg_k).alias("_s"))
        .select("city", F.round(F.hll_sketch_estimate("_s")).cast("double").alias("distinct_numbers"))
    )


def frequent_email_domains(leads: DataFrame, min_share: float = 0.01) -> DataFrame:
    """(domain, share): email domains with at least ``min_share`` of all counted emails."""
    emails = leads.filter(present("email") & F.col("email").contains("@"))
    domain = F.lower(trim_space(F.substring_index(F.col("email"), "@", -1)))
    counts = emails.groupBy(domain.alias("domain")).agg(F.count(F.lit(1)).alias("_n"))
    total = emails.agg(F.count(F.lit(1))).scalar()
    return counts.select("domain", (F.col("_n") / total).alias("share")).filter(F.col("share") >= min_share)


def contact_latency_quantiles(leads: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Per source: count and the 50th, 90th and 99th percentile hours to first contact."""
    micros = F.unix_micros(F.col("contacted_at").cast("timestamp")) - F.unix_micros(F.col("created_at").cast("timestamp"))
    wait = micros / F.lit(3_600_000_000.0)
    timed = leads.filter(F.col("contacted_at").isNotNull() & (F.col("contacted_at") >= F.col("created_at")))
    q = F.percentile_approx(wait, [0.5, 0.9, 0.99], accuracy)
    return timed.groupBy("source").agg(F.count(F.lit(1)).alias("n"), q.alias("_q")).select(
        "source", "n", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p90"), F.col("_q")[2].alias("p99")
    )


def channel_delivery_rates(receipts: DataFrame) -> DataFrame:
    """Per UTC day and channel: attempts, successes, failures and success rate."""
    once = receipts.select("lead_id", "channel", "sent_at", "ok").distinct()
    return (
        once.groupBy(F.to_date("sent_at").alias("day"), "channel")
        .agg(
            F.count(F.lit(1)).alias("attempts"),
            F.count_if(F.col("ok")).alias("successes"),
            F.count_if(~F.col("ok")).alias("failures"),
        )
        .withColumn("success_rate", F.col("successes") / F.col("attempts"))
    )


def source_overlap(leads: DataFrame) -> DataFrame:
    """(source_a, source_b, shared): numbers held by leads of both sources.

    Per number, the distinct sources are collected (bounded by the number of
    sources), and each number contributes one count to each pair of them.
    """
    number = lead_number()
    numbered = leads.select("source", number.alias("number")).filter(
        F.col("number").isNotNull() & (F.length(F.regexp_replace("number", "[^0-9]", "")) >= MIN_NUMBER_DIGITS)
    )
    per_number = numbered.groupBy("number").agg(F.array_sort(F.collect_set("source")).alias("s"))
    n = F.size("s")
    pairs = per_number.filter(n > 1).select(
        F.explode(
            F.flatten(
                F.transform(
                    F.sequence(F.lit(0), n - 2),
                    lambda i: F.transform(
                        F.sequence(i + 1, n - 1), lambda j: F.struct(F.col("s")[i].alias("a"), F.col("s")[j].alias("b"))
                    ),
                )
            )
        ).alias("p")
    )
    return pairs.groupBy(F.col("p.a").alias("source_a"), F.col("p.b").alias("source_b")).agg(
        F.count(F.lit(1)).alias("shared")
    )
