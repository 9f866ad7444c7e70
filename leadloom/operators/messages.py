"""Message templates: choice per lead, rendering and template upkeep."""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from leadloom.functions.text import present
from leadloom.operators.positions import top_ranked

TEMPLATE_COLUMNS = ("id", "channel", "category", "subject", "message", "html_message", "is_default", "created_at")

# Built-in texts used when no stored template applies. The variable parts are the
# recipient's name, city and whether the lead is a job post.
CHAT_FALLBACK = "Hello {name}{in_city}! We have an idea about {offer} for you. Open to a short chat?"
CHAT_OFFER_JOBS = "web development and automation"
CHAT_OFFER_LOCAL = "a website with online booking"
EMAIL_SUBJECT = "Quick idea for {name}"
EMAIL_BODY = (
    'Hello,\n\nI came across "{name}"{in_city} and have an idea about {offer}.\n\n'
    "Would a short call suit you?\n"
)
EMAIL_OFFER_JOBS = "web and automation development"
EMAIL_OFFER_LOCAL = "a modern website with online booking"
CHAT_RECIPIENT_SUFFIX = "@s.whatsapp.net"
JOB_SOURCE = "upwork"


def _fill(template: str, **parts: Column) -> Column:
    """Concatenate a fixed text with column values at its ``{...}`` places."""
    pieces: list[Column] = []
    rest = template
    while rest:
        start = rest.find("{")
        if start < 0:
            pieces.append(F.lit(rest))
            break
        end = rest.index("}", start)
        if start:
            pieces.append(F.lit(rest[:start]))
        pieces.append(parts[rest[start + 1 : end]])
        rest = rest[end + 1 :]
    return F.concat(*pieces)


def template_pick_hash(seed: str, id_col: str = "id") -> Column:
    """Reproducible pick value: the first 8 hex digits of md5('<seed>:<id>') as a number."""
    digest = F.md5(F.concat(F.lit(seed + ":"), F.col(id_col).cast("string")))
    return F.conv(F.substring(digest, 1, 8), 16, 10).cast("long")


def assign_templates(leads: DataFrame, templates: DataFrame, channel: str = "whatsapp", seed: str = "2026-08-31") -> DataFrame:
    """One template id per lead, uniform over its pool, reproducible from ``seed``.

    With a category the pool is that category's templates, else the generic
    (NULL-category) ones; without a category the generic ones, else all of the
    channel's. The pool is sorted by id and indexed by the seeded hash. The
    generic and whole-channel pools are scalar subqueries; the per-category pools
    are joined, and Spark broadcasts them when their measured size allows.
    """
    cands = templates.filter(F.col("channel") == F.lit(channel))
    by_category = cands.filter(F.col("category").isNotNull()).groupBy(
        F.col("category").alias("_pool_category")
    ).agg(F.array_sort(F.collect_list("id")).alias("_cat_pool"))
    generic = cands.filter(F.col("category").isNull()).agg(F.array_sort(F.collect_list("id"))).scalar()
    everything = cands.agg(F.array_sort(F.collect_list("id"))).scalar()
    generic_or_null = F.when(F.size(generic) > 0, generic)
    joined = leads.join(
        by_category, leads["category"] == F.col("_pool_category"), "left"
    )
    pool = F.when(present("category"), F.coalesce(F.col("_cat_pool"), generic_or_null)).otherwise(
        F.coalesce(generic_or_null, F.when(F.size(everything) > 0, everything))
    )
    with_pool = joined.withColumn("_pool", pool)
    pick = F.when(
        F.size("_pool") > 0,
        F.element_at(F.col("_pool"), (template_pick_hash(seed) % F.size("_pool")).cast("int") + 1),
    )
    return with_pool.withColumn("template_id", pick).drop("_pool_category", "_cat_pool", "_pool")


def chat_body(message: Column) -> Column:
    """The chat text: the template with name, city and category filled in, or the fallback."""
    name = F.when(present("name"), F.col("name")).otherwise(F.lit("there"))
    city = F.when(present("city"), F.col("city")).otherwise(F.lit(""))
    category = F.when(present("category"), F.col("category")).otherwise(F.lit(""))
    filled = F.replace(
        F.replace(F.replace(message, F.lit("{name}"), name), F.lit("{city}"), city),
        F.lit("{category}"),
        category,
    )
    offer = F.when(F.col("source") == JOB_SOURCE, F.lit(CHAT_OFFER_JOBS)).otherwise(F.lit(CHAT_OFFER_LOCAL))
    in_city = F.when(present("city"), F.concat(F.lit(" in "), F.col("city"))).otherwise(F.lit(""))
    fallback = _fill(CHAT_FALLBACK, name=name, in_city=in_city, offer=offer)
    return F.when(message.isNotNull(), filled).otherwise(fallback)


def render_chat_messages(leads: DataFrame, templates: DataFrame, seed: str = "2026-08-31") -> DataFrame:
    """id, template_id, recipient and body of a chat message for every lead with a whatsapp."""
    reachable = leads.filter(present("whatsapp"))
    assigned = assign_templates(reachable, templates, "whatsapp", seed)
    texts = templates.select(F.col("id").alias("_tid"), F.col("message").alias("_message"))
    joined = assigned.join(texts, F.col("template_id") == F.col("_tid"), "left")
    return joined.select(
        "id",
        "template_id",
        F.concat(F.col("whatsapp"), F.lit(CHAT_RECIPIENT_SUFFIX)).alias("recipient"),
        chat_body(F.col("_message")).alias("body"),
    )


def render_emails(leads: DataFrame) -> DataFrame:
    """id, recipient, subject and body of the outreach email for every lead with an email."""
    name = F.when(present("name"), F.col("name")).otherwise(F.lit("there"))
    in_city = F.when(present("city"), F.concat(F.lit(" in "), F.col("city"))).otherwise(F.lit(""))
    offer = F.when(F.col("source") == JOB_SOURCE, F.lit(EMAIL_OFFER_JOBS)).otherwise(F.lit(EMAIL_OFFER_LOCAL))
    return leads.filter(present("email")).select(
        "id",
        F.col("email").alias("recipient"),
        _fill(EMAIL_SUBJECT, name=name).alias("subject"),
        _fill(EMAIL_BODY, name=name, in_city=in_city, offer=offer).alias("body"),
    )


def list_templates(templates: DataFrame, channel: str = "whatsapp", category: str | None = None) -> DataFrame:
    """A channel's templates, defaults first, then newest; optionally one category plus generic ones."""
    rows = templates.filter(F.col("channel") == F.lit(channel))
    if category is not None and category != "":
        rows = rows.filter((F.col("category") == F.lit(category)) | F.col("category").isNull())
    order = [
        F.coalesce(F.col("is_default"), F.lit(False)).desc(),
        F.col("created_at").desc(),
        F.col("id").desc(),
    ]
    return top_ranked(rows, order, None, "rank").select("rank", *TEMPLATE_COLUMNS)


def apply_template_changes(
    templates: DataFrame,
    adds: Sequence[tuple] = (),
    set_default: Sequence[int] = (),
    deletes: Iterable[int] = (),
    added_at: str | dt.datetime = "2026-08-31 00:00:00",
) -> DataFrame:
    """Additions, then default changes in order, then deletions.

    ``adds`` are (channel, category, subject, message, html_message, is_default)
    and get ids above the largest one, in order. Making a template the default
    clears its channel's other defaults; adding a default clears nothing.
    """
    spark = templates.sparkSession
    current = templates.select(*TEMPLATE_COLUMNS)
    if adds:
        new_rows = spark.createDataFrame(
            [(i, *row) for i, row in enumerate(adds)],
            "_n int, channel string, category string, subject string, message string, "
            "html_message string, is_default boolean",
        )
        top = current.agg(F.coalesce(F.max("id"), F.lit(0)).cast("long")).scalar()
        added = new_rows.select(
            (top + F.col("_n") + 1).alias("id"),
            "channel", "category", "subject", "message", "html_message", "is_default",
            F.lit(str(added_at)).cast("timestamp_ntz").alias("created_at"),
        )
        current = current.unionByName(added)
    if set_default:
        order = spark.createDataFrame([(i, int(t)) for i, t in enumerate(set_default)], "_o int, id long")
        winners = (
            order.join(current.select("id", "channel"), "id")
            .groupBy(F.col("channel").alias("_w_channel"))
            .agg(F.max_by("id", "_o").alias("_winner"))
        )
        current = (
            current.join(F.broadcast(winners), F.col("channel") == F.col("_w_channel"), "left")
            .withColumn(
                "is_default",
                F.when(F.col("_winner").isNotNull(), F.col("id") == F.col("_winner")).otherwise(
                    F.col("is_default")
                ),
            )
            .select(*TEMPLATE_COLUMNS)
        )
    delete_ids = [int(i) for i in deletes]
    if delete_ids:
        current = current.filter(~F.col("id").isin(*delete_ids))
    return current
