"""Lead rows: field defaults, scores, the de-duplication key and search."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from leadloom.functions.phones import DEFAULT_COUNTRY_CODE, messaging_number
from leadloom.functions.text import ascii_lower, blank_to_null, digits_only, like_contains_pattern, present
from leadloom.operators.positions import top_ranked

# Fields of a raw lead, in stored order.
RAW_FIELDS = (
    "source", "category", "name", "city", "phone", "whatsapp",
    "email", "website", "job_url", "notes", "contactable",
)
# Optional text fields stored as NULL when empty.
OPTIONAL_TEXT = ("category", "city", "phone", "whatsapp", "email", "website", "job_url", "notes")

LEAD_COLUMNS = (
    "id", "source", "category", "name", "city", "phone", "whatsapp", "email", "website",
    "job_url", "notes", "status", "contactable", "priority", "follow_up_date", "score",
    "created_at", "contacted_at",
)

# Points per present contact field, and the cap of the sum.
SCORE_POINTS = (("phone", 30), ("whatsapp", 30), ("email", 20), ("website", 15), ("category", 5))
SCORE_CAP = 100

# Junk signals: free-mail domains, marker words in addresses, generic names.
FREE_MAIL_DOMAINS = ("gmail.com", "yahoo.com", "hotmail.com", "outlook.com", "aol.com")
JUNK_EMAIL_WORDS = ("test", "demo", "spam")
GENERIC_NAMES = ("test", "demo", "unknown", "n/a")


def with_phone_number(leads: DataFrame, country_code: str = DEFAULT_COUNTRY_CODE) -> DataFrame:
    """Rows with a phone, and that phone in messaging form as ``wa_number``."""
    return leads.filter(F.col("phone").isNotNull()).select(
        "id", "phone", messaging_number("phone", country_code).alias("wa_number")
    )


def apply_insert_defaults(raw: DataFrame) -> DataFrame:
    """Field defaults applied when a lead is stored.

    Optional texts turn ``''`` into NULL; ``source`` and ``name`` pass unchanged;
    nothing is trimmed. A missing priority becomes ``normal`` and a missing
    ``contactable`` true; status is always ``new``.
    """
    out = raw
    for c in OPTIONAL_TEXT:
        out = out.withColumn(c, blank_to_null(c))
    prio = F.col("priority") if "priority" in raw.columns else F.lit(None).cast("string")
    return (
        out.withColumn("priority", F.when(present(prio), prio).otherwise(F.lit("normal")))
        .withColumn("contactable", F.coalesce(F.col("contactable"), F.lit(True)))
        .withColumn("status", F.lit("new"))
    )


def lead_score() -> Column:
    """Contact-completeness score of a lead, 0 to 100."""
    total = sum((F.when(present(c), F.lit(p)).otherwise(F.lit(0)) for c, p in SCORE_POINTS), F.lit(0))
    return F.least(total, F.lit(SCORE_CAP)).cast("int")


def score_leads(leads: DataFrame) -> DataFrame:
    """Add ``score`` from which contact fields each lead carries."""
    return leads.withColumn("score", lead_score())


def spam_score() -> Column:
    """How likely a lead is junk, 0 to 100, from its email, number and name."""
    email = F.col("email")
    has_email = present(email)
    domain = F.lower(F.get(F.split(email, "@"), 1))
    email_pts = (
        F.when(domain.isin(*FREE_MAIL_DOMAINS), 10).otherwise(0)
        + F.when(email.rlike("[0-9]"), 15).otherwise(0)
        + F.when(email.contains("+"), 20).otherwise(0)
        + F.when(
            F.greatest(*[email.contains(w) for w in JUNK_EMAIL_WORDS]), 25
        ).otherwise(0)
    )
    number = F.when(present("phone"), F.col("phone")).when(present("whatsapp"), F.col("whatsapp"))
    d = digits_only(number)
    number_pts = F.when(
        number.isNotNull(),
        F.when((F.length(d) < 8) | (F.length(d) > 15), 15).otherwise(0)
        + F.when(d.rlike(r"([0-9])\1{4}"), 20).otherwise(0),
    ).otherwise(0)
    none_pts = F.when(~has_email & ~present("phone") & ~present("whatsapp"), 30).otherwise(0)
    name_pts = F.when(F.lower(F.col("name")).isin(*GENERIC_NAMES), 20).otherwise(0)
    total = F.when(has_email, email_pts).otherwise(0) + number_pts + none_pts + name_pts
    return F.least(total, F.lit(100)).cast("int")


def spam_scores(leads: DataFrame) -> DataFrame:
    """One row per lead: id and spam_score."""
    return leads.select("id", spam_score().alias("spam_score"))


def dedupe_key_columns() -> list[Column]:
    """The stored unique key: source, name, phone or '', job_url or ''."""
    return [
        F.col("source").alias("_k_source"),
        F.col("name").alias("_k_name"),
        F.coalesce(F.col("phone"), F.lit("")).alias("_k_phone"),
        F.coalesce(F.col("job_url"), F.lit("")).alias("_k_job"),
    ]


_KEY = ["_k_source", "_k_name", "_k_phone", "_k_job"]


def dedupe_insert(
    stored: DataFrame, batch: DataFrame, order_col: str = "seq", id_base: int | None = None
) -> DataFrame:
    """Judge each batch row against the stored leads and the rows before it.

    ``batch`` carries ``order_col`` (unique, orderable) and normalized lead fields.
    Returns the batch with ``outcome`` (``inserted``, ``duplicate``, ``invalid``)
    and ``id``: above every stored id and increasing with ``order_col`` for inserted
    rows, NULL otherwise: ``id_base`` (default the largest stored id) + 1 + the
    order value. Stored rows never change.

    Hot keys are safe: the earliest row of each key comes from a grouped minimum
    (combined map-side), and the join back includes the row's own order value, so
    no key's rows meet in a single task.
    """
    keyed = batch.select("*", *dedupe_key_columns())
    valid = F.col("source").isNotNull() & F.col("name").isNotNull()
    firsts = (
        keyed.filter(valid)
        .groupBy(*_KEY)
        .agg(F.min(order_col).alias("_first"))
    )
    # Distinct stored keys are combined map-side, so that a frequent one is no hot spot in the join.
    new_firsts = firsts.join(stored.select(*dedupe_key_columns()).distinct(), _KEY, "left_anti").select(
        F.col("_first").alias(order_col), F.lit(True).alias("_new")
    )
    if id_base is None:
        max_id = stored.agg(F.coalesce(F.max("id"), F.lit(0)).cast("long")).scalar()
    else:
        max_id = F.lit(int(id_base)).cast("long")
    judged = keyed.join(new_firsts, order_col, "left")
    outcome = (
        F.when(~valid, F.lit("invalid"))
        .when(F.col("_new").isNotNull(), F.lit("inserted"))
        .otherwise(F.lit("duplicate"))
    )
    return (
        judged.withColumn("outcome", outcome)
        .withColumn(
            "id",
            F.when(F.col("outcome") == "inserted", max_id + F.lit(1) + F.col(order_col).cast("long")),
        )
        .drop(*_KEY, "_new")
    )


def search_leads(
    leads: DataFrame,
    status: str | None = None,
    source: str | None = None,
    priority: str | None = None,
    search: str | None = None,
    limit: int | None = 200,
) -> DataFrame:
    """Stored leads matching the given filters, newest first, numbered from 0.

    Each given filter must match exactly. ``search`` matches name, phone or email
    as a LIKE fragment (``%`` and ``_`` are wildcards, ASCII letters fold case).
    A NULL or negative limit returns every match.
    """
    cond = F.lit(True)
    for column, value in (("status", status), ("source", source), ("priority", priority)):
        if value is not None and value != "":
            cond = cond & (F.col(column) == F.lit(value))
    if search is not None and search != "":
        pattern = like_contains_pattern(
            search.translate(str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"))
        )
        hit = F.lit(False)
        for column in ("name", "phone", "email"):
            hit = hit | F.coalesce(ascii_lower(column).like(pattern), F.lit(False))
        cond = cond & hit
    k = None if limit is None or limit < 0 else limit
    ranked = top_ranked(leads.filter(cond), [F.col("created_at").desc(), F.col("id").desc()], k, "rank")
    return ranked.select("rank", *LEAD_COLUMNS)
