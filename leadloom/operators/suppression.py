"""The opt-out list: accepting requests, suppression and audits."""

from __future__ import annotations

from collections.abc import Iterable

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from leadloom.functions.phones import DEFAULT_COUNTRY_CODE, messaging_number
from leadloom.functions.text import blank_to_null, present, trim_space
from leadloom.operators.graph import connected_components
from leadloom.operators.positions import add_position
from leadloom.session import cut_lineage


def _requests(blacklist: DataFrame) -> DataFrame:
    return blacklist.select(
        "id",
        blank_to_null("phone").alias("phone"),
        blank_to_null("email").alias("email"),
        "reason",
        "created_at",
    )


#: Requests that one task replays in order; groups with more settle in rounds.
GROUP_ROWS = 100_000


def _replay(group: pa.Table) -> pa.Table:
    """The accepted requests of one group, taken in id order."""
    phones, emails, taken = {None}, {None}, []
    for row in group.sort_by("id").to_pylist():
        if (row["phone"] is None or row["phone"] not in phones) and (row["email"] is None or row["email"] not in emails):
            phones.add(row["phone"])
            emails.add(row["email"])
            taken.append(row["id"])
    return pa.table({"id": pa.array(taken, pa.int64())})


def _settle_in_rounds(pending: DataFrame) -> DataFrame:
    """The accepted requests of groups of any size.

    A pending request that is the earliest one for each of its identifiers is certainly accepted; pending
    requests that share an identifier with it are rejected; repeat.
    """
    accepted = pending.select("id").limit(0)
    while not pending.isEmpty():
        first_phone = pending.filter(F.col("phone").isNotNull()).groupBy("phone").agg(F.min("id").alias("_pmin"))
        first_email = pending.filter(F.col("email").isNotNull()).groupBy("email").agg(F.min("id").alias("_emin"))
        ranked = pending.join(first_phone, "phone", "left").join(first_email, "email", "left")
        first = (F.col("phone").isNull() | (F.col("id") == F.col("_pmin"))) & (F.col("email").isNull() | (F.col("id") == F.col("_emin")))
        winners = cut_lineage(ranked.filter(first).select("id", "phone", "email"))
        accepted = accepted.unionByName(winners.select("id"))
        taken_phones = winners.filter(F.col("phone").isNotNull()).select("phone")
        taken_emails = winners.filter(F.col("email").isNotNull()).select("email")
        pending = cut_lineage(
            pending.join(winners.select("id"), "id", "left_anti")
            .join(taken_phones, "phone", "left_anti")
            .join(taken_emails, "email", "left_anti")
        )
    return accepted


def blacklist_add(blacklist: DataFrame, group_rows: int = GROUP_ROWS) -> DataFrame:
    """Accept opt-out requests in id order, each phone and each email at most once.

    A request is rejected when an earlier *accepted* request holds its phone or its
    email; a rejected request blocks nothing. One pass over the table cannot decide this (for
    (p1,e1), (p1,e2), (p2,e2) the third is accepted only because the second was
    rejected). But requests only matter to those that they reach over shared phones and emails. A request that shares
    nothing is accepted; each group of connected ones is replayed in order by one task. Groups of more than
    ``group_rows`` are too large for that and settle in rounds.

    Returns every request with ``accepted`` and its phone and email ('' as NULL).
    """
    requests = cut_lineage(_requests(blacklist))
    links = None
    for field in ("phone", "email"):
        present_ones = requests.filter(F.col(field).isNotNull())
        first = present_ones.groupBy(field).agg(F.min("id").alias("first"), F.count("*").alias("n")).where("n > 1")
        shared = present_ones.join(first, field).where("id <> first").select("id", "first")
        links = shared if links is None else links.unionByName(shared)
    groups = connected_components(cut_lineage(links), "id", "first")
    grouped = cut_lineage(requests.select("id", "phone", "email").join(groups, F.col("id") == F.col("node")).drop("node"))
    large = grouped.groupBy("component").count().where(F.col("count") > group_rows).select("component")
    small = grouped.join(large, "component", "left_anti")
    accepted = small.groupBy("component").applyInArrow(_replay, "id long")
    accepted = accepted.unionByName(_settle_in_rounds(grouped.join(large, "component", "left_semi").select("id", "phone", "email")))
    judged = grouped.select("id").join(accepted.withColumn("_taken", F.lit(True)), "id", "left").select("id", F.coalesce("_taken", F.lit(False)).alias("_taken"))
    # A request without a group shares nothing.
    return requests.join(judged, "id", "left").select("id", F.coalesce("_taken", F.lit(True)).alias("accepted"), "phone", "email", "reason", "created_at")


def accepted_entries(blacklist: DataFrame) -> DataFrame:
    """The stored opt-out list: accepted requests with id, phone, email, reason, created_at."""
    return blacklist_add(blacklist).filter("accepted").drop("accepted")


def suppress_blacklisted(leads: DataFrame, accepted: DataFrame, match_email: bool = True) -> DataFrame:
    """Leads not on the list: whatsapp differs from every listed phone and, if asked,
    email from every listed email. Exact comparison; NULL never matches.

    Written as two anti-joins, which plan as hash joins; one anti-join with an OR
    condition would plan as a nested loop.
    """
    phones = accepted.filter(F.col("phone").isNotNull()).select(F.col("phone").alias("_bl")).distinct()
    kept = leads.join(phones, leads["whatsapp"] == phones["_bl"], "left_anti")
    if match_email:
        emails = accepted.filter(F.col("email").isNotNull()).select(F.col("email").alias("_bl")).distinct()
        kept = kept.join(emails, kept["email"] == emails["_bl"], "left_anti")
    return kept


def list_blacklist(accepted: DataFrame) -> DataFrame:
    """The list newest first, numbered from 0."""
    ranked = add_position(accepted, [F.col("created_at").desc(), F.col("id").desc()], "rank")
    return ranked.select(F.col("rank").cast("int"), "id", "phone", "email", "reason", "created_at")


def blacklist_remove(accepted: DataFrame, ids: DataFrame | Iterable[int]) -> DataFrame:
    """The list without the given entry ids. Blocked requests stay rejected."""
    if not isinstance(ids, DataFrame):
        ids = accepted.sparkSession.createDataFrame([(int(i),) for i in ids], "id long")
    return accepted.join(ids.select("id").distinct(), "id", "left_anti")


def merge_optouts(stored: DataFrame, requests: DataFrame, remove_ids: DataFrame | Iterable[int] = ()) -> DataFrame:
    """The stored list without the entries ``remove_ids``, and with new requests merged in, in id order.

    Only the new requests are judged: those that an entry of the list blocks leave first, and the rest
    settle among themselves. Requests that the list holds already are passed over, so a replay adds nothing.
    """
    kept = blacklist_remove(stored, remove_ids)
    fresh = _requests(requests).join(stored.select("id"), "id", "left_anti")
    for field in ("phone", "email"):
        fresh = fresh.join(kept.select(field).filter(F.col(field).isNotNull()), field, "left_anti")
    return kept.unionByName(accepted_entries(fresh))


def optout_misses(
    leads: DataFrame, accepted: DataFrame, country_code: str = DEFAULT_COUNTRY_CODE
) -> DataFrame:
    """Leads an opt-out would cover if listed phones were normalized, that exact matching misses."""
    listed = accepted.filter(F.col("phone").isNotNull()).select(
        F.col("id").alias("blacklist_id"),
        F.col("phone").alias("listed_phone"),
        messaging_number("phone", country_code).alias("_n"),
    )
    exact = listed.select(F.col("listed_phone").alias("whatsapp")).distinct()
    candidates = leads.filter(present("whatsapp")).select("id", "whatsapp").join(exact, "whatsapp", "left_anti")
    return candidates.join(
        listed.filter(F.col("_n").isNotNull()), candidates["whatsapp"] == listed["_n"]
    ).select("id", "blacklist_id", "whatsapp", "listed_phone")


def sends_after_optout(
    sends: DataFrame, leads: DataFrame, requests: DataFrame, country_code: str = DEFAULT_COUNTRY_CODE
) -> DataFrame:
    """Sends to leads that had asked before to be left alone, each with the earliest such request.

    ``sends`` has ``lead_id, channel, sent_at``. Every request counts, accepted or not. It covers a lead by
    phone (as stored or in messaging form) or by email (case and edge space don't matter), on both channels.
    The requests are reduced to the earliest of each phone and email before they meet the leads.
    """
    asked = requests.filter(F.col("created_at").isNotNull())
    first = F.min(F.struct(F.col("created_at").alias("at"), F.col("id").alias("request")))
    numbers = F.explode(F.array("phone", messaging_number("phone", country_code)))
    phones = asked.select("id", "created_at", numbers.alias("_phone")).filter(present("_phone")).groupBy("_phone").agg(first.alias("_by_phone"))
    address = F.lower(trim_space("email"))
    emails = asked.withColumn("_email", address).filter(present("_email")).groupBy("_email").agg(first.alias("_by_email"))
    covered = (
        leads.select("id", F.col("whatsapp").alias("_phone"), address.alias("_email"))
        .join(phones, "_phone", "left")
        .join(emails, "_email", "left")
        .groupBy(F.col("id").alias("lead_id"))
        .agg(F.min(F.least("_by_phone", "_by_email")).alias("first"))
    )
    late = sends.join(covered, "lead_id").filter(F.col("first.at") < F.col("sent_at"))
    return late.select("lead_id", "channel", "sent_at", F.col("first.request").alias("request_id"), F.col("first.at").alias("requested_at"))
