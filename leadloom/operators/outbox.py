"""The outbox: what became of every planned message."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from leadloom.functions.text import present
from leadloom.operators.suppression import suppress_blacklisted


def settle_outbox(
    outbox: DataFrame, receipts: DataFrame, leads: DataFrame, accepted: DataFrame, as_of: str | dt.datetime, late_days: int = 7
) -> DataFrame:
    """(message_id, lead_id, channel, state) of every planned message before a sending round.

    ``delivered``: a successful receipt names its lead, channel and sending time. ``pending``: it was tried in the last ``late_days``
    and has no receipt yet. ``send``: its lead still waits on this channel, isn't on the opt-out list ``accepted``, and has no delivered
    or pending message; of several, the first planned. ``withdrawn``: all others. A message that was never tried is neither delivered nor pending.
    """
    answers = receipts.groupBy("lead_id", "channel", "sent_at").agg(F.max("ok").alias("_ok"))
    recent = F.col("sent_at") > F.lit(str(as_of)).cast("timestamp_ntz") - F.expr(f"INTERVAL {int(late_days)} DAYS")
    known = outbox.select("message_id", "lead_id", "channel", "sent_at").join(answers, ["lead_id", "channel", "sent_at"], "left")
    known = known.withColumn("_state", F.when(F.col("_ok"), "delivered").when(F.isnull("_ok") & recent, "pending"))

    waiting = leads.filter((F.col("contactable") == F.lit(True)) & (F.col("status") == "new"))
    waiting = suppress_blacklisted(waiting, accepted).select(F.col("id").alias("lead_id"), present("whatsapp").alias("_chat"), present("email").alias("_mail"))
    # Leads with a message on its way are left out as a whole, so the rest is one minimum for each lead.
    settled = known.where("_state IS NOT NULL").select("lead_id").distinct()
    open_messages = known.where("_state IS NULL").join(waiting.join(settled, "lead_id", "left_anti"), "lead_id")
    open_messages = open_messages.where(F.when(F.col("channel") == "whatsapp", F.col("_chat")).otherwise(F.col("_mail")))
    chosen = open_messages.groupBy("lead_id").agg(F.min("message_id").alias("message_id")).select("message_id", F.lit("send").alias("_send"))
    state = F.coalesce("_state", "_send", F.lit("withdrawn"))
    return known.join(chosen, "message_id", "left").select("message_id", "lead_id", "channel", state.alias("state"))
