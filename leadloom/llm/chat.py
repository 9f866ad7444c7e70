"""Write conversations as training windows with a loss mask, and read them back.

Running sums of turn tokens cut a conversation into turn-aligned spans. Each window holds the system turn,
a little of what came before, at least the question of an answer, and turns of its span; the loss mask covers the
assistant texts of the latter only, so that each is learned once. Text that looks like a turn marker is escaped, reversibly.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from leadloom.llm.text_columns import word_count

OPEN, CLOSE = "<turn ", "</turn>"
#: Tokens that the markers of a turn count for.
MARKER_TOKENS = 4
#: Turn numbers summed up in one window group.
_GROUP_TURNS = 1000

WINDOW_SCHEMA = "conv_id long, span long, part long, text string, n_repeated int, loss array<struct<start:int,end:int>>"
DIGEST_SCHEMA = "conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long, n_windows long"


def escape(text: str) -> str:
    """Put a backslash into whatever could be read as a marker: ``</turn>`` becomes ``<\\/turn>``."""
    return re.sub(r"<(?=\\*/?turn)", r"<\\", text)


def unescape(text: str) -> str:
    return re.sub(r"<\\(?=\\*/?turn)", "<", text)


def render(turns: list[tuple[str, str, bool]]) -> tuple[str, list[tuple[int, int]]]:
    """The text of a window and the spans under its loss mask, from (role, text, repeated) turns."""
    parts, loss, at = [], [], 0
    for role, text, repeated in turns:
        head, body = f"{OPEN}{len(role)}:{escape(role)}>", escape(text)
        if role == "assistant" and not repeated:
            loss.append((at + len(head), at + len(head) + len(body)))
        parts += [head, body, CLOSE]
        at += len(head) + len(body) + len(CLOSE)
    return "".join(parts), loss


def parse(window: str) -> list[tuple[str, str]]:
    """The (role, text) turns of a window's text."""
    turns, at = [], 0
    while at < len(window):
        colon = window.index(":", at)
        end = window.index(CLOSE, colon)
        plain, n = unescape(window[colon + 1 : end]), int(window[at + len(OPEN) : colon])
        turns.append((plain[:n], plain[n + 1 :]))
        at = end + len(CLOSE)
    return turns


def chat_windows(turns: DataFrame, budget: int = 2048) -> DataFrame:
    """Training windows of ``conv_id, turn, role, text`` rows, with ``span, part`` giving their order.

    ``text`` is the window, ``n_repeated`` says how many of its first turns repeat earlier ones, and
    ``loss`` has the character spans to learn. A span starts every half ``budget`` of tokens; it has more than one
    window only if a long turn doesn't fit beside the others. Every window after the first repeats the system turn
    and the latest turns, up to an eighth of the budget, and the turn just before it even if that is longer. That turn
    is left out only if the budget can't hold it together with the one to learn. No text is cut, so a window exceeds
    the budget where its only turn does, or where the system turn takes more than half of it.

    Null roles and texts are empty; rows of one turn are ordered by role and text, and repeated rows
    are turns of their own. A null turn comes first. Rows without ``conv_id`` form one conversation.
    Other columns are ignored.
    """
    stride, history = budget // 2, budget // 8
    rows = turns.select(
        "conv_id",
        "turn",
        F.coalesce("role", F.lit("")).alias("role"),
        F.coalesce("text", F.lit("")).alias("text"),
        F.floor(F.col("turn") / _GROUP_TURNS).alias("group"),
    )
    rows = rows.withColumn("tokens", word_count(F.col("text")) + MARKER_TOKENS)
    # Sums within groups of turns, then over the groups: a long conversation is not one task's work.
    inside = Window.partitionBy("conv_id", "group").orderBy("turn", "role", "text").rowsBetween(Window.unboundedPreceding, -1)
    before = Window.partitionBy("conv_id").orderBy("group").rowsBetween(Window.unboundedPreceding, -1)
    groups = rows.groupBy("conv_id", "group").agg(F.sum("tokens").alias("sum"))
    groups = groups.select(F.col("conv_id").alias("_c"), F.col("group").alias("_g"), F.coalesce(F.sum("sum").over(before), F.lit(0)).alias("earlier"))
    rows = rows.withColumn("within", F.coalesce(F.sum("tokens").over(inside), F.lit(0)))
    rows = rows.join(groups, F.col("conv_id").eqNullSafe(F.col("_c")) & F.col("group").eqNullSafe(F.col("_g")))
    rows = rows.withColumn("start", F.col("earlier") + F.col("within"))
    rows = rows.withColumns({"span": F.floor(F.col("start") / stride), "system": (F.col("start") == 0) & (F.col("role") == "system")})

    # The next turn starts where this one ends, which may be several spans later.
    after = F.floor((F.col("start") + F.col("tokens")) / stride)
    later = F.when(after > F.col("span"), after).when(F.col("start") >= (F.col("span") + 1) * stride - history, F.col("span") + 1)
    places = F.array_compact(F.array("span", F.when(~F.col("system"), later)))
    placed = rows.select("conv_id", "start", "tokens", "role", "text", "system", F.posexplode(places).alias("repeated", "place"))
    turn = F.struct("start", "tokens", "role", "text", "system", (F.col("repeated") > 0).alias("repeated"))
    spans = placed.groupBy("conv_id", F.col("place").alias("span")).agg(F.sort_array(F.collect_list(turn)).alias("turns"), F.min("repeated").alias("repeated"))
    system = rows.where("system").select(F.col("conv_id").alias("_c"), F.col("text").alias("system_text"), F.col("tokens").alias("system_tokens"))
    spans = spans.where("repeated = 0").join(system, F.col("conv_id").eqNullSafe(F.col("_c")), "left")
    spans = spans.select("conv_id", "span", "turns", "system_text", F.coalesce("system_tokens", F.lit(0)).alias("system_tokens"))

    def write(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            out = []
            for i, row in enumerate(batch.itertuples(index=False)):
                room = max(budget - row.system_tokens, budget // 2)
                for part, (first, own, end) in enumerate(_cut_span(row.turns, room, history)):
                    shown = [(t["role"], t["text"], at < own) for at, t in enumerate(row.turns[first:end], first)]
                    if row.system_text is not None and not row.turns[first]["system"]:
                        shown.insert(0, ("system", row.system_text, True))
                    text, loss = render(shown)
                    out.append((i, part, text, sum(t[2] for t in shown), [{"start": a, "end": b} for a, b in loss]))
            found = pd.DataFrame(out, columns=["row", "part", "text", "n_repeated", "loss"])
            of = batch[["conv_id", "span"]].iloc[found.pop("row").to_numpy(dtype=int)].reset_index(drop=True)
            yield pd.concat([of, found], axis=1)

    return spans.mapInPandas(write, WINDOW_SCHEMA)


def _cut_span(turns: list[dict], room: int, history: int) -> Iterator[tuple[int, int, int]]:
    """The windows of a span as places in ``turns``: first turn shown, first turn to learn, and end."""
    tokens = [0 if t["system"] else t["tokens"] for t in turns]
    own = sum(t["repeated"] for t in turns)
    while own < len(turns):
        first, size = own, tokens[own]
        while first and not turns[first - 1]["system"]:
            more = size + tokens[first - 1]
            if more > room or (first < own and more - tokens[own] > history):
                break
            first, size = first - 1, more
        end = own + 1
        # Every window repeats the system turn, so that alone needs none.
        while end < len(turns) and (not size or size + tokens[end] <= room):
            size += tokens[end]
            end += 1
        yield first, own, end
        own = end


def digest_windows(windows: DataFrame) -> DataFrame:
    """Read windows back: what each conversation says and what is learned of it, as digests.

    A digest needs the turns in order, so the windows of a conversation pass one task, one at a time.
    """
    placed = windows.repartition("conv_id").sortWithinPartitions("conv_id", "span", "part")
    return placed.mapInPandas(_digest, DIGEST_SCHEMA)


def _digest(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    columns = [c.split()[0] for c in DIGEST_SCHEMA.split(", ")]
    now, state = object(), None

    def close(conv_id: object, s: list) -> tuple:
        return conv_id, s[0], s[1].hexdigest(), s[2], s[3].hexdigest(), s[4], s[5]

    for batch in batches:
        done = []
        for row in batch.itertuples(index=False):
            conv_id = None if pd.isna(row.conv_id) else int(row.conv_id)
            if state is None or conv_id != now:
                if state is not None:
                    done.append(close(now, state))
                now, state = conv_id, [0, hashlib.sha256(), 0, hashlib.sha256(), 0, 0]
            for role, text in parse(row.text)[row.n_repeated :]:
                state[0] += 1
                state[1].update(f"{role}\n{text}\n".encode())
            for span in row.loss:
                learned = unescape(row.text[span["start"] : span["end"]])
                state[2] += len(learned)
                state[3].update(learned.encode())
            state[4] += len(row.text)
            state[5] += 1
        yield pd.DataFrame(done, columns=columns).astype({"conv_id": "Int64"})
    if state is not None:
        yield pd.DataFrame([close(now, state)], columns=columns).astype({"conv_id": "Int64"})
