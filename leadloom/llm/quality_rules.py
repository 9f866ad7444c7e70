"""Quality rules for documents: fixed base rules and a decision list learned from labelled ones.

The list is learned by sequential covering: a rule is a conjunction of thresholds on measures of the
text, grown on two thirds of the labelled documents by information gain, pruned on the rest, and kept
if it is precise there; the documents it covers are set aside before the next rule is grown. The result is
one Spark conditional expression. Text is measured with built-in functions only, and the learner
sees nothing but counts per measure and bin.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from leadloom.llm.text_columns import WHITE_SPACE, count_characters, word_count, words
from leadloom.session import cut_lineage

SYMBOLS = "#*$%&|<>"
MIN_WORDS = 50
MAX_REPEATED_PERCENT = 50

#: Measures that thresholds may use; all are shares or means, so that they suit any length.
FEATURES = {
    "word_length": "try_divide(word_chars, n_words)",
    "symbols": "try_divide(n_symbols, n_words)",
    "repeated_lines": "try_divide(n_dup_lines, n_lines)",
    "repeated_words": "try_divide(n_repeat_words, n_words)",
    "capitals": "try_divide(n_capitals, word_chars)",
    "exclamations": "try_divide(n_exclamations, n_words)",
}
BINS = 24


def _repeated_window_words(tokens: Column, bits: Column) -> Column:
    """Words covered by a 3-word window that occurs at least twice in the array ``tokens``.

    Each window is one number: the hash of its words above, its place in the lowest ``bits``. Once
    sorted, equal windows are neighbours. The places of the repeated ones, in order, then cover three words
    each, less the overlap with the next.
    """
    places = F.sequence(F.lit(0), F.size(tokens) - 3)
    windows = F.transform(places, lambda i: F.call_function("shiftleft", F.xxhash64(F.get(tokens, i), F.get(tokens, i + 1), F.get(tokens, i + 2)), bits).bitwiseOR(i))

    def same(x: Column, y: Column) -> Column:
        return F.call_function("shiftright", x.bitwiseXOR(y), bits) == 0

    def repeated(x: Column, n: Column, ordered: Column) -> Column:
        return F.coalesce(same(x, F.get(ordered, n + 1)), F.lit(False)) | F.coalesce(same(x, F.get(ordered, n - 1)), F.lit(False))

    def starts(ordered: Column) -> Column:
        found = F.filter(ordered, lambda x, n: repeated(x, n, ordered))
        return F.sort_array(F.transform(found, lambda x: x.bitwiseAND(F.call_function("shiftleft", F.lit(1).cast("long"), bits) - 1)))

    # A transform over a single element names the sorted array, so that it is made once.
    found = F.get(F.transform(F.array(F.sort_array(windows)), starts), 0)
    none = F.struct(F.lit(0).cast("long").alias("sum"), F.lit(-3).cast("long").alias("last"))
    covered = F.aggregate(found, none, lambda a, i: F.struct((a["sum"] + F.least(F.lit(3), i - a["last"])).alias("sum"), i.alias("last")), lambda a: a["sum"])
    return F.when(F.size(tokens) < 4, F.lit(0)).otherwise(covered)


def measure_texts(docs: DataFrame) -> DataFrame:
    """Add the measures of ``text`` to each row: ``n_words, word_chars, n_symbols, n_dup_lines,
    n_repeat_words`` and those that only the learned rules use. All are 0 for a null or blank text."""
    text = F.coalesce(F.col("text"), F.lit(""))
    lines = F.filter(F.split(text, "\n"), lambda line: F.btrim(line, F.lit(WHITE_SPACE)) != "")
    split = docs.withColumns({"_words": words(text), "_lines": lines}).withColumn("_bits", F.length(F.bin(F.size("_words"))))
    measures = F.struct(
        F.size("_words").cast("long").alias("n_words"),
        F.length(F.array_join("_words", "")).cast("long").alias("word_chars"),
        count_characters(text, SYMBOLS).alias("n_symbols"),
        (F.size("_lines") - F.size(F.array_distinct("_lines"))).cast("long").alias("n_dup_lines"),
        _repeated_window_words(F.col("_words"), F.col("_bits")).cast("long").alias("n_repeat_words"),
        F.size("_lines").cast("long").alias("n_lines"),
        count_characters(text, "A-Z").alias("n_capitals"),
        count_characters(text, "!").alias("n_exclamations"),
    )
    # As a generated row, the measures are computed once, however often later filters and rules use them.
    measured = split.select("*", F.explode(F.array(measures)).alias("_measures"))
    return measured.select(*docs.columns, "_measures.*")


def base_failed() -> Column:
    """Too short, or mostly repeated phrases."""
    return (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_REPEATED_PERCENT * F.col("n_words"))


@dataclass(frozen=True)
class Condition:
    feature: str
    above: bool
    threshold: float

    def column(self) -> Column:
        value = F.coalesce(F.expr(FEATURES[self.feature]), F.lit(0.0))
        return value > self.threshold if self.above else value <= self.threshold


Rule = tuple[Condition, ...]


def matches(rule: Rule) -> Column:
    out = F.lit(True)
    for condition in rule:
        out = out & condition.column()
    return out


def rejected_by(rules: list[Rule]) -> Column:
    """The decision list as one expression: the number of the first rule that matches, null if none does."""
    out = F.lit(None).cast("int")
    for n, rule in reversed(list(enumerate(rules, 1))):
        out = F.when(matches(rule), F.lit(n)).otherwise(out)
    return out


def _gain(bad: int, good: int, bad_before: int, good_before: int) -> float:
    if not bad:
        return 0.0
    return bad * (math.log2(bad / (bad + good)) - math.log2(bad_before / (bad_before + good_before)))


def _best_condition(rows: DataFrame, cuts: dict[str, list[float]], bad: int, good: int) -> tuple[float, Condition | None]:
    """The threshold with the highest gain, from counts per measure and bin (a few hundred rows)."""

    def bin_of(feature: str) -> Column:
        value = F.coalesce(F.expr(FEATURES[feature]), F.lit(0.0))
        return F.size(F.filter(F.array(*map(F.lit, cuts[feature])), lambda cut: value > cut))

    bins = [F.struct(F.lit(f).alias("feature"), bin_of(f).alias("bin")) for f in cuts]
    counts = rows.select("bad", F.explode(F.array(*bins)).alias("b")).groupBy("b.feature", "b.bin").agg(F.sum("bad").alias("bad"), F.sum(1 - F.col("bad")).alias("good"))
    found = {(r["feature"], r["bin"]): (r["bad"], r["good"]) for r in counts.collect()}
    best: tuple[float, Condition | None] = (0.0, None)
    for feature, values in cuts.items():
        low_bad = low_good = 0
        for n, threshold in enumerate(values):
            b, g = found.get((feature, n), (0, 0))
            low_bad, low_good = low_bad + b, low_good + g
            for above, x, y in ((False, low_bad, low_good), (True, bad - low_bad, good - low_good)):
                gain = _gain(x, y, bad, good)
                if gain > best[0] + 1e-9:
                    best = gain, Condition(feature, above, threshold)
    return best


def learn_rules(measured: DataFrame, labels: DataFrame, max_rules: int = 8, max_conditions: int = 3, precision: float = 0.95, least: int = 5) -> list[Rule]:
    """Learn rules that reject documents of quality 0, from all labelled documents that pass the base rules.

    ``measured`` is the result of :func:`measure_texts`; ``labels`` has ``doc_id`` and ``quality`` (rows
    with a null are left out). A rule must cover ``least`` bad documents and reach ``precision`` on the
    documents kept aside for pruning, else learning ends. Without labels of both kinds there are no rules.
    """
    known = labels.where("quality IS NOT NULL AND doc_id IS NOT NULL").groupBy("doc_id").agg(F.min("quality").alias("quality"))
    columns = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_lines", "n_capitals", "n_exclamations"]
    rows = measured.select("doc_id", *columns).join(known, "doc_id").where(~base_failed())
    rows = rows.select(*columns, (F.col("quality") == 0).cast("int").alias("bad"), (F.pmod(F.xxhash64("doc_id"), F.lit(3)) == 0).alias("aside"))
    rows = cut_lineage(rows)
    grid = [n / (BINS + 1) for n in range(1, BINS + 1)]
    spread = [F.percentile_approx(F.when(F.col("bad") == b, F.expr(e)), grid).alias(f"{f}_{b}") for f, e in FEATURES.items() for b in (0, 1)]
    found = rows.agg(*spread).first().asDict()
    cuts = {f: sorted({*(found[f"{f}_0"] or []), *(found[f"{f}_1"] or [])}) for f in FEATURES}
    cuts = {f: c for f, c in cuts.items() if c}

    rules: list[Rule] = []
    left = rows
    while cuts and len(rules) < max_rules:
        counts = left.where("NOT aside").agg(F.coalesce(F.sum("bad"), F.lit(0)), F.count("*")).first()
        bad, good = counts[0], counts[1] - counts[0]
        rule: Rule = ()
        while bad and good and len(rule) < max_conditions:
            _, condition = _best_condition(left.where(~F.col("aside") & matches(rule)), cuts, bad, good)
            if condition is None:
                break
            rule += (condition,)
            counts = left.where(~F.col("aside") & matches(rule)).agg(F.sum("bad"), F.count("*")).first()
            bad, good = counts[0], counts[1] - counts[0]
        if not rule:
            break
        prefixes = [rule[:n] for n in range(1, len(rule) + 1)]
        sums = [F.struct(F.coalesce(F.sum(F.when(matches(p), F.col("bad"))), F.lit(0)).alias("bad"), F.count(F.when(matches(p), 1)).alias("all")) for p in prefixes]
        scores = left.where("aside").agg(*sums).first()
        ranked = [((s["bad"] + 1) / (s["all"] + 2), -len(p), s, p) for s, p in zip(scores, prefixes, strict=True)]
        _, _, score, rule = max(ranked, key=lambda x: x[:2])
        if score["bad"] < least or score["bad"] < precision * score["all"]:
            break
        rules.append(rule)
        left = left.where(~matches(rule))
    return rules


def apply_rules(measured: DataFrame, rules: list[Rule]) -> DataFrame:
    """Add ``base_failed``, ``rule`` (the learned rule that rejects the document, from 1; else null) and ``kept``."""
    return measured.withColumns({"base_failed": base_failed(), "rule": rejected_by(rules)}).withColumn("kept", ~F.col("base_failed") & F.col("rule").isNull())


def judge_documents(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Measures and verdict for each row of ``docs`` (``doc_id, text``): its ``doc_id``, the measures, ``base_failed``, ``rule``, ``kept``.

    A null or blank text fails the base rules. Repeated rows are judged alike; an empty table gives an
    empty result; other columns are ignored.
    """
    measured = cut_lineage(measure_texts(docs.select("doc_id", "text")).drop("text"))
    return apply_rules(measured, learn_rules(measured, labels))


def keep_good_documents(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The rows of ``docs`` that pass the base rules and the rules learned from the labelled ones among them."""
    narrow = docs.select("doc_id", "text")
    labelled = measure_texts(narrow.join(labels.select("doc_id").distinct(), "doc_id", "left_semi"))
    rules = learn_rules(labelled, labels)
    judged = apply_rules(measure_texts(docs.select(F.struct("*").alias("_row"), F.col("text").alias("text"))), rules)
    return judged.where("kept").select("_row.*")
