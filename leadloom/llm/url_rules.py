"""Judge URLs by allow and block rules on hosts and paths.

Each URL is expanded into the expressions that could name it: every suffix of its host with every
directory prefix of its path. Expressions meet rules in an equi-join on a short prefix of their
digest; the full digest, the rest of the rule's path and the rules' precedence then decide.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
RULES_SCHEMA = "host string, path string, verdict string"


def url_host(url: Column) -> Column:
    """What follows the first ``://``, up to the path, query or fragment; ASCII letters in lower case."""
    return F.translate(F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://([^/?#]*)", 1), _UPPER, _LOWER)


def url_path(url: Column) -> Column:
    return F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://[^/?#]*([^?#]*)", 1)


def _hashed(df: DataFrame, expression: Column) -> DataFrame:
    df = df.withColumn("digest", F.sha2(expression, 256))
    return df.withColumn("short", F.substring("digest", 1, 8))


def judge_urls(pages: DataFrame, rules: DataFrame, default: str = "allow", url: str = "url") -> DataFrame:
    """Add ``host, path, rule, verdict`` to each row of ``pages`` (columns of these names are replaced).

    A rule (``host, path, verdict``) fits its host and all subdomains if the URL's path starts with the
    rule's path. The longest fitting rule wins; at equal length the longer host, then ``block``.
    ``rule`` is host and path of the winner, null if none fits; the verdict is then ``default``.
    A null URL, or one without ``://``, has an empty host and path, which only an equal rule fits.
    """
    rules = rules.where("verdict IS NOT NULL").select(F.coalesce("host", F.lit("")).alias("rule_host"), F.coalesce("path", F.lit("")).alias("rule_path"), F.col("verdict").alias("rule_verdict"))
    rules = rules.withColumn("folder", F.regexp_extract("rule_path", r"(?s)^(.*/)?", 0))
    rules = _hashed(rules, F.concat("rule_host", F.lit("\n"), "folder"))
    depth = rules.agg(F.max(F.size(F.split("rule_host", r"\."))).alias("labels"), F.max(F.length("folder") - F.length(F.translate("folder", "/", ""))).alias("folders")).first()
    labels, folders = depth["labels"] or 1, depth["folders"] or 0

    judged = pages.withColumns({"host": url_host(F.col(url)), "path": url_path(F.col(url))}).drop("rule", "verdict")
    places = judged.select("host", "path").distinct()
    parts = F.split("host", r"\.")
    suffixes = F.transform(F.sequence(F.lit(1), F.least(F.size(parts), F.lit(labels))), lambda n: F.call_function("substring_index", F.col("host"), F.lit("."), -n))
    # No rule is deeper than `folders`, so that deeper prefixes of a path can't meet one.
    slashes = F.length("path") - F.length(F.translate("path", "/", ""))
    ends = F.sequence(F.lit(0), F.least(slashes, F.lit(folders)))
    prefixes = F.transform(ends, lambda n: F.when(n == 0, F.lit("")).otherwise(F.concat(F.call_function("substring_index", F.col("path"), F.lit("/"), n), F.lit("/"))))
    expressions = places.withColumn("suffix", F.explode(suffixes)).withColumn("prefix", F.explode(prefixes))
    expressions = _hashed(expressions, F.concat("suffix", F.lit("\n"), "prefix"))
    fits = expressions.join(rules.withColumnRenamed("digest", "rule_digest"), "short").where(
        (F.col("digest") == F.col("rule_digest")) & F.expr("startswith(path, rule_path)")
    )
    order = F.struct(F.length(F.concat("rule_host", "rule_path")), F.length("rule_host"), (F.col("rule_verdict") == "block"))
    best = fits.groupBy("host", "path").agg(F.max_by(F.struct(F.concat("rule_host", "rule_path").alias("rule"), F.col("rule_verdict").alias("verdict")), order).alias("best"))
    judged = judged.join(best, ["host", "path"], "left")
    columns = [F.col(c) for c in pages.columns if c not in ("host", "path", "rule", "verdict")]
    return judged.select(*columns, "host", "path", F.col("best.rule").alias("rule"), F.coalesce("best.verdict", F.lit(default)).alias("verdict"))
