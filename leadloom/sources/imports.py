"""Uploaded JSON-lines lead files."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from leadloom.functions.strict_json import json_object
from leadloom.operators.leads import LEAD_COLUMNS, apply_insert_defaults, dedupe_insert, lead_score
from leadloom.session import cut_lineage

IMPORT_TEXT_FIELDS = (
    "source", "category", "name", "city", "phone", "whatsapp", "email", "website", "job_url", "notes", "priority",
)


def _field_text(value: Column) -> Column:
    """A field as text: strings as they are, numbers and booleans as their JSON text;
    NULL when absent, null, an object or an array."""
    kind = F.schema_of_variant(value)
    return F.when(~(kind.startswith("OBJECT") | kind.startswith("ARRAY")), F.variant_get(value, "$", "string"))


def import_field_texts(body: Column, fields: list[str]) -> list[Column]:
    """Fields of one line as text; NULL where the line is no record."""
    record = json_object(body, fields)
    return [_field_text(record.getField(f)) for f in fields]


def parse_import_lines(lead_imports: DataFrame) -> DataFrame:
    """Every line with ``is_record`` (the body is a JSON object) and its lead fields.

    A line that is not one JSON object and nothing else gets ``is_record`` false. Of a
    repeated key the last value counts. Only JSON ``false`` clears ``contactable``. Ids,
    scores, statuses and dates in the body are ignored.
    """
    lines = ["import_id", "file_name", "line_no", "landed_at"]
    parsed = lead_imports.select(*lines, json_object(F.col("body"), [*IMPORT_TEXT_FIELDS, "contactable"]).alias("_v"))
    flag = F.col("_v.contactable")
    is_false = (F.schema_of_variant(flag) == "BOOLEAN") & (F.variant_get(flag, "$", "string") == "false")
    return parsed.select(
        *lines,
        F.col("_v").isNotNull().alias("is_record"),
        *[_field_text(F.col(f"_v.{f}")).alias(f) for f in IMPORT_TEXT_FIELDS],
        F.when(is_false, F.lit(False)).alias("contactable"),
    )


def normalize_leads(lead_imports: DataFrame) -> DataFrame:
    """import_id, the lead fields with insert defaults applied, priority and status."""
    records = parse_import_lines(lead_imports).filter("is_record")
    return apply_insert_defaults(records).select(
        "import_id", "source", "category", "name", "city", "phone", "whatsapp", "email", "website",
        "job_url", "notes", "contactable", "priority", "status",
    )


def score_imports(lead_imports: DataFrame) -> DataFrame:
    """import_id and score of every record."""
    return normalize_leads(lead_imports).select("import_id", lead_score().alias("score"))


def judge_import_lines(stored: DataFrame, lead_imports: DataFrame, id_base: int | None = None) -> DataFrame:
    """Every line with its outcome (``rejected``, ``invalid``, ``duplicate``, ``inserted``),
    normalized fields, score and the id given to inserted lines (``id_base`` + 1 +
    import_id; ``id_base`` defaults to the largest stored id).

    A few files may hold very many lines. Dealt out, they are parsed by all cores, and only once, however often the
    parsed lines are used."""
    parsed = cut_lineage(parse_import_lines(lead_imports.repartition("import_id")))
    records = apply_insert_defaults(parsed.filter("is_record")).withColumn("score", lead_score())
    judged = dedupe_insert(stored, records, order_col="import_id", id_base=id_base)
    rejected = parsed.filter(~F.col("is_record")).select(
        "import_id", "file_name", "line_no", "landed_at", F.lit("rejected").alias("outcome")
    )
    return judged.unionByName(rejected, allowMissingColumns=True)


def import_lead_file(stored: DataFrame, lead_imports: DataFrame) -> DataFrame:
    """(import_id, outcome, id, score): score is given for inserted lines only."""
    judged = judge_import_lines(stored, lead_imports)
    return judged.select(
        "import_id",
        "outcome",
        "id",
        F.when(F.col("outcome") == "inserted", F.col("score")).cast("int").alias("score"),
    )


def imported_leads(judged: DataFrame, as_of: str | dt.datetime) -> DataFrame:
    """Inserted lines as stored lead rows created at ``as_of``."""
    rows = judged.filter(F.col("outcome") == "inserted").withColumn(
        "created_at", F.lit(str(as_of)).cast("timestamp_ntz")
    ).withColumn("follow_up_date", F.lit(None).cast("string")).withColumn(
        "contacted_at", F.lit(None).cast("timestamp_ntz")
    )
    return rows.select(*LEAD_COLUMNS)


def quarantine(judged: DataFrame) -> DataFrame:
    """Rejected and invalid lines with file name, line number and the reason."""
    bad = judged.filter(F.col("outcome").isin("rejected", "invalid"))
    return bad.select(
        "import_id",
        "file_name",
        "line_no",
        F.when(F.col("outcome") == "rejected", F.lit("not a JSON object"))
        .otherwise(F.lit("missing source or name"))
        .alias("reason"),
    )
