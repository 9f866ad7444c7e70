"""Stream of landed import lines into the leads table."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from leadloom.operators.leads import LEAD_COLUMNS
from leadloom.sources import imports as im
from leadloom.streaming.common import landing_stream, read_batches, write_batch

JUDGED_SCHEMA = T.StructType(
    [
        T.StructField("import_id", T.LongType()),
        T.StructField("outcome", T.StringType()),
        T.StructField("id", T.LongType()),
        T.StructField("score", T.IntegerType()),
    ]
)
QUARANTINE_SCHEMA = T.StructType(
    [
        T.StructField("import_id", T.LongType()),
        T.StructField("file_name", T.StringType()),
        T.StructField("line_no", T.IntegerType()),
        T.StructField("reason", T.StringType()),
    ]
)


def start_import_stream(
    spark: SparkSession,
    source_dir: str,
    schema: StructType,
    leads_path: str,
    out_dir: str,
    checkpoint: str,
    as_of: str,
    files_per_batch: int = 1,
) -> StreamingQuery:
    """Judge landed import lines batch by batch against the stored leads and every
    row inserted by earlier batches; write outcomes, quarantine and new lead rows.

    Ids are the largest id stored before the stream began + 1 + import_id, so they
    are the same however the lines are cut into batches.
    """
    stored = spark.read.parquet(leads_path)
    id_base = stored.agg(F.coalesce(F.max("id"), F.lit(0))).first()[0]
    leads_schema = stored.select(*LEAD_COLUMNS).schema
    judged_base = os.path.join(out_dir, "judged")
    quarantine_base = os.path.join(out_dir, "quarantine")
    inserted_base = os.path.join(out_dir, "inserted")
    lines = landing_stream(spark, source_dir, schema, files_per_batch)

    def judge(batch: DataFrame, batch_id: int) -> None:
        session = batch.sparkSession
        before = read_batches(session, inserted_base, leads_schema, before=batch_id).select(*LEAD_COLUMNS)
        known = session.read.parquet(leads_path).select(*LEAD_COLUMNS).unionByName(before)
        judged = im.judge_import_lines(known, batch, id_base=id_base).persist()
        write_batch(
            judged.select(
                "import_id", "outcome", "id",
                F.when(F.col("outcome") == "inserted", F.col("score")).cast("int").alias("score"),
            ),
            judged_base,
            batch_id,
        )
        write_batch(im.quarantine(judged), quarantine_base, batch_id)
        write_batch(im.imported_leads(judged, as_of), inserted_base, batch_id)
        judged.unpersist()

    return (
        lines.writeStream.foreachBatch(judge)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )


def current_import_outcomes(spark: SparkSession, out_dir: str) -> DataFrame:
    """(import_id, outcome, id, score) of every line judged so far."""
    return read_batches(spark, os.path.join(out_dir, "judged"), JUDGED_SCHEMA).drop("batch")


def current_quarantine(spark: SparkSession, out_dir: str) -> DataFrame:
    return read_batches(spark, os.path.join(out_dir, "quarantine"), QUARANTINE_SCHEMA).drop("batch")
