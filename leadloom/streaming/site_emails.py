"""Contact emails for website-only leads, kept current as fetched pages land."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from leadloom.operators.enrich import candidate_urls, enrich_emails, latest_answers, search_pages
from leadloom.streaming.common import batch_path, landing_stream, latest_per_key, read_batches, write_batch

ANSWER_SCHEMA = T.StructType(
    [
        T.StructField("id", T.LongType()),
        T.StructField("email", T.StringType()),
        T.StructField("found_rank", T.IntegerType()),
    ]
)
# A landed page with what was found in it.
PAGE_SCHEMA = T.StructType(
    [
        T.StructField("url", T.StringType()),
        T.StructField("t", T.LongType()),
        T.StructField("body", T.LongType()),
        T.StructField("page", T.StringType()),
        T.StructField("answer", T.StringType()),
    ]
)
# A candidate url of a lead that a page has landed for.
ROUTE_SCHEMA = T.StructType(
    [
        T.StructField("id", T.LongType()),
        T.StructField("rank", T.IntegerType()),
        T.StructField("url", T.StringType()),
    ]
)


def start_site_emails(
    spark: SparkSession,
    source_dir: str,
    schema: StructType,
    leads_path: str,
    out_dir: str,
    checkpoint: str,
    files_per_batch: int = 1,
) -> StreamingQuery:
    """Keep each lead's answer current; a micro-batch writes only leads whose answer changed.

    Each page is searched once, where it landed, and stored beside the stream's progress with its answer. A micro-batch
    then looks again at the leads that its pages belong to. Bodies are read again only to settle ties.
    """
    pages_base, routes_base = (os.path.join(checkpoint, p) for p in ("pages", "routes"))
    base = os.path.join(out_dir, "site_emails")

    def update(batch: DataFrame, batch_id: int) -> None:
        session = batch.sparkSession
        # One landed file may hold very many pages; dealt out, they are searched by all cores.
        dealt = batch.repartition("url", "fetched_at")
        write_batch(search_pages(dealt, F.col("html").alias("page")), pages_base, batch_id)
        landed = session.read.schema(PAGE_SCHEMA).parquet(batch_path(pages_base, batch_id)).select("url").distinct()
        candidates = candidate_urls(session.read.parquet(leads_path))
        write_batch(candidates.join(landed, "url", "left_semi").select("id", "rank", "url"), routes_base, batch_id)
        touched = session.read.schema(ROUTE_SCHEMA).parquet(batch_path(routes_base, batch_id)).select("id").distinct()
        routes = read_batches(session, routes_base, ROUTE_SCHEMA, before=batch_id + 1).join(touched, "id", "left_semi")
        pages = read_batches(session, pages_base, PAGE_SCHEMA, before=batch_id + 1)
        asked = pages.select("url", "t", "body", "answer").join(routes.select("url").distinct(), "url", "left_semi")
        answers = latest_answers(asked, pages.select("url", "t", F.col("page").alias("html")))
        now = enrich_emails(routes.select("id", "rank", "url").distinct(), answers)
        written = latest_per_key(read_batches(session, base, ANSWER_SCHEMA, before=batch_id), ["id"], ["email", "found_rank"])
        before = written.select("id", F.struct("email", "found_rank").alias("_before"))
        same = F.col("email").eqNullSafe(F.col("_before.email")) & F.col("found_rank").eqNullSafe(F.col("_before.found_rank"))
        write_batch(now.join(before, "id", "left").where(~same).select("id", "email", "found_rank"), base, batch_id)

    return (
        landing_stream(spark, source_dir, schema, files_per_batch).writeStream.foreachBatch(update)
        .option("checkpointLocation", os.path.join(checkpoint, "progress"))
        .trigger(availableNow=True)
        .start()
    )


def current_site_emails(spark: SparkSession, leads_path: str, out_dir: str) -> DataFrame:
    """(id, email, found_rank) for every candidate lead; NULLs until a page answers."""
    cands = candidate_urls(spark.read.parquet(leads_path)).select("id").distinct()
    written = read_batches(spark, os.path.join(out_dir, "site_emails"), ANSWER_SCHEMA)
    latest = latest_per_key(written, ["id"], ["email", "found_rank"])
    return cands.join(latest, "id", "left").select("id", "email", F.col("found_rank").cast("int"))
