"""Shared pieces of the streams: sources, batch folders and running to completion."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType
from pyspark.sql.utils import AnalysisException

from leadloom.session import ship_package

BATCH = "batch"


def landing_stream(spark: SparkSession, source_dir: str, schema: StructType, files_per_batch: int = 1) -> DataFrame:
    """Files landing in ``source_dir``, oldest first, ``files_per_batch`` per micro-batch."""
    ship_package(spark)
    return (
        spark.readStream.schema(schema)
        .option("maxFilesPerTrigger", files_per_batch)
        .option("recursiveFileLookup", "true")
        .parquet(source_dir)
    )


def batch_path(base: str, batch_id: int) -> str:
    return os.path.join(base, f"{BATCH}={batch_id}")


def write_batch(df: DataFrame, base: str, batch_id: int) -> None:
    """Write one micro-batch's rows, replacing an earlier attempt of the same batch."""
    df.write.mode("overwrite").parquet(batch_path(base, batch_id))


def read_batches(spark: SparkSession, base: str, schema: StructType, before: int | None = None) -> DataFrame:
    """All written micro-batches under ``base`` (with column ``batch``), optionally only
    those before a batch id. Empty when nothing is written yet."""
    full = StructType(list(schema.fields)).add(BATCH, "long")
    try:
        df = spark.read.schema(full).parquet(base)
    except AnalysisException:
        return spark.createDataFrame([], full)
    if before is not None:
        df = df.filter(F.col(BATCH) < before)
    return df


def run_until_caught_up(query: StreamingQuery) -> None:
    """Wait for an ``availableNow`` query to process everything that has landed."""
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def latest_per_key(updates: DataFrame, keys: list[str], values: list[str]) -> DataFrame:
    """For each key, the values written by the newest micro-batch."""
    return updates.groupBy(*keys).agg(
        F.max_by(F.struct(*values), F.col(BATCH)).alias("_v")
    ).select(*keys, *[F.col(f"_v.{v}").alias(v) for v in values])
