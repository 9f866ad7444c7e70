"""Session helpers: time zone, checkpoint folder and table loading."""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

_LOCAL_CHECKPOINT_ROOT: dict[str, str] = {}
_SHIPPED: set[str] = set()


def ship_package(spark: SparkSession) -> None:
    """Make this package importable in the executors' Python workers.

    The HTML readers and the stream state functions run in Python on the
    executors; when the package is not installed there, a zip of it is added to
    the job's Python path once per application.
    """
    import zipfile

    sc = spark.sparkContext
    if sc.applicationId in _SHIPPED:
        return
    package_dir = os.path.dirname(os.path.abspath(__file__))
    archive = os.path.join(tempfile.mkdtemp(prefix="leadloom-py-"), "leadloom.zip")
    with zipfile.ZipFile(archive, "w", zipfile.ZIP_DEFLATED) as zf:
        for root, _, files in os.walk(package_dir):
            for name in files:
                if name.endswith(".py"):
                    full = os.path.join(root, name)
                    zf.write(full, os.path.join("leadloom", os.path.relpath(full, package_dir)))
    sc.addPyFile(archive)
    _SHIPPED.add(sc.applicationId)


def use_utc(spark: SparkSession) -> None:
    """All stored times are UTC; make every date and hour computation UTC too."""
    if spark.conf.get("spark.sql.session.timeZone", None) != "UTC":
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared checkpoint folder of the cluster (``spark.checkpoint.dir``).

    On a cluster this must be set by the operator to a shared file system. Only a
    local-mode session without one gets a fresh scratch folder of its own.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "spark.checkpoint.dir must name a shared folder when running on a cluster"
            )
        key = sc.applicationId
        if key not in _LOCAL_CHECKPOINT_ROOT:
            _LOCAL_CHECKPOINT_ROOT[key] = tempfile.mkdtemp(prefix="leadloom-ckpt-")
        configured = _LOCAL_CHECKPOINT_ROOT[key]
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir() or configured


def scratch_path(spark: SparkSession, name: str) -> str:
    """A new folder under the checkpoint folder for tables a job writes for itself."""
    base = checkpoint_dir(spark).rstrip("/")
    return f"{base}/{name}-{uuid.uuid4().hex}"


def stored_copy(df: DataFrame, name: str) -> DataFrame:
    """``df`` written to a new scratch folder and read back; unlike after a checkpoint, its size is known to the planner."""
    path = scratch_path(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def _marker(table_path: str) -> str:
    return table_path.rstrip("/") + ".complete"


def completed_path(spark: SparkSession, table_path: str) -> str | None:
    """Where the completed copy of a table written by :func:`write_once` lives, if any.

    Completion is recorded as a small table next to it (Spark's own ``_SUCCESS``
    file is hidden from its readers), so the check works on any file system.
    """
    from pyspark.errors import AnalysisException

    try:
        row = spark.read.parquet(_marker(table_path)).first()
    except AnalysisException:
        return None
    return row["path"] if row is not None else None


def is_complete(spark: SparkSession, table_path: str) -> bool:
    return completed_path(spark, table_path) is not None


def write_once(df: DataFrame, table_path: str) -> str:
    """Write ``df`` as Parquet under ``table_path`` unless a complete copy exists.

    Each attempt writes a folder of its own (nothing existing is overwritten or
    removed); the completed attempt is recorded next to ``table_path``. Returns
    the folder holding the complete copy. A marker that a crash left unfinished has no rows
    and is completed.
    """
    spark = df.sparkSession
    done = completed_path(spark, table_path)
    if done is not None:
        return done
    data_path = f"{table_path.rstrip('/')}/attempt-{uuid.uuid4().hex}"
    df.write.mode("errorifexists").parquet(data_path)
    spark.createDataFrame([(data_path,)], "path string").write.mode("append").parquet(_marker(table_path))
    return data_path


def cut_lineage(df: DataFrame) -> DataFrame:
    """Materialize ``df`` in the reliable checkpoint folder and restart its lineage there."""
    checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one stored table (``<data_dir>/<name>.parquet``)."""
    ship_package(spark)
    return spark.read.parquet(os.path.join(data_dir, f"{name}.parquet"))
