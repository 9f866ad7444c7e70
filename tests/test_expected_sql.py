"""Each job with an expected-result SQL statement returns exactly what DuckDB computes from it."""

from __future__ import annotations

import glob
import os

import pytest

from leadloom.plans import collect, ingest, insights, outreach, reports, upkeep
from tests.compare import duckdb_over, normalized, spark_rows

SQL_DIR = os.path.join(os.path.dirname(collect.__file__))
SQL_FILES = sorted(glob.glob(os.path.join(SQL_DIR, "*.sql")))
MODULES = (collect, ingest, insights, outreach, reports, upkeep)


def job_for(name: str):
    for m in MODULES:
        fn = getattr(m, name, None)
        if fn is not None and fn.__module__ == m.__name__:
            return fn
    raise LookupError(name)


SCALES = ("sf0.01", "odd")


@pytest.mark.parametrize("scale", SCALES)
@pytest.mark.parametrize("path", SQL_FILES, ids=[os.path.basename(p)[:-4] for p in SQL_FILES])
def test_matches_expected_sql(spark, data_root, scale, path):
    data_dir = os.path.join(data_root, scale)
    if not os.path.isdir(data_dir):
        pytest.skip(f"no {scale} tables")
    name = os.path.basename(path)[:-4]
    with open(path) as f:
        expected = normalized(duckdb_over(data_dir).execute(f.read()).fetchall())
    df = job_for(name)(spark, data_dir)
    got = spark_rows(df)
    assert len(got) == len(expected), (name, len(got), len(expected))
    assert got == expected
