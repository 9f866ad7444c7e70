"""The stored unique key decides insert, duplicate and invalid."""

from pyspark.sql import functions as F

from leadloom.operators.leads import dedupe_insert

BATCH_SCHEMA = "seq long, source string, name string, phone string, job_url string, city string"
STORED_SCHEMA = "id long, source string, name string, phone string, job_url string"


def judge(spark, stored_rows, batch_rows):
    stored = spark.createDataFrame(stored_rows, STORED_SCHEMA)
    batch = spark.createDataFrame(batch_rows, BATCH_SCHEMA)
    return {r.seq: (r.outcome, r.id) for r in dedupe_insert(stored, batch).collect()}


def test_phoneless_branches_collapse_and_phones_differ(spark):
    got = judge(
        spark,
        [(10, "osm", "Stored Cafe", None, None)],
        [
            (0, "osm", "Chain", None, None, "A"),
            (1, "osm", "Chain", None, None, "B"),  # same key, other city
            (2, "osm", "Shop", "0300-1", None, "A"),
            (3, "osm", "Shop", "03001", None, "A"),  # raw phone differs
            (4, "osm", "Stored Cafe", "", None, "A"),  # '' phone equals missing phone
            (5, "osm", None, None, None, "A"),
            (6, None, "Nameless source", None, None, "A"),
            (7, "OSM", "Chain", None, None, "A"),  # case counts
        ],
    )
    assert {k: v[0] for k, v in got.items()} == {
        0: "inserted", 1: "duplicate", 2: "inserted", 3: "inserted", 4: "duplicate",
        5: "invalid", 6: "invalid", 7: "inserted",
    }
    ids = [got[s][1] for s in (0, 2, 3, 7)]
    assert all(i > 10 for i in ids) and ids == sorted(ids) and len(set(ids)) == 4
    assert got[1][1] is None and got[5][1] is None


def test_second_run_inserts_nothing(spark):
    batch = spark.createDataFrame(
        [(0, "osm", "A", None, None, "x"), (1, "osm", "B", "1", None, "x"), (2, "osm", "A", None, None, "y")], BATCH_SCHEMA
    )
    stored = spark.createDataFrame([], STORED_SCHEMA)
    first = dedupe_insert(stored, batch)
    new_rows = first.filter(F.col("outcome") == "inserted").select("id", "source", "name", "phone", "job_url")
    again = dedupe_insert(stored.unionByName(new_rows), batch)
    assert again.filter(F.col("outcome") == "inserted").count() == 0
