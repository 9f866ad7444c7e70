"""Chains that take many rounds to settle, and receipt batches that follow each other. All rows are made up for the tests."""

import random
from datetime import datetime

import pytest
from pyspark.sql import functions as F

from leadloom.operators.graph import connected_components
from leadloom.operators.leads import LEAD_COLUMNS
from leadloom.operators.suppression import blacklist_add
from leadloom.plans import upkeep

NOW = datetime(2026, 5, 1, 9)


@pytest.mark.parametrize("task_links", [5, 1 << 20])
def test_components_equal_a_plain_search(spark, task_links):
    rng = random.Random(3)
    nodes = [(i * 389) % 1009 for i in range(600)]
    links = [*zip(nodes, nodes[1:], strict=False), (2001, 2000), (2002, 2000), (2001, 2000), (3000, 3000), (None, 5), (-4, 1 << 60)]
    links += [(rng.randrange(5000, 6000), rng.randrange(5000, 6000)) for _ in range(450)] + [(7000, 7001 + i) for i in range(300)]
    reach: dict[int, set[int]] = {}
    for a, b in links:
        if a is not None and a != b:
            both = reach.get(a, {a}) | reach.get(b, {b})
            reach.update(dict.fromkeys(both, both))
    rows = connected_components(spark.createDataFrame(links, "a long, b long").repartition(3), "a", "b", task_links).collect()
    assert sorted(map(tuple, rows)) == sorted((n, min(group)) for n, group in reach.items())


def test_components_of_no_links(spark):
    assert connected_components(spark.createDataFrame([], "a long, b long"), "a", "b").collect() == []


def test_alternating_optouts_settle_to_the_end(spark):
    # Each request shares its phone or its email with the next, so every other one is accepted.
    requests = [(i, f"p{i // 2}", f"e{(i + 1) // 2}", None, NOW) for i in range(24)]
    table = spark.createDataFrame(requests, "id long, phone string, email string, reason string, created_at timestamp")
    assert {r["id"] for r in blacklist_add(table).filter("accepted").collect()} == set(range(0, 24, 2))


def test_second_receipt_batch_updates_its_leads(spark, sf0001, tmp_path):
    leads = spark.read.parquet(f"{sf0001}/leads.parquet").select(*LEAD_COLUMNS)
    fresh = [r["id"] for r in leads.filter("status = 'new'").orderBy("id").limit(2).collect()]
    log, out, path = (str(tmp_path / name) for name in ("log", "out", "leads"))
    leads.write.parquet(path)
    schema = "receipt_id long, lead_id long, channel string, ok boolean, sent_at timestamp"
    for receipt_id, lead_id in enumerate(fresh, 1):
        batch = spark.createDataFrame([(receipt_id, lead_id, "email", True, NOW)], schema)
        path = upkeep.store_receipts(spark, path, log, batch, out)["leads"]
    updated = spark.read.parquet(path).filter(F.col("id").isin(fresh))
    assert {r["status"] for r in updated.collect()} == {"contacted"}
    assert spark.read.parquet(log).count() == 2
