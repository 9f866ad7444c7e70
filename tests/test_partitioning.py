"""Results do not depend on how the input is partitioned."""

import pytest
from pyspark.sql import functions as F

from leadloom.operators import analytics as an
from leadloom.operators import changes as ch
from leadloom.operators import insights as ins
from leadloom.operators.leads import spam_scores
from leadloom.operators.suppression import blacklist_add
from leadloom.session import read_table


def rows(df):
    return sorted((tuple(r) for r in df.collect()), key=lambda r: tuple((x is None, str(x)) for x in r))


@pytest.mark.parametrize(
    "build",
    [
        lambda leads, edits: an.top_cities(leads),
        lambda leads, edits: an.stale_followups(leads, "2026-08-31"),
        lambda leads, edits: spam_scores(leads),
        lambda leads, edits: ins.contact_identity_clusters(leads),
        lambda leads, edits: ch.apply_lead_edits(leads, edits),
    ],
    ids=["top_cities", "stale_followups", "spam_scores", "clusters", "edits"],
)
def test_same_result_under_repartitioning(spark, sf001, build):
    leads = read_table(spark, sf001, "leads")
    edits = read_table(spark, sf001, "lead_edits")
    base = rows(build(leads, edits))
    assert rows(build(leads.repartition(7, "city"), edits.repartition(4))) == base
    assert rows(build(leads.repartition(3).orderBy(F.rand(5)), edits)) == base


def test_blacklist_acceptance_independent_of_partitioning(spark, sf001):
    table = read_table(spark, sf001, "blacklist")
    base = rows(blacklist_add(table))
    assert rows(blacklist_add(table.repartition(5, "email"))) == base
