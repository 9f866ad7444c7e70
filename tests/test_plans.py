"""Physical plans: range and anti joins stay hash joins, filters reach the scan, and
Python runs only where HTML is parsed."""

import contextlib
import io
import re

import pytest

from leadloom.operators.enrich import page_answers
from leadloom.plans import collect, insights, outreach, reports, upkeep
from leadloom.session import read_table


def plan_of(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain(mode="formatted")
    return out.getvalue()


NESTED = ("BroadcastNestedLoopJoin", "CartesianProduct")
PYTHON = ("BatchEvalPython", "ArrowEvalPython", "MapInPandas", "FlatMapGroupsInPandas")


@pytest.mark.parametrize(
    "job", [collect.within_radius, outreach.suppress_blacklisted, upkeep.optout_misses, collect.osm_leads],
    ids=lambda j: j.__name__,
)
def test_no_nested_loop_joins(spark, sf001, job):
    plan = plan_of(job(spark, sf001))
    assert not any(n in plan for n in NESTED)


@pytest.mark.parametrize(
    "job",
    [reports.spam_scores, reports.lead_stats, reports.search_leads, outreach.plan_daily_outreach,
     upkeep.refresh_leads_state, insights.near_duplicate_names, collect.places_leads, collect.jobs_from_json],
    ids=lambda j: j.__name__,
)
def test_no_python_outside_html_parsing(spark, sf001, job):
    plan = plan_of(job(spark, sf001))
    assert not any(p in plan for p in PYTHON)


def test_queue_filter_reaches_the_scan(spark, sf001):
    plan = plan_of(outreach.channel_queue(spark, sf001))
    assert "PushedFilters" in plan and "EqualTo(status,new)" in plan
    assert "TakeOrderedAndProject" in plan


def test_lead_stats_scans_once_for_all_dimensions(spark, sf001):
    plan = plan_of(reports.lead_stats(spark, sf001))
    assert "Generate" in plan or "Expand" in plan


def test_page_bodies_are_not_shuffled(spark, sf001):
    plan = plan_of(page_answers(read_table(spark, sf001, "site_pages")))
    shuffled = re.findall(r"\) Exchange\nInput \[\d+\]: (.*)", plan)
    assert "BroadcastHashJoin LeftSemi" in plan and not any("html#" in columns for columns in shuffled)
