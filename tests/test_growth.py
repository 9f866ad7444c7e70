"""Plans whose exchanged rows and Python workers grow no faster than the input. The rows are made up for the test."""

from __future__ import annotations

from leadloom.operators.insights import similar_sets
from leadloom.sources.imports import judge_import_lines
from leadloom.sources.site_pages import extract_mailto


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_similar_sets_exchange_no_pairs(spark):
    rows = [(1, "x", [1, 2, 3, 4], 30), (2, "x", [1, 2, 3, 4, 5], 62), (3, "y", [1, 2, 3, 4], 30), (4, "x", [4, 5, 6], 112)]
    similar = similar_sets(spark.createDataFrame(rows, "name long, city string, ranks array<long>, bits long"), 0.7)
    assert [tuple(r) for r in similar.collect()] == [(1, 2, 0.8)]
    after_join = plan_of(similar).split("SortMergeJoin")[0]
    assert "Exchange" not in after_join and "Aggregate" not in after_join


def test_each_page_is_parsed_once(spark):
    link, none = '<a href="mailto:a@b.example?subject=x">', '<a href="mail.html">'
    pages = spark.createDataFrame([("u", 1, link), ("u", 1, link), ("v", 1, none), ("w", 2, '<a href="mailto:">')], "url string, fetched_at int, html string")
    found = extract_mailto(pages)
    assert sorted(map(tuple, found.collect())) == [("u", 1, "a@b.example"), ("w", 2, "")]
    assert plan_of(found).split("Initial Plan")[-1].count("EvalPython") == 1


def test_each_import_line_is_parsed_once(spark):
    stored = spark.createDataFrame([(7, "x", "a", None, None)], "id long, source string, name string, phone string, job_url string")
    bodies = ['{"source": "x", "name": "a"}', '{"source": "x", "name": "b"}', '{"source": "x", "name": "b"}', '{"name": "c"}', "[]"]
    lines = spark.createDataFrame([(i, "f", i, b) for i, b in enumerate(bodies)], "import_id long, file_name string, line_no int, body string")
    judged = judge_import_lines(stored, lines.selectExpr("*", "TIMESTAMP_NTZ '2026-05-01' AS landed_at"))
    assert "from_json" not in judged._jdf.queryExecution().optimizedPlan().toString()
    assert [r.outcome for r in judged.orderBy("import_id").collect()] == ["duplicate", "inserted", "duplicate", "invalid", "rejected"]
