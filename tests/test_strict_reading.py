"""JSON and HTML that is almost right, with hand-written expected values. All texts are made up for the test."""

from __future__ import annotations

import pytest
from leadloom.sources.imports import parse_import_lines

LINES = [
    ('{"source":"s","name":"N"} trailing', None),
    ('{"source":"s","name":"N"}],[{"name":"M"}', None),
    ('{"source":"s","name":"N"},{"name":"M"}', None),
    ('{"name":01}', None),
    ("{'name':'N'}", None),
    ("", None),
    (None, None),
    ('{"name":"N","name":"M"}', "M"),
    ('{"name":3.10}', "3.10"),
    ('{"name": 1e3 }', "1e3"),
    ('{"name":12345678901234567890123456789012345678901}', "12345678901234567890123456789012345678901"),
    ('{"name":true}', "true"),
    ('{"name":"a: 5, \\"b\\": 6,"}', 'a: 5, "b": 6,'),
]


def test_import_lines(spark):
    rows = [(i, "f", i, None, body) for i, (body, _) in enumerate(LINES)]
    lines = spark.createDataFrame(rows, "import_id long, file_name string, line_no int, landed_at timestamp_ntz, body string")
    got = parse_import_lines(lines).orderBy("import_id").collect()
    assert [(r.is_record, r.name) for r in got] == [(name is not None, name) for _, name in LINES]
