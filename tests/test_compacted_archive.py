"""Repeated uploads are dropped from the prediction archive. The small objects are made up for the test."""

from __future__ import annotations

import json
from collections import defaultdict

from mailsieve.operators.predictions import compacted_archive
from mailsieve.plans.logs import compact_prediction_archive
from mailsieve.session import prepare_session
from mailsieve.sources.releases import read_current
from mailsieve.sources.tables import read_table

ARCHIVE = "object_name string, line_no long, line string"


def objects(rows):
    found = defaultdict(list)
    for r in sorted(rows, key=lambda r: (r.object_name, r.line_no)):
        found[r.object_name].append(r.line)
    return found


def test_objects_are_compared_place_by_place(spark):
    prepare_session(spark)
    a, same, b = '{"label": "é", "timestamp": "2024-01-01T23:30:00-01:00"}', r'{"timestamp":"2024-01-01T23:30:00-01:00","label":"é"}', '{"n": 1}'
    data = {"m": [a, b], "c": [same, '{"n": 1.0}'], "d": [b, a], "e": [a], "f": [a, a], "g": [a, b, b],
            "h": ["[1, 2]"], "i": ["[1,2]"], "j": ["[1, 2]"], "k": [None], "l": [""]}
    rows = [(name, 10 * i, line) for name, lines in data.items() for i, line in enumerate(lines)]
    got = compacted_archive(spark.createDataFrame(rows, ARCHIVE)).collect()
    assert objects(got) == {name: lines for name, lines in data.items() if name not in ("m", "j")}
    assert {str(r.day) for r in got if r.line in (a, same)} == {"2024-01-02"}
    assert all(r.day is None for r in got if r.line not in (a, same))
    assert compacted_archive(spark.createDataFrame([], ARCHIVE)).count() == 0


def test_whole_archive_against_plain_comparison(spark, small_root, tmp_path):
    def value(line):
        try:
            record = json.loads(line)
        except ValueError:
            record = None
        return json.dumps(record, sort_keys=True) if isinstance(record, dict) else f"text {line}"

    before = objects(read_table(spark, small_root, "prediction_archive").collect())
    first = {}
    for name in sorted(before):
        first.setdefault(tuple(value(line) for line in before[name]), name)
    written = compact_prediction_archive(spark, small_root, str(tmp_path / "table"))
    assert written.columns == ["day", "object_name", "line_no", "line"]
    assert objects(written.collect()) == {name: before[name] for name in first.values()} and len(first) < len(before)
    current = read_current(spark, str(tmp_path / "table"), "archive")
    assert compacted_archive(current).count() == current.count() == written.count()
