"""Lost prediction records are found by value and restored once."""

from __future__ import annotations

from mailsieve.operators.predictions import lost_records
from mailsieve.plans.logs import restore_lost_predictions
from mailsieve.session import prepare_session


def test_records_are_compared_by_value(spark):
    prepare_session(spark)
    log = [r'{"name": "é", "p": 0.0005, "n": 100}', '{"name": "é"}', '{"name": "é"}', '{"n": "1.0"}', "no record", "[1]",
           '{"x": {"b": [1, 2], "a": null}}', '{"x": {"a": null, "b": [2, 1]}}']
    archive = ['{"n":1e2,"p":5e-4,"name":"é"}', '{"n": "1"}', '{"x": {"a": null, "b": [1.0, 2]}}', "[1]"]
    lost = lost_records(spark.createDataFrame([("f", i, t) for i, t in enumerate(log)], "log_file string, line_no long, line string"),
                        spark.createDataFrame([("o", i, t) for i, t in enumerate(archive)], "object_name string, line_no long, line string"))
    assert sorted(r.line_no for r in lost.collect()) == [1, 2, 3, 7]


def test_second_run_restores_nothing(spark, tiny_root, tmp_path):
    restored = str(tmp_path / "restored")
    first = restore_lost_predictions(spark, tiny_root, restored).count()
    assert spark.read.parquet(restored).count() == first
    assert restore_lost_predictions(spark, tiny_root, restored).count() == 0
