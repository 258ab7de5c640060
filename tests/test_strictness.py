"""Input that is nearly right is not taken for right, and settings are honoured or refused."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from mailsieve.functions.email import sender_domain
from mailsieve.functions.ids import email_key
from mailsieve.functions.json_fields import json_value, normalized_json, with_object
from mailsieve.functions.times import iso_instant
from mailsieve.models.config import UnsupportedSetting, classifier_settings
from mailsieve.operators.ingest import validate
from mailsieve.plans import models

# Deliberately malformed lines, made up for the test.
LINES = {'{"event":"x"}': True, ' {"event":"x"} ': True, "{'event':'x'}": False, '{"event":"x"} trailing': False,
         '{"event":NaN}': False, '{"event":"x"}}': False, '{"event":"x"}]': False, '{"event":"x"},"b":1': False,
         '{"event":"x"} {"event":"y"}': False, '{"event":"x"}] {"a":1}': False, "": False, "[1]": False, '{"event":': False}


def values(spark, texts, column):
    rows = spark.createDataFrame(list(enumerate(texts)), "i int, t string").select("i", column.alias("v")).collect()
    return [r["v"] for r in sorted(rows)]


def test_only_whole_json_objects_count(spark):
    t = F.col("t")
    parsed = with_object(spark.createDataFrame([(line,) for line in LINES], "t string"), "t", ["event"]).collect()
    assert {r["t"]: r["_object"] is not None for r in parsed} == LINES
    assert values(spark, LINES, json_value(t).isNotNull()) == [ok or line == "[1]" for line, ok in LINES.items()]
    normal = values(spark, LINES, normalized_json(t))
    assert [n is not None for n in normal] == [ok or line == "[1]" for line, ok in LINES.items()]
    payload = '{"to":"a","from":"b","subject":null,"body":"c"}'
    posted = spark.createDataFrame([(1, payload), (2, payload + " x"), (3, f"\n{payload}\t")], "request_id long, payload string")
    assert {r["request_id"]: r["status"] for r in validate(posted).collect()} == {1: "accepted", 2: "malformed", 3: "accepted"}


def test_ids_times_and_domains_end_where_they_should(spark):
    assert values(spark, ["12", "12\n", "007"], email_key(F.col("t"))) == [12, None, 7]
    stamps = ["2024-01-01T00:00:00.123456Z", "2024-01-01T00:00:00.1234567Z", "2024-01-01T00:00:00Z\n"]
    assert [v is not None for v in values(spark, stamps, iso_instant(F.col("t")))] == [True, False, False]
    assert values(spark, ["a@X.com\t", "a@x.com \n"], sender_domain(F.col("t"))) == ["x.com", "x.com"]


@pytest.mark.parametrize("reg", [{"dual": True}, {"solver": "liblinear"}, {"intercept_scaling": 2}, {"depth": 3}, {"solver": "x"}])
def test_settings_that_cannot_be_honoured_are_refused(reg):
    with pytest.raises(UnsupportedSetting):
        classifier_settings(reg)
    assert classifier_settings({"solver": "liblinear", "fit_intercept": False, "dual": False}).C == 1.0


def test_svm_scores_the_validation_mail(spark, small_root):
    rows = models.train_linear_svm(spark, small_root).collect()
    docs = models.split_documents(spark, small_root).where("split = 'validation'").collect()
    assert sorted(r["email_id"] for r in rows) == sorted(r["email_id"] for r in docs)
    assert all(0 <= r["spam_probability"] <= 1 for r in rows)
    mean = {y: sum(p) / len(p) for y in (0, 1) if (p := [r["spam_probability"] for r in rows if r["y"] == y])}
    assert mean[1] > mean[0]
