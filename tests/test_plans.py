"""Physical plans: no Python UDFs, pruned scans, and no single-task ordered windows
over whole tables."""

from __future__ import annotations

import pytest

from mailsieve.operators import ranking as R
from mailsieve.plans import corpus, training_data


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("job", [corpus.labelled_corpus, corpus.corpus_stage_counts,
                                 
                                 training_data.encode_corpus_labels])
def test_no_python_udf(spark, small_root, job):
    plan = _plan(job(spark, small_root))
    assert "PythonUDF" not in plan and "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan


def test_exact_rank_has_no_global_window(spark):
    df = spark.range(1000).withColumnRenamed("id", "k")
    plan = _plan(R.exact_rank(df, ["k"]))
    assert "SinglePartition" not in plan


def test_hot_email_is_split_in_the_spam_join(spark):
    """One email draws a third of all spam events (made-up rows): its events meet
    a broadcast of its row instead of a shuffle, and every event yields one row."""
    import datetime as dt

    from pyspark.sql import functions as F

    from mailsieve.operators.labeling import hot_emails, label_by_events, spam_events_by_email
    from mailsieve.operators.logs import mailbox_events

    n = 30000
    lines = spark.range(n).select(
        F.lit("f.log").alias("log_file"), (F.col("id") + 1).alias("line_no"),
        F.to_json(F.struct(
            F.lit("email::id::label::put").alias("event"),
            F.when(F.col("id") % 3 == 0, F.lit("7")).otherwise((F.col("id") % 5000).cast("string")).alias("email_id"),
            F.lit("spam").alias("label"), F.lit("2024-01-01T00:00:00Z").alias("timestamp"))).alias("line"))
    emails = spark.range(5000).select(F.col("id").alias("email_id"),
                                      F.lit(dt.datetime(2024, 1, 1)).cast("timestamp").alias("received_timestamp"),
                                      F.lit("{}").alias("email_object"))
    events = mailbox_events(lines)
    per_email = spam_events_by_email(events).groupBy("email_id").agg(F.count("*").alias("k"))
    assert hot_emails(per_email) == [7]
    corpus = label_by_events(emails, events)
    counts = {r["label"]: r["count"] for r in corpus.groupBy("label").count().collect()}
    assert counts == {"spam": n}
    per_id = {r["email_id"]: r["count"] for r in corpus.groupBy("email_id").count().collect()}
    assert per_id[7] == sum(1 for i in range(n) if i % 3 == 0 or i % 5000 == 7)
    assert len(per_id) == 5000
    plan = corpus._jdf.queryExecution().executedPlan().toString()
    assert "BroadcastHashJoin" in plan
