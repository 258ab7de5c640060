"""End-to-end jobs on the smallest tables: written outputs, reruns, registry,
config handling and the approximate statistics."""

from __future__ import annotations

import glob
import json
import tempfile
import threading

import pytest
from pyspark.sql import functions as F

from mailsieve.models import registry
from mailsieve.plans import corpus, ingest, models, published, store_stats
from mailsieve.sources.releases import read_current
from tests.conftest import duck


def test_ingest_rerun_adds_nothing(spark, tiny_root):
    target = f"{tempfile.mkdtemp(prefix='ingest-')}/emails"
    first = ingest.ingest_inbound_mail(spark, tiny_root, target=target)
    n, q = first.count(), spark.read.parquet(f"{target}_quarantine").count()
    again = ingest.ingest_inbound_mail(spark, tiny_root, target=target)
    assert again.count() == n and spark.read.parquet(f"{target}_quarantine").count() == q
    ids = sorted(r.email_id for r in again.collect())
    assert ids == list(range(ids[0], ids[0] + n)) and len(set(r.request_id for r in again.collect())) == n


def test_corpus_written_with_stage_counts(spark, tiny_root):
    out = tempfile.mkdtemp(prefix="corpus-")
    written = corpus.build_labelled_corpus(spark, tiny_root, output=out)
    report = read_current(spark, out, "stage_counts").first()
    assert report.joined_rows == written.count()
    assert report.emails == spark.read.parquet(f"{tiny_root}/mail_store.parquet").count()


def test_train_publish_and_classify(spark, tiny_root):
    reg = tempfile.mkdtemp(prefix="models-")
    meta = models.train_model_from_config(spark, tiny_root, registry_root=reg).collect()
    labels = duck(tiny_root).execute(
        "SELECT label, count(*) FROM spam_corpus WHERE label IS NOT NULL GROUP BY 1").fetchall()
    assert sorted((r.label, r.n_rows) for r in meta) == sorted(labels)
    version = meta[0].model_version
    assert registry.latest_version(spark, reg) == version
    log = f"{tempfile.mkdtemp(prefix='predlog-')}/lines"
    first = models.classify_requests_batch(spark, tiny_root, registry_root=reg, log_path=log)
    again = models.classify_requests_batch(spark, tiny_root, registry_root=reg, version=version)
    a = {r.request_id: r.spam_probability for r in first.collect()}
    b = {r.request_id: r.spam_probability for r in again.collect()}
    assert a == b and len(a) == spark.read.parquet(f"{tiny_root}/classify_requests.parquet").count()
    logged = spark.read.json(log)
    assert logged.count() == len(a) and set(logged.columns) == {"name", "event", "label", "timestamp"}


def test_trainings_in_one_second_have_versions_of_their_own(spark):
    root, second = tempfile.mkdtemp(prefix="models-"), 1_700_000_000
    names = [registry.new_version(second + i) for i in range(3)]
    assert registry.free_version(spark, root, second) == names[0]
    for i in range(2):
        record = {"version": names[i], "value_counts": {}}
        spark.createDataFrame([(json.dumps(record),)], "value string").write.text(f"{root}/{names[i]}/metadata")
        assert registry.free_version(spark, root, second) == names[i + 1]


def test_config_record_written(spark, tiny_root):
    out = f"{tempfile.mkdtemp(prefix='config-')}/record"
    row = models.export_chosen_config(spark, tiny_root, output=out).first()
    record = spark.read.json(out).first()
    assert record.metrics.accuracy == pytest.approx(row.accuracy)
    assert json.loads(row.reg_params)["C"] == 1.0 and 0 <= row.precision <= 1


def test_sketches_within_bounds(spark, small_root):
    exact = {r[0]: (r[1], r[2]) for r in duck(small_root).execute(
        store_stats.EXACT_DISTINCT_SENDERS_DAILY_SQL).fetchall()}
    approx = store_stats.approx_distinct_senders_daily(spark, small_root).collect()
    assert len(approx) == len(exact)
    close = sum(abs(r.approx_senders - exact[r.day][1]) <= 0.05 * exact[r.day][1] for r in approx)
    assert all(r.n_emails == exact[r.day][0] for r in approx) and close >= 0.95 * len(approx)
    lengths = sorted(r[0] for r in duck(small_root).execute(store_stats.EXACT_BODY_LENGTHS_SQL).fetchall())
    q = store_stats.approx_body_length_quantiles(spark, small_root).first()
    n = len(lengths)
    assert q.n == n
    for p, value in ((0.25, q.p25), (0.5, q.p50), (0.75, q.p75), (0.99, q.p99)):
        lo = sum(1 for x in lengths if x < value)
        hi = sum(1 for x in lengths if x <= value)
        assert lo - 0.01 * n <= p * n <= hi + 0.01 * n


def test_label_modes(spark, tiny_root):
    from mailsieve.operators.labeling import label_emails
    from mailsieve.operators.logs import mailbox_events
    from mailsieve.sources.tables import read_table
    emails = read_table(spark, tiny_root, "mail_store")
    events = mailbox_events(read_table(spark, tiny_root, "mailbox_log"))
    assert label_emails(emails, events, "state").count() == emails.count()
    assert label_emails(emails, events, "events").filter(F.col("label") == "ham").count() <= emails.count()
    with pytest.raises(ValueError):
        label_emails(emails, events, "other")


def test_ingest_rerun_after_half_an_append_leaves_no_gap(spark, tiny_root):
    target = f"{tempfile.mkdtemp(prefix='ingest-')}/emails"
    whole = {r["request_id"]: r["email_id"] for r in ingest.ingest_inbound_mail(spark, tiny_root, target=target).collect()}
    half = f"{tempfile.mkdtemp(prefix='ingest-')}/emails"  # the same table as a stop halfway would leave it
    spark.read.parquet(target).where("email_id % 3 = 0").write.parquet(half)
    again = ingest.ingest_inbound_mail(spark, tiny_root, target=half)
    assert {r["request_id"]: r["email_id"] for r in again.collect()} == whole
    assert again.count() == len(whole)


def test_filtered_mail_is_logged_once(spark, tiny_root):
    target = f"{tempfile.mkdtemp(prefix='filter-')}/emails"
    first = published.filter_inbound_mail(spark, tiny_root, target=target).collect()
    again = published.filter_inbound_mail(spark, tiny_root, target=target).collect()
    assert sorted(first) == sorted(again)
    logged = spark.read.json(f"{target}_predictions")
    assert logged.count() == logged.select("email_id").distinct().count() == len(first)


def test_bad_log_lines_are_reported_with_their_text(spark, tiny_root):
    from mailsieve.plans import logs

    path = f"{tempfile.mkdtemp(prefix='bad-lines-')}/lines"
    scanned = logs.scan_mailbox_log(spark, tiny_root, bad_lines_path=path)
    reported = spark.read.parquet(path)
    assert reported.columns == ["log_file", "line_no", "line"]
    assert reported.count() == scanned.filter("not ok").count() > 0
