"""Streams equal their batch counterparts, and restarts neither repeat nor skip."""

from __future__ import annotations

import re
import tempfile

from pyspark.sql import Window
from pyspark.sql import functions as F

from mailsieve.operators import ingest as I
from mailsieve.plans import streams as S
from mailsieve.sources.tables import read_table
from mailsieve.streaming.ingest import ingest_batches, read_email_table
from mailsieve.streaming.sinks import latest_rows, run_available, update_batches


def _rows(df, *cols):
    return sorted(tuple(r) for r in df.select(*cols).collect())


def test_ingest_stream_restart_equals_batch(spark, tiny_root):
    """Posted emails arrive as three files; the query stops after the first and
    resumes from its checkpoint; ids continue with no gap or repeat."""
    spark.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    work = tempfile.mkdtemp(prefix="ingest-stream-")
    inbound = read_table(spark, tiny_root, "inbound_mail").orderBy("arrived_at", "request_id")
    n = inbound.count()
    cuts = [0, n // 3, 2 * n // 3, n]
    ordered = inbound.withColumn("_pos", F.row_number().over(Window.orderBy("arrived_at", "request_id")))
    stored_max = I.max_email_id(read_table(spark, tiny_root, "mail_store"))

    def add_file(k):
        part = ordered.filter((F.col("_pos") > cuts[k]) & (F.col("_pos") <= cuts[k + 1])).drop("_pos")
        part.coalesce(1).write.mode("append").parquet(f"{work}/inbound")

    def run():
        stream = (spark.readStream.schema("request_id BIGINT, arrived_at TIMESTAMP, payload STRING")
                  .option("maxFilesPerTrigger", 1).parquet(f"{work}/inbound"))
        run_available(stream.writeStream.foreachBatch(
            ingest_batches(spark, stored_max, f"{work}/emails", f"{work}/quarantine")),
            f"{work}/checkpoint")

    add_file(0)
    run()
    add_file(1)
    add_file(2)
    run()
    run()
    streamed = read_email_table(spark, f"{work}/emails")
    batch = I.number_emails(I.accepted_requests(inbound), stored_max)
    assert _rows(streamed, "request_id", "email_id", "received_timestamp") == \
        _rows(batch, "request_id", "email_id", "received_timestamp")
    ids = [r.email_id for r in streamed.collect()]
    assert sorted(ids) == list(range(stored_max + 1, stored_max + 1 + len(ids)))


def test_archive_restart_adds_nothing(spark, tiny_root):
    out = tempfile.mkdtemp(prefix="archive-")
    first = S.archive_prediction_log(spark, tiny_root, output=out).count()
    again = S.archive_prediction_log(spark, tiny_root, output=out).count()
    assert first == again > 0


def test_snapshots_take_the_place_of_earlier_batches(spark):
    state, want = (f"{tempfile.mkdtemp(prefix='snapshots-')}/state", "k BIGINT, v STRING", ["k"]), {}
    store = update_batches(*state, every=3)
    assert latest_rows(spark, *state).count() == 0
    for batch_id in [0, 1, 2, 3, 3, 4, 5, 6, 6, 7]:  # two batches come again after a stop
        rows = {k: f"{k} in {batch_id}" for k in (batch_id % 4, 10 + batch_id)}
        store(spark.createDataFrame(list(rows.items()), "k bigint, v string"), batch_id)
        want |= rows
        assert dict(map(tuple, latest_rows(spark, *state).collect())) == want
    read = {re.search(r"batch_id=(\d+)", f)[1] for f in latest_rows(spark, *state).inputFiles() if "batch_id" in f}
    assert read == {"6", "7"}


def test_prediction_counts_restart(spark, tiny_root):
    out = tempfile.mkdtemp(prefix="counts-")
    first = _rows(S.prediction_count_stream(spark, tiny_root, output=out), "label", "n")
    assert first == _rows(S.prediction_count_stream(spark, tiny_root, output=out), "label", "n")


def test_rotated_log_files_archive_once(spark):
    """Log files are made up for the test; a second run sees only the new file."""
    import json
    import os

    from mailsieve.sources.files import stream_log_lines
    from mailsieve.streaming.archive import run_archive

    work = tempfile.mkdtemp(prefix="rotated-")
    os.makedirs(f"{work}/logs")

    def write(name, stamps):
        with open(f"{work}/logs/{name}", "w") as f:
            f.write("\n".join(json.dumps({"event": "email::id::get", "email_id": "1", "timestamp": t})
                              for t in stamps) + "\n{truncated\n")

    write("mailbox-00.log", ["2024-01-01T09:14:59Z", "2024-01-01T09:15:00Z"])
    run_archive(stream_log_lines(spark, f"{work}/logs"), f"{work}/out", ["log_file", "line_no"])
    write("mailbox-01.log", ["2024-01-01T09:01:00+00:00"])
    run_archive(stream_log_lines(spark, f"{work}/logs"), f"{work}/out", ["log_file", "line_no"])
    run_archive(stream_log_lines(spark, f"{work}/logs"), f"{work}/out", ["log_file", "line_no"])
    archived = spark.read.schema(S.ARCHIVE_SCHEMA).parquet(f"{work}/out/archive").collect()
    got = sorted((os.path.basename(r.log_file), r.line_no, r.bucket.strftime("%H:%M")) for r in archived)
    assert got == [("mailbox-00.log", 1, "09:15"), ("mailbox-00.log", 2, "09:30"),
                   ("mailbox-01.log", 1, "09:15")]
    aside = spark.read.parquet(f"{work}/out/set_aside").count()
    assert aside == 2


def test_classify_stream_equals_batch(spark, tiny_root):
    """One published model scores the requests as a stream and as a batch."""
    from mailsieve.plans import models

    registry_root = tempfile.mkdtemp(prefix="models-")
    models.train_model_from_config(spark, tiny_root, registry_root=registry_root).collect()
    batch = models.classify_requests_batch(spark, tiny_root, registry_root=registry_root)
    out = tempfile.mkdtemp(prefix="classify-")
    streamed = S.classify_request_stream(spark, tiny_root, registry_root=registry_root, output=out)
    cols = ("request_id", "predicted_class", "event", "name")
    assert _rows(streamed, *cols) == _rows(batch, *cols)
    a = {r.request_id: r.spam_probability for r in batch.collect()}
    b = {r.request_id: r.spam_probability for r in streamed.collect()}
    assert max(abs(a[k] - b[k]) for k in a) <= 1e-12
    again = S.classify_request_stream(spark, tiny_root, registry_root=registry_root, output=out)
    assert again.count() == len(a)


def test_large_bucket_is_archived_by_several_tasks(spark):
    """Made-up lines that all fall into one bucket."""
    from mailsieve.streaming.archive import archive_batches

    out = tempfile.mkdtemp(prefix="large-bucket-")
    lines = spark.range(0, 40000, 1, 8).select(
        F.lit("a.log").alias("log_file"), F.col("id").alias("line_no"),
        F.concat(F.lit('{"timestamp":"2024-01-01T09:00:00Z","x":"'), F.sha2(F.col("id").cast("string"), 256), F.lit('"}')).alias("line"))
    size = "spark.sql.adaptive.advisoryPartitionSizeInBytes"
    before = spark.conf.get(size)
    spark.conf.set(size, "256k")
    try:
        archive_batches(out, ["log_file", "line_no"])(lines, 0)
    finally:
        spark.conf.set(size, before)
    archived = spark.read.schema(S.ARCHIVE_SCHEMA).parquet(f"{out}/archive")
    assert archived.count() == 40000 and len(archived.inputFiles()) > 1
