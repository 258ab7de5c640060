"""Readers and writers: JSON-lines logs and corpus files, the event-log sink and
a partitioned JDBC round trip through an embedded, in-process Derby database.
The files written here are made up for the test."""

from __future__ import annotations

import datetime as dt
import json
import os
import tempfile

from pyspark.sql import functions as F

from mailsieve.operators.logs import mailbox_events
from mailsieve.sources.files import (append_emails_jdbc, append_event_log, read_emails_jdbc,
                                     read_log_lines, scan_corpus, scan_corpus_lines)
from mailsieve.sources.tables import read_table


def test_log_lines_keep_every_line(spark):
    folder = tempfile.mkdtemp(prefix="logs-")
    with open(f"{folder}/a.log", "w") as f:
        f.write('{"event": "x", "email_id": "1"}\n\n{"event": "y"')          # no final newline
    with open(f"{folder}/b.log", "w") as f:
        f.write('{"event": "z"}\n')
    lines = read_log_lines(spark, folder)
    got = sorted((os.path.basename(r.log_file), r.line_no, r.line) for r in lines.collect())
    assert got == [("a.log", 1, '{"event": "x", "email_id": "1"}'), ("a.log", 2, ""),
                   ("a.log", 3, '{"event": "y"'), ("b.log", 1, '{"event": "z"}')]
    parsed = {(os.path.basename(r.log_file), r.line_no): r.ok for r in mailbox_events(lines).collect()}
    assert parsed[("a.log", 1)] and not parsed[("a.log", 2)] and not parsed[("a.log", 3)]


def test_corpus_files_recursive_suffix_and_bad_lines(spark):
    folder = tempfile.mkdtemp(prefix="corpus-")
    os.makedirs(f"{folder}/2024/01")
    good = {"email_object": json.dumps({"to": "a", "from": "b", "subject": "s", "body": "t"}),
            "label": "ham"}
    with open(f"{folder}/2024/01/part.json", "w") as f:
        f.write(json.dumps(good) + "\n" + "{broken\n" + json.dumps({**good, "label": "spam"}))
    with open(f"{folder}/_SUCCESS", "w") as f:
        f.write("")
    with open(f"{folder}/notes.json.bak", "w") as f:
        f.write(json.dumps(good))
    rows = scan_corpus(spark, folder).collect()
    assert sorted(r.label for r in rows if r._corrupt is None) == ["ham", "spam"]
    assert [r._corrupt for r in rows if r._corrupt is not None] == ["{broken"]


def test_event_log_omits_null_keys(spark):
    folder = tempfile.mkdtemp(prefix="events-")
    rows = [("email::id::get", dt.datetime(2024, 1, 1, 9, 0, 0, 1, tzinfo=dt.timezone.utc), "7", None, None)]
    df = spark.createDataFrame(rows, "event string, timestamp timestamp, email_id string, folder string, label string")
    append_event_log(df, f"{folder}/log")
    text = [line for name in os.listdir(f"{folder}/log") if name.endswith(".json")
            for line in open(f"{folder}/log/{name}") if line.strip()]
    assert [json.loads(t) for t in text] == [{"event": "email::id::get",
                                             "timestamp": "2024-01-01T09:00:00.000001Z", "email_id": "7"}]


def test_jdbc_round_trip_in_ranges(spark, tiny_root):
    folder = tempfile.mkdtemp(prefix="derby-")
    url = f"jdbc:derby:{folder}/db;create=true"
    props = {"driver": "org.apache.derby.iapi.jdbc.AutoloadedDriver"}
    emails = read_table(spark, tiny_root, "mail_store").select("email_id", "received_timestamp",
                                                                "email_object")
    append_emails_jdbc(emails, url, "EMAILS", props)
    bounds = emails.agg(F.min("email_id"), F.max("email_id")).first()
    back = read_emails_jdbc(spark, url, "EMAILS", props, bounds[0], bounds[1], 4)
    assert back.rdd.getNumPartitions() == 4
    want = sorted(tuple(r) for r in emails.collect())
    got = sorted((r[0], r[1], r[2]) for r in back.collect())
    assert got == want


def test_line_numbers_do_not_depend_on_splits(spark, tmp_path):
    (tmp_path / "tree" / "deep" / "tree").mkdir(parents=True)
    lines = [f'{{"label": "ham", "email_object": "{i}"}}' if i % 7 else ["", "[1]", '{"a"', "{'a': 1}"][i // 7 % 4]
             for i in range(500)]
    (tmp_path / "tree" / "deep" / "tree" / "a b+é.json").write_text("\r\n".join(lines))
    (tmp_path / "tree" / "one.json").write_text('{"received_timestamp": "2024-01-01T01:00:00+01:00"}\n\n')
    (tmp_path / "tree" / "other.txt").write_text("{}\n")
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "1000")
    try:
        rows = scan_corpus_lines(spark, str(tmp_path / "tree"), str(tmp_path / "out")).collect()
        bad = spark.read.parquet(str(tmp_path / "out" / "bad_lines")).collect()
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)
    got = {(r.object_name, r.line_no): (r.ok, r.email_object) for r in rows}
    want = {("deep/tree/a b+é.json", i + 1): (i % 7 != 0, str(i) if i % 7 else None) for i in range(500)}
    assert got == want | {("one.json", 1): (True, None), ("one.json", 2): (False, None)}
    assert len(rows) == 502
    long = "deep/tree/a b+é.json"
    assert {(r["line_no"], r["line"]) for r in bad if r["object_name"] == long} == {(i + 1, line) for i, line in enumerate(lines) if i % 7 == 0}
    assert [r["line"] for r in bad if r["object_name"] == "one.json"] == [""]
