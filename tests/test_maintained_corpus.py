"""The corpus that streams keep current. Its mail and log lines are made up for the test."""

from __future__ import annotations

import json

from mailsieve.operators.logs import mailbox_events
from mailsieve.session import prepare_session
from mailsieve.sources.releases import current_number
from mailsieve.sources.tables import SCHEMAS
from mailsieve.streaming import corpus


def change(email_id, minute, kind="put", label="spam"):
    return json.dumps({"event": f"email::id::label::{kind}", "email_id": str(email_id), "label": label,
                       "timestamp": f"2024-03-01T10:{minute:02d}:00Z"})


def add(spark, folder, table, rows):
    spark.createDataFrame(rows, SCHEMAS[table]).coalesce(1).write.mode("append").parquet(f"{folder}/{table}")


def labels(spark, out):
    return sorted((r.email_id, r.label, r.decided_at and r.decided_at.minute) for r in corpus.maintained_corpus(spark, out).collect())


def test_labels_follow_the_log_in_any_order_and_across_restarts(spark, tmp_path):
    prepare_session(spark)
    folder, out = str(tmp_path), str(tmp_path / "out")
    n = iter(range(100))

    def log(*lines):
        add(spark, folder, "mailbox_log", [("a.log", next(n), line) for line in lines])

    def mail(*ids):
        add(spark, folder, "mail_store", [(i, None, f'{{"body": "{i}"}}') for i in ids])

    def run():
        streams = [spark.readStream.schema(SCHEMAS[t]).option("maxFilesPerTrigger", 1).parquet(f"{folder}/{t}")
                   for t in ("mail_store", "mailbox_log")]
        corpus.maintain_corpus(spark, streams[0], mailbox_events(streams[1]), out)

    mail(1, 2)
    log(change(1, 5), change(3, 7), change(2, 9, label="work"), "not JSON")
    assert labels(spark, out) == []
    run()
    assert labels(spark, out) == [(1, "spam", 5), (2, "ham", None)]
    log(change(1, 8, "delete"), change(2, 4), change(2, 4, "delete"))
    log(change(1, 6), change(1, 8, "delete"), change(99, 1))  # late and repeated lines
    mail(3)
    run()
    want = [(1, "ham", 8), (2, "spam", 4), (3, "spam", 7)]
    assert labels(spark, out) == want
    run()
    assert labels(spark, out) == want

    # A batch that comes again after it was published changes nothing.
    published = current_number(spark, out)
    again = spark.createDataFrame([(7, None, "{}", None, True)],
                                  "email_id BIGINT, received_timestamp TIMESTAMP, email_object STRING, "
                                  "last STRUCT<event_time: TIMESTAMP, is_put: BOOLEAN>, is_mail BOOLEAN")
    corpus.maintain_batches(spark, out)(again, published - 1)
    assert labels(spark, out) == want
    # A batch that stopped before it was published is not seen, and then replaced.
    corpus.write_batch(again.select("email_id", "received_timestamp", "email_object"), f"{out}/mail", published)
    assert labels(spark, out) == want
    corpus.maintain_batches(spark, out)(again, published)
    assert labels(spark, out) == want + [(7, "ham", None)]
