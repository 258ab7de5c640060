"""Streaming jobs. Each runs its query over everything available (a restart
with the same checkpoint continues where the last run stopped) and returns the
output it maintains, read back from storage."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mailsieve.models import registry
from mailsieve.models.config import load_config
from mailsieve.operators import ingest as I
from mailsieve.operators.logs import mailbox_events, prediction_records
from mailsieve.operators.mailbox import folder_moves
from mailsieve.plans.corpus import SPAM_STATE_CTE
from mailsieve.plans.ingest import INGEST_INBOUND_MAIL_SQL
from mailsieve.plans.models import publish, request_bodies
from mailsieve.plans.sql_parts import MAILBOX_EVENTS_CTE, prediction_records_cte
from mailsieve.session import prepare_session, run_folder
from mailsieve.sources.tables import read_table, stream_table
from mailsieve.streaming.archive import run_archive
from mailsieve.streaming.classify import classify_batches
from mailsieve.streaming.corpus import maintain_corpus, maintained_corpus
from mailsieve.streaming.ingest import ingest_batches, read_email_table
from mailsieve.streaming.sinks import latest_rows, run_available, update_batches

ARCHIVE_SCHEMA = "log_file STRING, line_no BIGINT, line STRING, bucket TIMESTAMP"
PREDICTION_ARCHIVE_SCHEMA = ("log_file STRING, line_no BIGINT, object_name STRING, line STRING, "
                             "bucket TIMESTAMP")


def _archive(spark: SparkSession, root: str, table: str, output: str | None,
             object_names: bool) -> str:
    prepare_session(spark)
    out = output or run_folder(spark, f"{table}_archive")
    run_archive(stream_table(spark, root, table), out, ["log_file", "line_no"], 15, object_names)
    return out


def archive_mailbox_log(spark: SparkSession, root: str, output: str | None = None) -> DataFrame:
    """Stream mailbox log lines into an archive partitioned by 15-minute bucket."""
    out = _archive(spark, root, "mailbox_log", output, object_names=False)
    return (spark.read.schema(ARCHIVE_SCHEMA).parquet(f"{out}/archive")
            .select("log_file", "line_no", "bucket", "line"))


def archive_prediction_log(spark: SparkSession, root: str, output: str | None = None) -> DataFrame:
    """Stream prediction log lines into an archive partitioned by 15-minute bucket,
    each with the name of the object its bucket is flushed to."""
    out = _archive(spark, root, "prediction_log", output, object_names=True)
    return (spark.read.schema(PREDICTION_ARCHIVE_SCHEMA).parquet(f"{out}/archive")
            .select("log_file", "line_no", "bucket", "object_name", "line"))


def ingest_inbound_mail_stream(spark: SparkSession, root: str, target: str | None = None) -> DataFrame:
    """The email intake as a checkpointed stream over posted emails."""
    prepare_session(spark)
    out = target or run_folder(spark, "ingest_stream")
    stored_max = I.max_email_id(read_table(spark, root, "mail_store"))
    inbound = stream_table(spark, root, "inbound_mail")
    run_available(inbound.writeStream.foreachBatch(
        ingest_batches(spark, stored_max, f"{out}/emails", f"{out}/quarantine")),
        f"{out}/checkpoint")
    return read_email_table(spark, f"{out}/emails")


def classify_request_stream(spark: SparkSession, root: str, registry_root: str | None = None,
                            version: str | None = None, output: str | None = None) -> DataFrame:
    """Classify arriving requests with a stored model and log each prediction.

    Without a registry, config 1 is trained on the corpus and published first.
    """
    prepare_session(spark)
    if registry_root is None:
        registry_root = run_folder(spark, "models")
        publish(spark, read_table(spark, root, "spam_corpus"),
                load_config(read_table(spark, root, "model_configs"), 1), registry_root)
    model = registry.load_model(spark, registry_root, version)
    out = output or run_folder(spark, "classify_stream")
    requests = request_bodies(stream_table(spark, root, "classify_requests"))
    run_available(requests.writeStream.foreachBatch(
        classify_batches(model, f"{out}/results", f"{out}/prediction_log")), f"{out}/checkpoint")
    schema = ("request_id BIGINT, predicted_class STRING, spam_probability DOUBLE, event STRING, "
              "name STRING, batch_id BIGINT")
    return spark.read.schema(schema).parquet(f"{out}/results").drop("batch_id")


def prediction_count_stream(spark: SparkSession, root: str, output: str | None = None) -> DataFrame:
    """Running prediction totals per logged label, kept by a streaming aggregate."""
    prepare_session(spark)
    out = output or run_folder(spark, "prediction_counts")
    records = prediction_records(stream_table(spark, root, "prediction_log"))
    counts = records.filter("ok").groupBy("label").agg(F.count("*").alias("n"))
    state = (f"{out}/counts", "label STRING, n BIGINT", ["label"])
    run_available(counts.writeStream.outputMode("update").foreachBatch(update_batches(*state)), f"{out}/checkpoint")
    return latest_rows(spark, *state)


def mailbox_state_stream(spark: SparkSession, root: str, output: str | None = None) -> DataFrame:
    """Current folder per email id, maintained as mailbox lines stream in.

    ``max(struct(event_time, folder))`` is order-insensitive, so late lines
    update the state whenever they arrive.
    """
    prepare_session(spark)
    out = output or run_folder(spark, "mailbox_state")
    moves = folder_moves(mailbox_events(stream_table(spark, root, "mailbox_log")))
    folders = (moves.groupBy(F.col("email_key").alias("email_id"))
               .agg(F.max(F.struct("event_time", "folder")).alias("m"))
               .select("email_id", F.col("m.folder").alias("folder"),
                       F.col("m.event_time").alias("last_move")))
    state = (f"{out}/state", "email_id BIGINT, folder STRING, last_move TIMESTAMP", ["email_id"])
    run_available(folders.writeStream.outputMode("update").foreachBatch(update_batches(*state)), f"{out}/checkpoint")
    return latest_rows(spark, *state)


def maintain_labelled_corpus(spark: SparkSession, root: str, output: str | None = None,
                             max_files_per_trigger: int | None = None) -> DataFrame:
    """The labelled corpus, kept current while stored mail and mailbox lines stream in.

    Training can read it at any time with :func:`mailsieve.streaming.corpus.maintained_corpus`.
    """
    prepare_session(spark)
    out = output or run_folder(spark, "maintained_corpus")
    mail, log = (stream_table(spark, root, t, max_files_per_trigger) for t in ("mail_store", "mailbox_log"))
    maintain_corpus(spark, mail, mailbox_events(log), out)
    return maintained_corpus(spark, out)


MAINTAIN_LABELLED_CORPUS_SQL = f"""WITH {MAILBOX_EVENTS_CTE}, {SPAM_STATE_CTE},
decided AS (SELECT email_id, max(event_time) AS decided_at FROM spam_changes GROUP BY 1)
SELECT m.email_id, m.received_timestamp, m.email_object, CASE WHEN s.is_spam THEN 'spam' ELSE 'ham' END AS label, d.decided_at
FROM mail_store m LEFT JOIN spam_state s ON s.email_id = m.email_id LEFT JOIN decided d ON d.email_id = m.email_id"""

ARCHIVE_MAILBOX_LOG_SQL = f"""WITH {MAILBOX_EVENTS_CTE}
SELECT e.log_file, e.line_no, time_bucket(INTERVAL 15 MINUTE, e.event_time) + INTERVAL 15 MINUTE AS bucket,
       CAST(json(m.line) AS VARCHAR) AS line
FROM events e JOIN mailbox_log m ON m.log_file = e.log_file AND m.line_no = e.line_no
WHERE e.ok AND e.event_time IS NOT NULL"""

ARCHIVE_PREDICTION_LOG_SQL = f"""WITH {prediction_records_cte()},
b AS (SELECT log_file, line_no, time_bucket(INTERVAL 15 MINUTE, event_time) + INTERVAL 15 MINUTE AS bucket
      FROM records WHERE ok AND event_time IS NOT NULL)
SELECT b.log_file, b.line_no, b.bucket, strftime(b.bucket, '%Y-%m-%d_%H-%M') || '.json' AS object_name,
       CAST(json(p.line) AS VARCHAR) AS line
FROM b JOIN prediction_log p ON p.log_file = b.log_file AND p.line_no = b.line_no"""

INGEST_INBOUND_MAIL_STREAM_SQL = INGEST_INBOUND_MAIL_SQL

PREDICTION_COUNT_STREAM_SQL = f"""WITH {prediction_records_cte()}
SELECT label, count(*) AS n FROM records WHERE ok GROUP BY label"""

MAILBOX_STATE_STREAM_SQL = f"""WITH {MAILBOX_EVENTS_CTE}
SELECT email_key AS email_id, max({{'t': event_time, 'f': folder}}).f AS folder,
       max({{'t': event_time, 'f': folder}}).t AS last_move
FROM events
WHERE ok AND event = 'email::id::folder::folder::put' AND folder IS NOT NULL
  AND event_time IS NOT NULL AND email_key IS NOT NULL
GROUP BY email_key"""
