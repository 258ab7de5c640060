"""Jobs that build the labelled corpus from stored mail and the mailbox log."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from mailsieve.operators.labeling import (SPAM, label_by_events, label_by_state, label_spam_events,
                                          rule_disagreements, spam_events, spam_events_by_email,
                                          stage_counts)
from mailsieve.operators.logs import mailbox_events
from mailsieve.plans.sql_parts import MAILBOX_EVENTS_CTE
from mailsieve.session import prepare_session, run_folder, table_folder
from mailsieve.sources.files import read_written, write_table
from mailsieve.sources.releases import Release
from mailsieve.sources.tables import read_table


def _inputs(spark: SparkSession, root: str) -> tuple[DataFrame, DataFrame]:
    prepare_session(spark)
    return read_table(spark, root, "mail_store"), mailbox_events(read_table(spark, root, "mailbox_log"))


def spam_log_events(spark: SparkSession, root: str) -> DataFrame:
    """Mailbox log lines labelled exactly 'spam', any event kind, repeats kept."""
    _, events = _inputs(spark, root)
    return spam_events(events).select("log_file", "line_no", "event", "email_id", "event_time")


SPAM_LOG_EVENTS_SQL = f"""WITH {MAILBOX_EVENTS_CTE}
SELECT log_file, line_no, event, email_id, event_time FROM events
WHERE ok AND label = 'spam'"""


def labelled_corpus(spark: SparkSession, root: str) -> DataFrame:
    """The events-rule corpus as a lazy DataFrame (not written)."""
    emails, events = _inputs(spark, root)
    return label_by_events(emails, events)


def build_labelled_corpus(spark: SparkSession, root: str, output: str | None = None,
                          fmt: str = "parquet") -> DataFrame:
    """Join every stored email to the spam events naming it; unnamed emails are ham.

    The log is parsed once, into a table that holds little more than its spam
    events; the join, the hot-email check and the counts read that table. The tables
    ``corpus`` and ``stage_counts`` (one row) then replace those of the run before, both in one
    step, under ``output`` or else the shared folder of the labelled corpus;
    ``sources.releases.read_current`` reads them. Returns the corpus as written.
    """
    emails, events = _inputs(spark, root)
    is_spam = F.col("ok") & (F.col("label") == SPAM)
    parsed = f"{run_folder(spark, 'labelled_corpus')}/log_events"
    write_table(events.select("ok", *[F.when(is_spam, F.col(c)).alias(c) for c in SPAM_EVENT_FIELDS]), parsed)
    events = read_written(spark, parsed, LOG_EVENTS_SCHEMA)
    release = Release(spark, output or table_folder(spark, "labelled_corpus"))
    corpus = release.write("corpus", label_spam_events(emails, spam_events_by_email(events)), fmt)
    release.write("stage_counts", stage_counts(emails, events).coalesce(1), "json")
    release.publish()
    return corpus


SPAM_EVENT_FIELDS = ["label", "email_id", "email_key", "event", "event_time"]
LOG_EVENTS_SCHEMA = "ok BOOLEAN, label STRING, email_id STRING, email_key BIGINT, event STRING, event_time TIMESTAMP"


BUILD_LABELLED_CORPUS_SQL = f"""WITH {MAILBOX_EVENTS_CTE},
spam AS (SELECT email_key AS email_id, event, event_time, email_id AS log_email_id
         FROM events WHERE ok AND label = 'spam' AND email_key IS NOT NULL)
SELECT m.email_id, m.received_timestamp, m.email_object,
       CASE WHEN s.email_id IS NULL THEN 'ham' ELSE 'spam' END AS label,
       s.event, s.event_time, s.log_email_id
FROM mail_store m LEFT JOIN spam s ON s.email_id = m.email_id"""


def build_labelled_corpus_by_state(spark: SparkSession, root: str, output: str | None = None,
                                   fmt: str = "parquet") -> DataFrame:
    """Label each stored email by whether its spam label is currently applied.

    The table ``corpus`` replaces that of the run before in one step, as in
    :func:`build_labelled_corpus`.
    """
    emails, events = _inputs(spark, root)
    release = Release(spark, output or table_folder(spark, "labelled_corpus_by_state"))
    corpus = release.write("corpus", label_by_state(emails, events), fmt)
    release.publish()
    return corpus


SPAM_STATE_CTE = """
spam_changes AS (
  SELECT email_key AS email_id, event_time, event = 'email::id::label::put' AS is_put
  FROM events
  WHERE ok AND event IN ('email::id::label::put', 'email::id::label::delete')
    AND label = 'spam' AND email_key IS NOT NULL AND event_time IS NOT NULL
),
spam_state AS (
  SELECT email_id, arg_max(is_put, (event_time, is_put)) AS is_spam FROM spam_changes GROUP BY email_id
)"""

BUILD_LABELLED_CORPUS_BY_STATE_SQL = f"""WITH {MAILBOX_EVENTS_CTE}, {SPAM_STATE_CTE}
SELECT m.email_id, m.received_timestamp, m.email_object,
       CASE WHEN s.is_spam THEN 'spam' ELSE 'ham' END AS label
FROM mail_store m LEFT JOIN spam_state s ON s.email_id = m.email_id"""


def corpus_stage_counts(spark: SparkSession, root: str) -> DataFrame:
    """Log rows, spam rows, spam rows with an id, emails and joined corpus rows."""
    emails, events = _inputs(spark, root)
    return stage_counts(emails, events)


CORPUS_STAGE_COUNTS_SQL = f"""WITH {MAILBOX_EVENTS_CTE},
per_email AS (SELECT email_key AS email_id, count(*) AS k FROM events
              WHERE ok AND label = 'spam' AND email_key IS NOT NULL GROUP BY 1)
SELECT (SELECT count(*) FROM events WHERE ok) AS log_rows,
       (SELECT count(*) FROM events WHERE ok AND label = 'spam') AS spam_rows,
       (SELECT count(*) FROM events WHERE ok AND label = 'spam' AND email_id IS NOT NULL) AS spam_rows_with_id,
       (SELECT count(*) FROM mail_store) AS emails,
       (SELECT CAST(COALESCE(sum(COALESCE(k, 1)), 0) AS BIGINT)
          FROM mail_store m LEFT JOIN per_email p ON p.email_id = m.email_id) AS joined_rows"""


def preview_corpus(spark: SparkSession, root: str, k: int = 5) -> DataFrame:
    """First ``k`` events-rule corpus rows by email object text (a top-k report).

    Rows are ordered by (email_object, email_id) first, so the first ``k`` rows
    come from at most the first ``k`` emails. Those are taken with a per-task
    top-k (no shuffle of the email table) and only they are joined to the spam
    events; the final order and limit run over at most k emails' rows.
    """
    emails, events = _inputs(spark, root)
    first_emails = emails.orderBy(F.col("email_object").asc(), F.col("email_id").asc()).limit(k)
    corpus = label_by_events(first_emails, events)
    order = [F.col("email_object").asc(), F.col("email_id").asc(),
             F.col("event_time").asc_nulls_first(), F.col("log_email_id").asc_nulls_first()]
    top = corpus.orderBy(*order).limit(k)
    return top.select(F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"),
                      "email_id", "email_object", "label")


PREVIEW_CORPUS_SQL = f"""WITH {MAILBOX_EVENTS_CTE},
spam AS (SELECT email_key AS email_id, event, event_time, email_id AS log_email_id
         FROM events WHERE ok AND label = 'spam' AND email_key IS NOT NULL),
corpus AS (
  SELECT m.email_id, m.email_object, CASE WHEN s.email_id IS NULL THEN 'ham' ELSE 'spam' END AS label,
         s.event_time, s.log_email_id
  FROM mail_store m LEFT JOIN spam s ON s.email_id = m.email_id)
SELECT CAST(row_number() OVER (ORDER BY email_object, email_id, event_time NULLS FIRST,
                                  log_email_id NULLS FIRST) AS INTEGER) AS rank,
       email_id, email_object, label
FROM corpus
ORDER BY email_object, email_id, event_time NULLS FIRST, log_email_id NULLS FIRST
LIMIT 5"""


def union_training_sources(spark: SparkSession, root: str) -> DataFrame:
    """Historic corpus rows followed by state-labelled stored mail, duplicates kept."""
    emails, events = _inputs(spark, root)
    corpus = read_table(spark, root, "spam_corpus")
    cols = ["email_id", "received_timestamp", "email_object", "label"]
    return (corpus.select(F.lit("corpus").alias("source"), *cols)
            .unionByName(label_by_state(emails, events).select(F.lit("store").alias("source"), *cols)))


UNION_TRAINING_SOURCES_SQL = f"""WITH {MAILBOX_EVENTS_CTE}, {SPAM_STATE_CTE}
SELECT 'corpus' AS source, email_id, received_timestamp, email_object, label FROM spam_corpus
UNION ALL
SELECT 'store' AS source, m.email_id, m.received_timestamp, m.email_object,
       CASE WHEN s.is_spam THEN 'spam' ELSE 'ham' END AS label
FROM mail_store m LEFT JOIN spam_state s ON s.email_id = m.email_id"""


def labelling_rule_disagreements(spark: SparkSession, root: str) -> DataFrame:
    """Stored emails labelled differently by the events rule (any spam event,
    removals and listings included) and the state rule (current spam label),
    with their spam events by kind: the share of corpus labels the events rule
    gets wrong."""
    return rule_disagreements(*_inputs(spark, root))


LABELLING_RULE_DISAGREEMENTS_SQL = f"""WITH {MAILBOX_EVENTS_CTE}, {SPAM_STATE_CTE},
per_email AS (
  SELECT email_key AS email_id,
         count(*) FILTER (WHERE event = 'email::id::label::put') AS spam_puts,
         count(*) FILTER (WHERE event = 'email::id::label::delete') AS spam_deletes,
         count(*) FILTER (WHERE event IS NULL OR event NOT IN ('email::id::label::put', 'email::id::label::delete')) AS spam_other
  FROM events WHERE ok AND label = 'spam' AND email_key IS NOT NULL GROUP BY 1),
j AS (
  SELECT m.email_id, CASE WHEN p.email_id IS NOT NULL THEN 'spam' ELSE 'ham' END AS events_label,
         CASE WHEN COALESCE(s.is_spam, FALSE) THEN 'spam' ELSE 'ham' END AS state_label,
         COALESCE(p.spam_puts, 0) AS spam_puts, COALESCE(p.spam_deletes, 0) AS spam_deletes,
         COALESCE(p.spam_other, 0) AS spam_other
  FROM mail_store m LEFT JOIN per_email p ON p.email_id = m.email_id
  LEFT JOIN spam_state s ON s.email_id = m.email_id)
SELECT * FROM j WHERE events_label <> state_label"""
