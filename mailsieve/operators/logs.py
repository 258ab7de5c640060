"""Parsing of the JSON-lines logs written by the mailbox and classifier services.

Each log row is ``(file, line_no, line)``. Parsing keeps one row per line: ``ok``
says whether the line is a JSON object, and unparseable lines keep null fields so
they can be reported rather than lost.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mailsieve.functions.ids import email_key
from mailsieve.functions.json_fields import normalized_json, with_object
from mailsieve.functions.times import iso_instant

MAILBOX_KEYS = ["event", "timestamp", "email_id", "folder", "label"]
PREDICTION_KEYS = ["name", "event", "label", "timestamp"]

# The text of a line that is not a JSON object.
BAD_LINE = "CASE WHEN NOT ok THEN _line END AS bad_line"

# Event kinds written by the mailbox service.
EMAIL_GET = "email::id::get"
EMAIL_FOLDER_GET = "email::id::folder::get"
EMAIL_LABELS_GET = "email::id::labels::get"
FOLDER_EMAILS_GET = "folder::emails::get"
LABELS_LABEL_GET = "labels::label::get"
FOLDER_PUT = "email::id::folder::folder::put"
LABEL_PUT = "email::id::label::put"
LABEL_DELETE = "email::id::label::delete"


def parse_lines(log: DataFrame, keys: list[str], id_cols: list[str]) -> DataFrame:
    """One row per line: ``id_cols``, ``ok``, the keys as text and ``event_time``.

    ``raw_timestamp`` keeps the logged text; ``event_time`` is its UTC instant.
    """
    fields = [F.col("_object")[k].alias("raw_timestamp" if k == "timestamp" else k) for k in keys]
    out = with_object(log, "line", keys).select(*id_cols, F.col("_object").isNotNull().alias("ok"), *fields)
    return out.withColumn("event_time", iso_instant(F.col("raw_timestamp")))


def mailbox_events(log: DataFrame, id_cols: list[str] | None = None) -> DataFrame:
    """Parsed mailbox log: ``log_file, line_no, ok, event, raw_timestamp, email_id,
    folder, label, event_time, email_key`` where ``email_key`` is the id as a
    number when it is all digits."""
    events = parse_lines(log, MAILBOX_KEYS, id_cols or ["log_file", "line_no"])
    return events.withColumn("email_key", email_key(F.col("email_id")))


def prediction_records(log: DataFrame, id_cols: list[str] | None = None) -> DataFrame:
    """Parsed prediction log: ``ok, name, event, label, raw_timestamp, event_time``."""
    return parse_lines(log, PREDICTION_KEYS, id_cols or ["log_file", "line_no"])


def scanned_mailbox_log(log: DataFrame) -> DataFrame:
    """Declared-schema view of every mailbox line. Lines that are not JSON objects have
    ``ok`` false and keep their text in ``bad_line``."""
    return mailbox_events(log.withColumn("_line", F.col("line")), ["log_file", "line_no", "_line"]).select(
        "log_file", "line_no", "ok", "event", "event_time", "email_id", "folder", "label", F.expr(BAD_LINE))


def scanned_prediction_log(log: DataFrame) -> DataFrame:
    """As :func:`scanned_mailbox_log`, for the prediction log."""
    return prediction_records(log.withColumn("_line", F.col("line")), ["log_file", "line_no", "_line"]).select(
        "log_file", "line_no", "ok", "name", "event", "label", "event_time", F.expr(BAD_LINE))


def normalize_lines(log: DataFrame) -> DataFrame:
    """Each line re-serialized as compact UTF-8 JSON, all keys kept; null if invalid."""
    return log.select("log_file", "line_no", normalized_json(F.col("line")).alias("normalized"))


def parse_event_times(log: DataFrame) -> DataFrame:
    events = mailbox_events(log).filter("ok")
    return events.select("log_file", "line_no", F.col("raw_timestamp").alias("raw"), "event_time")
