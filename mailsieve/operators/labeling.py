"""Labelled corpus from stored mail and the mailbox log.

Two labelling rules:

* ``events``: every log line whose label is exactly ``spam`` marks the email it
  names, whatever the event kind (removals and listings included). An email gets
  one row per such line, or one ``ham`` row when no line names it.
* ``state``: the latest spam put/delete for the email decides (a put wins a tie);
  one row per email.

The events rule is one left outer join, so the texts are shuffled once. Events of
hot emails (a large share of all spam events) are joined against a broadcast of
those few email rows instead, so no single task receives a hot email's events.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mailsieve.operators.logs import LABEL_DELETE, LABEL_PUT

SPAM = "spam"
HAM = "ham"


def filter_label(df: DataFrame, label: str = SPAM, negate: bool = False, col: str = "label") -> DataFrame:
    """Rows whose label equals ``label`` exactly (case-sensitive), or, with
    ``negate``, all other rows including null labels."""
    same = F.col(col).eqNullSafe(F.lit(label))
    return df.filter(~same if negate else same)


def fill_default_label(df: DataFrame, label: str = HAM, col: str = "label") -> DataFrame:
    """Null labels become ``label``; others are kept."""
    return df.withColumn(col, F.coalesce(F.col(col), F.lit(label)))


def spam_events(events: DataFrame) -> DataFrame:
    """Parsed log lines with label exactly ``spam`` (case-sensitive), repeats kept."""
    return events.filter(F.col("ok") & (F.col("label") == F.lit(SPAM)))


def spam_events_by_email(events: DataFrame) -> DataFrame:
    """Spam events that name an email by an all-digit id: ``email_id`` (number),
    ``event``, ``event_time``, ``log_email_id`` (the raw text)."""
    return (spam_events(events)
            .filter(F.col("email_key").isNotNull())
            .select(F.col("email_key").alias("email_id"), "event", "event_time",
                    F.col("email_id").alias("log_email_id")))


# An email holding at least this share of all spam events is "hot"; there can be
# at most 1 / HOT_SHARE such emails, so their rows form a bounded broadcast side.
HOT_SHARE = 0.001


def hot_emails(spam_per_email: DataFrame, share: float = HOT_SHARE) -> list[int]:
    """Ids of emails named by at least ``share`` of all spam events (at most 1/share).

    The total is an ordinary aggregate (one number); the filter then runs on
    every partition, so only the few hot ids reach the driver.
    """
    total = spam_per_email.agg(F.sum("k")).first()[0] or 0
    if total == 0:
        return []
    hot = spam_per_email.filter(F.col("k") >= F.lit(share * total)).select("email_id")
    return [r["email_id"] for r in hot.collect()]


def label_by_events(emails: DataFrame, events: DataFrame, hot_share: float = HOT_SHARE) -> DataFrame:
    """One row per (email, spam event naming it); unnamed emails once as ham.

    Events of hot emails (see :func:`hot_emails`) meet a broadcast of those few
    email rows, so an email drawing a third of the log is spread over every
    task that reads the log; all other events take the shuffle join.
    """
    return label_spam_events(emails, spam_events_by_email(events), hot_share)


def label_spam_events(emails: DataFrame, spam: DataFrame, hot_share: float = HOT_SHARE) -> DataFrame:
    """:func:`label_by_events` from spam events already narrowed by
    :func:`spam_events_by_email` (for example, read back from a written table)."""
    hot = hot_emails(spam.groupBy("email_id").agg(F.count("*").alias("k")), hot_share)
    others, their_spam = emails, spam
    if hot:
        hot_ids = F.broadcast(emails.sparkSession.createDataFrame([(i,) for i in hot], "email_id bigint"))
        others, their_spam = (df.join(hot_ids, "email_id", "left_anti") for df in (emails, spam))
    labelled = others.join(their_spam, "email_id", "left")
    if hot:
        labelled = labelled.unionByName(spam.join(F.broadcast(emails.join(hot_ids, "email_id")), "email_id"))
    label = F.when(F.col("log_email_id").isNotNull(), SPAM).otherwise(HAM).alias("label")
    return labelled.select("email_id", "received_timestamp", "email_object", label, "event", "event_time", "log_email_id")


def spam_changes(events: DataFrame) -> DataFrame:
    """Every put and delete of a spam label: ``email_id`` and ``last``, a struct of
    ``event_time`` and ``is_put``."""
    changes = events.filter(
        F.col("ok") & F.col("event").isin(LABEL_PUT, LABEL_DELETE)
        & (F.col("label") == F.lit(SPAM)) & F.col("email_key").isNotNull()
        & F.col("event_time").isNotNull())
    return changes.select(F.col("email_key").alias("email_id"),
                          F.struct("event_time", (F.col("event") == F.lit(LABEL_PUT)).alias("is_put")).alias("last"))


def latest_changes(changes: DataFrame) -> DataFrame:
    """The latest of the :func:`spam_changes` of each email (ties: put wins).

    The maximum of a struct is an ordinary aggregate, so each task combines its rows
    before the shuffle and a hot email costs one row per task.
    """
    return changes.groupBy("email_id").agg(F.max("last").alias("last"))


def spam_state(events: DataFrame) -> DataFrame:
    """Per email, whether its latest spam put/delete is a put."""
    return latest_changes(spam_changes(events)).select("email_id", F.col("last.is_put").alias("is_spam"))


def label_by_state(emails: DataFrame, events: DataFrame) -> DataFrame:
    """One row per stored email, labelled by its current spam state."""
    state = spam_state(events).filter("is_spam").select("email_id", F.lit(True).alias("s"))
    return (emails.join(state, "email_id", "left")
            .select("email_id", "received_timestamp", "email_object",
                    F.when(F.col("s"), F.lit(SPAM)).otherwise(F.lit(HAM)).alias("label")))


def stage_counts(emails: DataFrame, events: DataFrame) -> DataFrame:
    """Counts at each stage of the events rule, without materializing the join.

    joined_rows = spam rows naming a stored email + stored emails named by none.
    Log lines and stored emails are tagged, unioned and counted in one aggregate.
    """
    is_spam = F.col("ok") & (F.col("label") == F.lit(SPAM))
    lines = events.select(
        F.col("ok").alias("is_line"), is_spam.alias("is_spam"),
        (is_spam & F.col("email_id").isNotNull()).alias("spam_with_id"),
        F.lit(False).alias("is_email"), F.lit(None).cast("bigint").alias("rows_for_email"))
    per_email = spam_events_by_email(events).groupBy("email_id").agg(F.count("*").alias("k"))
    stored = (emails.select("email_id").join(per_email, "email_id", "left")
              .select(F.lit(False).alias("is_line"), F.lit(False).alias("is_spam"),
                      F.lit(False).alias("spam_with_id"), F.lit(True).alias("is_email"),
                      F.coalesce(F.col("k"), F.lit(1)).alias("rows_for_email")))
    return lines.unionByName(stored).agg(
        F.count_if("is_line").alias("log_rows"),
        F.count_if("is_spam").alias("spam_rows"),
        F.count_if("spam_with_id").alias("spam_rows_with_id"),
        F.count_if("is_email").alias("emails"),
        F.coalesce(F.sum("rows_for_email"), F.lit(0)).cast("bigint").alias("joined_rows"))


def label_emails(emails: DataFrame, events: DataFrame, mode: str = "events") -> DataFrame:
    """Labelled corpus by the ``events`` rule (one row per spam event) or the
    ``state`` rule (one row per email)."""
    if mode == "events":
        return label_by_events(emails, events)
    if mode == "state":
        return label_by_state(emails, events)
    raise ValueError(f"mode must be 'events' or 'state', not {mode!r}")


def rule_disagreements(emails: DataFrame, events: DataFrame) -> DataFrame:
    """Stored emails whose events-rule label differs from their state-rule label.

    Per email: the label under each rule and its spam events by kind (puts,
    deletes, other kinds). Only per-email aggregates are joined, so a hot email
    is one row.
    """
    spam = spam_events(events).filter(F.col("email_key").isNotNull())
    per_email = spam.groupBy(F.col("email_key").alias("email_id")).agg(
        F.count_if(F.col("event") == F.lit(LABEL_PUT)).alias("spam_puts"),
        F.count_if(F.col("event") == F.lit(LABEL_DELETE)).alias("spam_deletes"),
        F.count_if(~F.col("event").isin(LABEL_PUT, LABEL_DELETE) | F.col("event").isNull())
        .alias("spam_other"))
    state = spam_state(events)
    joined = (emails.select("email_id").join(per_email, "email_id", "left")
              .join(state, "email_id", "left"))
    events_label = F.when(F.col("spam_puts").isNotNull(), F.lit(SPAM)).otherwise(F.lit(HAM))
    state_label = F.when(F.coalesce(F.col("is_spam"), F.lit(False)), F.lit(SPAM)).otherwise(F.lit(HAM))
    out = joined.select("email_id", events_label.alias("events_label"), state_label.alias("state_label"),
                        *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c)
                          for c in ("spam_puts", "spam_deletes", "spam_other")])
    return out.filter(F.col("events_label") != F.col("state_label"))
