"""Keeps the labelled corpus current while mail and mailbox log lines arrive.

Texts are written once, in the folder of the batch that brought them. What changes are the
labels: a narrow table with the latest spam change of each email, also of emails that are
still to come. Each batch publishes a new version of that table in one step. A reader takes the
current version and the texts of the batches up to it, and so never finds half a batch.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mailsieve.operators.labeling import HAM, SPAM, latest_changes, spam_changes
from mailsieve.sources.releases import Release, current_number, read_current
from mailsieve.sources.tables import read_or_empty
from mailsieve.streaming.sinks import BATCH, run_available, write_batch

MAIL = "email_id BIGINT, received_timestamp TIMESTAMP, email_object STRING"
CHANGES = "email_id BIGINT, last STRUCT<event_time: TIMESTAMP, is_put: BOOLEAN>"


def maintain_batches(spark: SparkSession, out: str) -> Callable[[DataFrame, int], None]:
    """``foreachBatch`` function for rows of mail (``is_mail``) and of spam changes (``last``).

    A batch that was published before the stream stopped is left as it is when it comes again.
    """
    def maintain(batch: DataFrame, batch_id: int) -> None:
        published = current_number(spark, out)
        if published > batch_id:
            return
        batch = batch.persist(StorageLevel.MEMORY_AND_DISK)
        try:
            write_batch(batch.filter("is_mail").select("email_id", "received_timestamp", "email_object"), f"{out}/mail", batch_id)
            changes = batch.filter("NOT is_mail").select("email_id", "last")
            if published:
                changes = changes.unionByName(read_current(spark, out, "changes"))
            release = Release(spark, out)
            release.write("changes", latest_changes(changes))
            release.publish(batch_id + 1)
        finally:
            batch.unpersist()
    return maintain


def maintain_corpus(spark: SparkSession, emails: DataFrame, events: DataFrame, out: str) -> None:
    """Take in what the streams ``emails`` and ``events`` (parsed log lines) have by now.

    A further call with the same ``out`` goes on where the last one ended.
    """
    none = F.lit(None)
    mail = emails.select("email_id", "received_timestamp", "email_object", none.alias("last"), F.lit(True).alias("is_mail"))
    changes = spam_changes(events).select("email_id", none.alias("received_timestamp"), none.alias("email_object"), "last",
                                          F.lit(False).alias("is_mail"))
    run_available(mail.unionByName(changes).writeStream.foreachBatch(maintain_batches(spark, out)), f"{out}/checkpoint")


def maintained_corpus(spark: SparkSession, out: str) -> DataFrame:
    """The corpus as of the last complete batch: stored mail, its label, and when that was decided."""
    published = current_number(spark, out)
    mail = read_or_empty(spark, f"{out}/mail", f"{MAIL}, {BATCH} BIGINT").filter(F.col(BATCH) < published)
    changes = read_current(spark, out, "changes") if published else spark.createDataFrame([], CHANGES)
    return mail.join(changes, "email_id", "left").select(
        "email_id", "received_timestamp", "email_object",
        F.when(F.col("last.is_put"), SPAM).otherwise(HAM).alias("label"), F.col("last.event_time").alias("decided_at"))
