"""Continuous email intake over a stream of posted emails.

Each micro-batch is validated, cleaned and numbered, then written to the email
table in a folder named by its batch id (overwrite), and rejects to the
quarantine the same way. Numbering continues after the largest id of the stored
table and of earlier batches only, so a replayed batch gets the same ids and a
restart neither repeats nor skips an id. Within a batch ids follow
(arrived_at, request_id); the source is expected to deliver in arrival order.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark import StorageLevel
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mailsieve.operators import ingest as I
from mailsieve.sources.tables import read_or_empty
from mailsieve.streaming.sinks import BATCH, batch_folder, write_batch

EMAIL_TABLE_SCHEMA = ("request_id BIGINT, email_id BIGINT, received_timestamp TIMESTAMP, "
                      "email_object STRING")


LAST_ID_SCHEMA = "email_id BIGINT"


def _earlier_max(spark: SparkSession, target: str, batch_id: int) -> int:
    """Largest id of earlier batches: noted by the batch before, or else looked up in the table."""
    noted = read_or_empty(spark, batch_folder(f"{target}_last_id", batch_id - 1), LAST_ID_SCHEMA).first()
    if noted:
        return noted["email_id"]
    try:
        rows = spark.read.schema(f"{EMAIL_TABLE_SCHEMA}, {BATCH} BIGINT").parquet(target)
        value = rows.filter(F.col(BATCH) < batch_id).agg(F.max("email_id")).first()[0]
    except AnalysisException:
        return 0
    return int(value) if value is not None else 0


def ingest_batches(spark: SparkSession, stored_max: int, target: str,
                   quarantine: str) -> Callable[[DataFrame, int], None]:
    """``foreachBatch`` function appending accepted emails and quarantining rejects."""
    def ingest(batch: DataFrame, batch_id: int) -> None:
        staged = I.stage_requests(batch).persist(StorageLevel.MEMORY_AND_DISK)
        try:
            start = max(stored_max, _earlier_max(spark, target, batch_id))
            write_batch(I.number_emails(I.accepted_rows(staged), start), target, batch_id)
            write_batch(I.rejected_rows(staged), quarantine, batch_id)
            stored = spark.read.schema(EMAIL_TABLE_SCHEMA).parquet(batch_folder(target, batch_id))
            last = max(start, I.max_email_id(stored))
            write_batch(spark.createDataFrame([(last,)], LAST_ID_SCHEMA), f"{target}_last_id", batch_id)
        finally:
            staged.unpersist()
    return ingest


def read_email_table(spark: SparkSession, target: str) -> DataFrame:
    return spark.read.schema(f"{EMAIL_TABLE_SCHEMA}, {BATCH} BIGINT").parquet(target).drop(BATCH)
