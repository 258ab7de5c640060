"""Continuous classification of classify requests with a stored model.

Each micro-batch is scored once; its predictions are written as result rows and
as JSON prediction-log lines, each in a folder named by the batch id (overwrite),
so a replayed batch replaces its own output and a restart neither repeats nor
skips a request.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mailsieve.functions.times import micro_name
from mailsieve.models.train import spam_probability
from mailsieve.sources.files import ISO_MICROS
from mailsieve.streaming.sinks import batch_folder, write_batch


def classify_batches(model, results: str, log: str) -> Callable[[DataFrame, int], None]:
    def classify(batch: DataFrame, batch_id: int) -> None:
        scored = spam_probability(model, batch).select(
            "request_id", "requested_at", "predicted_class", "spam_probability")
        scored = scored.persist(StorageLevel.MEMORY_AND_DISK)
        try:
            write_batch(scored.select(
                "request_id", "predicted_class", "spam_probability",
                F.lit("model_prediction").alias("event"),
                micro_name(F.col("requested_at")).alias("name")), results, batch_id)
            lines = scored.select(micro_name(F.col("requested_at")).alias("name"),
                                  F.lit("model_prediction").alias("event"),
                                  F.col("predicted_class").alias("label"),
                                  F.col("requested_at").alias("timestamp"))
            (lines.write.mode("overwrite").option("timestampFormat", ISO_MICROS)
             .json(batch_folder(log, batch_id)))
        finally:
            scored.unpersist()
    return classify
