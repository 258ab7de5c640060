"""Archiving of JSON-lines logs into 15-minute event-time buckets.

Each line that is a JSON object with a readable ISO-8601 timestamp goes to the
bucket ending at the close of its UTC 15-minute window (an instant on a boundary
opens the next window). Late lines land in the bucket of their own time whenever
they arrive, so no watermark drops them; the archive is appended, partitioned by
bucket. Other lines are set aside in a second output.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mailsieve.functions.json_fields import normalized_json
from mailsieve.functions.times import bucket_end, minute_name
from mailsieve.operators.logs import parse_lines
from mailsieve.streaming.sinks import run_available, write_batch


def parse_archived(lines: DataFrame, id_cols: list[str]) -> DataFrame:
    """Parsed log lines with their text, once for both outputs of :func:`split_lines`."""
    return parse_lines(lines.withColumn("_line", F.col("line")), ["timestamp"], [*id_cols, "_line"])


def split_lines(parsed: DataFrame, id_cols: list[str], minutes: int = 15,
                object_names: bool = False, normalize: bool = True) -> tuple[DataFrame, DataFrame]:
    """``(archived, set_aside)`` rows of :func:`parse_archived` lines; their text as written unless ``normalize``."""
    readable = F.col("ok") & F.col("event_time").isNotNull()
    line = F.coalesce(normalized_json(F.col("_line")), F.col("_line")) if normalize else F.col("_line")
    bucket = bucket_end(F.col("event_time"), minutes)
    names = [minute_name(bucket).alias("object_name")] if object_names else []
    archived = parsed.filter(readable).select(*id_cols, bucket.alias("bucket"), *names, line.alias("line"))
    set_aside = parsed.filter(~readable).select(
        *id_cols, F.col("_line").alias("line"),
        F.when(~F.col("ok"), F.lit("unparseable")).otherwise(F.lit("no_timestamp")).alias("reason"))
    return archived, set_aside


def archive_batches(out: str, id_cols: list[str], minutes: int = 15,
                    object_names: bool = False) -> Callable[[DataFrame, int], None]:
    """``foreachBatch`` function that parses a batch once and writes both outputs.

    Lines are gathered by bucket, so a bucket is one file of the batch; a bucket that is
    too large for one task is split over several.
    """
    def archive(batch: DataFrame, batch_id: int) -> None:
        parsed = parse_archived(batch, id_cols).persist(StorageLevel.MEMORY_AND_DISK)
        try:
            archived, set_aside = split_lines(parsed, id_cols, minutes, object_names)
            write_batch(archived.hint("rebalance", F.col("bucket")), f"{out}/archive", batch_id, partition_by=["bucket"])
            write_batch(set_aside, f"{out}/set_aside", batch_id)
        finally:
            parsed.unpersist()
    return archive


def run_archive(lines: DataFrame, out: str, id_cols: list[str], minutes: int = 15,
                object_names: bool = False) -> None:
    """Archive a stream of log lines under ``out``: ``archive`` partitioned by batch and
    bucket, and ``set_aside``, processing everything available and stopping. A batch that is
    repeated after a stop replaces its first attempt."""
    run_available(lines.writeStream.foreachBatch(archive_batches(out, id_cols, minutes, object_names)),
                  f"{out}/checkpoint")
