"""Collects log lines into the archive while the log files are still being written."""

from __future__ import annotations

from collections.abc import Callable

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from mailsieve.sources.growing import SPLIT, stream_growing_logs
from mailsieve.sources.tables import read_or_empty
from mailsieve.streaming.archive import parse_archived, split_lines
from mailsieve.streaming.sinks import BATCH, batch_folder, run_available, write_batch

COLLECTED = "log_file STRING, line_no BIGINT, line STRING, bucket TIMESTAMP"
READ = "log_file STRING, n_lines BIGINT"
ID_COLS = ["log_file", "line_no"]


def number_lines(lines: DataFrame, earlier: DataFrame) -> tuple[DataFrame, DataFrame]:
    """``lines`` with their ``line_no``, and how many lines each file has had by now.

    ``earlier`` has that number before these lines. Lines are counted for each part of a file that a
    task read, so a file of any size is numbered in parallel.
    """
    parts = lines.groupBy("log_file", "split").agg(F.count(F.lit(1)).alias("n"))
    before = F.sum("n").over(Window.partitionBy("log_file").orderBy("split").rowsBetween(Window.unboundedPreceding, -1))
    first = (parts.withColumn("before", F.coalesce(before, F.lit(0))).join(earlier, "log_file", "left")
             .select("log_file", "split", (F.coalesce("n_lines", F.lit(0)) + F.col("before") + 1).alias("first")))
    numbered = lines.join(first, ["log_file", "split"]).select("log_file", (F.col("first") + F.col("place")).alias("line_no"), "line")
    read = earlier.union(parts.select("log_file", "n")).groupBy("log_file").agg(F.sum("n_lines").alias("n_lines"))
    return numbered, read


def collect_batches(spark: SparkSession, out: str, minutes: int) -> Callable[[DataFrame, int], None]:
    """``foreachBatch`` function that archives the new lines; a repeated batch replaces itself."""
    def collect(batch: DataFrame, batch_id: int) -> None:
        earlier = read_or_empty(spark, batch_folder(f"{out}/lines_read", batch_id - 1), READ)
        batch = batch.persist(StorageLevel.MEMORY_AND_DISK)
        numbered, read = number_lines(batch, earlier)
        parsed = parse_archived(numbered, ID_COLS).persist(StorageLevel.MEMORY_AND_DISK)
        try:
            archived, set_aside = split_lines(parsed, ID_COLS, minutes, normalize=False)
            archived = archived.withColumn("day", F.to_date("bucket")).hint("rebalance", F.col("day")).sortWithinPartitions("day", "bucket")
            write_batch(archived, f"{out}/archive", batch_id, partition_by=["day"])
            write_batch(set_aside, f"{out}/set_aside", batch_id)
            write_batch(read, f"{out}/lines_read", batch_id)
        finally:
            parsed.unpersist()
            batch.unpersist()
    return collect


def collect_growing_logs(spark: SparkSession, path: str, out: str, minutes: int = 15, split: int = SPLIT) -> None:
    """Archives the lines added to the files below ``path`` since the last call with the same ``out``.

    Lines with a readable time go to ``<out>/archive``, by day and sorted by the end of their
    ``minutes``-long bucket; a day has few files, however many buckets it has. Others go to
    ``<out>/set_aside``. ``<out>/lines_read`` keeps the number of lines of each file.
    """
    lines = stream_growing_logs(spark, path, split)
    run_available(lines.writeStream.foreachBatch(collect_batches(spark, out, minutes)), f"{out}/checkpoint")


def collected_lines(spark: SparkSession, out: str) -> DataFrame:
    """All lines collected so far, as written; ``bucket`` is null for those set aside."""
    archived = read_or_empty(spark, f"{out}/archive", f"{COLLECTED}, {BATCH} BIGINT, day DATE")
    set_aside = read_or_empty(spark, f"{out}/set_aside", f"log_file STRING, line_no BIGINT, line STRING, {BATCH} BIGINT")
    columns = ["log_file", "line_no", "line", "bucket"]
    return archived.select(columns).union(set_aside.withColumn("bucket", F.lit(None).cast("timestamp")).select(columns))
