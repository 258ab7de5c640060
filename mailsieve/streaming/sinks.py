"""Micro-batch sinks and readers shared by the streaming jobs."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from mailsieve.sources.files import write_table
from mailsieve.sources.releases import Release, current_number, read_current
from mailsieve.sources.tables import read_or_empty

BATCH = "batch_id"
#: Readers of a lasting state meet at most so many batches besides its snapshot.
SNAPSHOT_EVERY = 20


def batch_folder(path: str, batch_id: int) -> str:
    return f"{path.rstrip('/')}/{BATCH}={batch_id}"


def write_batch(df: DataFrame, path: str, batch_id: int, fmt: str = "parquet",
                partition_by: list[str] | None = None) -> None:
    """Write one micro-batch to its own folder, replacing a previous attempt."""
    write_table(df, batch_folder(path, batch_id), fmt, partition_by=partition_by)


def run_available(query_builder, checkpoint: str) -> StreamingQuery:
    """Start a query that processes everything available, then stops; wait for it."""
    query = (query_builder.option("checkpointLocation", checkpoint)
             .trigger(availableNow=True).start())
    query.awaitTermination()
    return query


def update_batches(path: str, schema: str, keys: list[str], every: int = SNAPSHOT_EVERY) -> Callable[[DataFrame, int], None]:
    """``foreachBatch`` function storing each batch's updated rows for :func:`latest_rows`.

    After every so many batches the newest row of each key is written as a snapshot, which takes the place
    of those batches. So reading the state costs the same after ten batches and after thousands.
    """
    def store(batch: DataFrame, batch_id: int) -> None:
        spark, since = batch.sparkSession, batch_id // every * every
        if since > current_number(spark, path):
            snapshot = Release(spark, path)
            snapshot.write("rows", latest_rows(spark, path, schema, keys))
            snapshot.publish(since)
        write_batch(batch, f"{path}/updates/{since}", batch_id)
    return store


def latest_rows(spark: SparkSession, path: str, schema: str, keys: list[str]) -> DataFrame:
    """Newest stored row per key: that of the latest batch since the last snapshot, else the snapshot's."""
    since = current_number(spark, path)
    rows = read_or_empty(spark, f"{path}/updates/{since}", f"{schema}, {BATCH} BIGINT")
    if since:
        rows = rows.unionByName(read_current(spark, path, "rows").withColumn(BATCH, F.lit(-1).cast("bigint")))
    others = F.struct(*[c for c in rows.columns if c not in (*keys, BATCH)])
    newest = rows.groupBy(*keys).agg(F.max_by(others, F.col(BATCH)).alias("newest"))
    return newest.select(*keys, "newest.*")
