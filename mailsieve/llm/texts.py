"""Shared plumbing: Arrow-batched functions over documents, and intermediate tables."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mailsieve.session import run_folder

#: ASCII white space as the operators understand it; words are runs of anything else.
SPACE = r"[\x20\x09-\x0D]+"
WORD = r"[^\x20\x09-\x0D]+"

_ARROW = {"long": pa.int64(), "int": pa.int32(), "double": pa.float64(), "string": pa.string(),
          "boolean": pa.bool_(), "binary": pa.binary(), "array<long>": pa.list_(pa.int64())}


def arrow_schema(ddl: str) -> pa.Schema:
    """Arrow schema of a ``name type, name type`` list."""
    return pa.schema([(name, _ARROW[kind]) for name, kind in (c.split() for c in ddl.split(", "))])


def map_batches(df: DataFrame, start: Callable[[], Callable[..., list]], ddl: str) -> DataFrame:
    """Applies a function of whole columns to each Arrow batch of ``df``.

    ``start`` runs once per task and returns the function. It receives one Python list
    for each column of ``df`` and returns one list or array for each column of ``ddl``.
    """
    schema = arrow_schema(ddl)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        function = start()
        for batch in batches:
            columns = function(*[c.to_pylist() for c in batch.columns])
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, type=f.type) for c, f in zip(columns, schema)], schema=schema)

    return df.mapInArrow(run, ddl)


def narrow(docs: DataFrame) -> DataFrame:
    """``doc_id`` and ``text`` only; a null text is empty."""
    return docs.select(F.col("doc_id").cast("long").alias("doc_id"),
                       F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"))


def keyed(docs: DataFrame) -> DataFrame:
    """``narrow`` rows with a ``key`` to join them by, whatever ids are null or repeated.

    Only rows that are equal share a key, and what holds for one of them holds for all.
    """
    return narrow(docs).withColumn("key", F.xxhash64("doc_id", "text"))


def written(df: DataFrame, job: str) -> DataFrame:
    """``df`` written once to a new folder of the shared storage, and read back.

    Later steps start from these files: nothing upstream is computed again for them,
    and a lost executor loses none of it.
    """
    spark = df.sparkSession
    path = run_folder(spark, job)
    df.write.option("compression", "zstd").parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def spread_join(rows: DataFrame, groups: DataFrame, keys: list[str], n: str = "n", least: int = 10_000) -> DataFrame:
    """``rows`` joined to ``groups``, which has one row for each key, however common a key is.

    ``groups`` counts the rows of each key in column ``n``, which the result lacks. Keys with
    at least ``least`` rows and a thousandth of all are few enough to broadcast. Their rows are dealt over many
    tasks, each of which gets a copy of the group.
    """
    total = groups.agg(F.sum(n)).first()[0] or 0
    size = max(least, total // 1000)
    common = groups.where(F.col(n) >= size).select(*keys, F.ceil(F.col(n) / size).cast("int").alias("_parts"))
    if common.isEmpty():
        return rows.join(groups.drop(n), keys)
    part = F.pmod(F.xxhash64(*[c for c in rows.columns if c not in keys]), F.coalesce("_parts", F.lit(1))).cast("int")
    dealt = rows.join(F.broadcast(common), keys, "left").withColumn("_part", part).drop("_parts")
    copies = F.explode(F.when(F.col(n) >= size, F.sequence(F.lit(0), F.ceil(F.col(n) / size).cast("int") - 1)).otherwise(F.array(F.lit(0))))
    return dealt.join(groups.withColumn("_part", copies).drop(n), [*keys, "_part"]).drop("_part")
