"""Model registry: versioned Spark ML pipelines with their training metadata.

Layout under a registry folder (any Hadoop URI)::

    <root>/<version>/model      PipelineModel (vectorizer and classifier)
    <root>/<version>/metadata   one JSON record: version, class counts, time range, config

A version is the UTC training time ``yyyy-MM-dd_HH-mm-ss``; the latest version is
the greatest name. Versions are listed by reading the metadata records with
Spark, so the registry works on any file system Spark can read.
"""

from __future__ import annotations

import json
import time

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mailsieve.sources.files import ISO_MICROS
from mailsieve.sources.tables import read_or_empty

VERSION_FORMAT = "%Y-%m-%d_%H-%M-%S"
METADATA_SCHEMA = ("version STRING, config_id BIGINT, config STRING, "
                   "value_counts MAP<STRING, BIGINT>, earliest_email TIMESTAMP, "
                   "latest_email TIMESTAMP")


def new_version(now: float | None = None) -> str:
    return time.strftime(VERSION_FORMAT, time.gmtime(time.time() if now is None else now))


def free_version(spark: SparkSession, root: str, now: float | None = None) -> str:
    """:func:`new_version`, or that of the first later second without a model under ``root``, so that
    a training that ends in the same second as the last one doesn't replace its model."""
    second = time.time() if now is None else now
    stored = read_or_empty(spark, f"{root.rstrip('/')}/*/metadata", METADATA_SCHEMA, "json")
    taken = {r.version for r in stored.where(F.col("version") >= new_version(second)).select("version").collect()}
    while new_version(second) in taken:
        second += 1
    return new_version(second)


def save_model(model: PipelineModel, metadata: DataFrame, root: str, version: str,
               config_id: int | None = None, config: dict | None = None) -> str:
    """Store ``model`` and a one-row metadata record under ``root/version``.

    ``metadata`` holds ``value_counts, earliest_email, latest_email`` (computed on
    the cluster); the version and config are added to it.
    """
    folder = f"{root.rstrip('/')}/{version}"
    model.write().overwrite().save(f"{folder}/model")
    record = metadata.select(F.lit(version).alias("version"),
                             F.lit(config_id).cast("bigint").alias("config_id"),
                             F.lit(json.dumps(config or {})).alias("config"),
                             "value_counts", "earliest_email", "latest_email")
    (record.coalesce(1).write.mode("overwrite")
     .option("timestampFormat", ISO_MICROS).json(f"{folder}/metadata"))
    return folder


def list_versions(spark: SparkSession, root: str) -> DataFrame:
    """Metadata records of every stored version."""
    return (spark.read.schema(METADATA_SCHEMA)
            .option("timestampFormat", ISO_MICROS)
            .json(f"{root.rstrip('/')}/*/metadata"))


def latest_version(spark: SparkSession, root: str) -> str:
    row = list_versions(spark, root).agg(F.max("version")).first()
    if row is None or row[0] is None:
        raise FileNotFoundError(f"no model under {root}")
    return row[0]


def load_model(spark: SparkSession, root: str, version: str | None = None) -> PipelineModel:
    """Load a stored pipeline by version; the latest one by default."""
    chosen = version or latest_version(spark, root)
    return PipelineModel.load(f"{root.rstrip('/')}/{chosen}/model")
