"""Session settings and shared storage locations."""

from __future__ import annotations

import time
import uuid

from pyspark.sql import SparkSession

# Settings every job relies on: UTC rendering of instants, adaptive execution
# with skew-join splitting, and no web UI.
DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.ui.enabled": "false",
    # Remove checkpoint files (ranked keys) once nothing refers to them.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
}


def build_session(master: str | None = None, app_name: str = "mailsieve",
                  conf: dict[str, str] | None = None) -> SparkSession:
    """Create or fetch a session with the package defaults applied."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**DEFAULT_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def prepare_session(spark: SparkSession) -> None:
    """Settings every job relies on: instants are rendered in UTC (names, days,
    hours), and a JSON object with a repeated key keeps its last value."""
    if spark.conf.get("spark.sql.session.timeZone", None) != "UTC":
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    spark.conf.set("spark.sql.variant.allowDuplicateKeys", "true")


def shared_root(spark: SparkSession) -> str:
    """Shared folder for checkpoints, written tables and models.

    The cluster names it in ``spark.checkpoint.dir``. Without that setting the
    SQL warehouse folder is used, which is shared storage on a cluster.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        root = spark.conf.get("spark.sql.warehouse.dir")
    return root.rstrip("/")


def run_folder(spark: SparkSession, job: str) -> str:
    """A fresh folder under the shared root for one run of ``job``."""
    stamp = time.strftime("%Y%m%dT%H%M%S", time.gmtime())
    return f"{shared_root(spark)}/mailsieve/{job}/{stamp}-{uuid.uuid4().hex[:12]}"


def table_folder(spark: SparkSession, name: str) -> str:
    """The lasting folder of the tables ``name`` under the shared root, the same in every run."""
    return f"{shared_root(spark)}/mailsieve/tables/{name}"


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """The reliable checkpoint folder; set under the shared root only when unset."""
    current = spark.sparkContext.getCheckpointDir()
    if current:
        return current
    folder = f"{shared_root(spark)}/mailsieve/checkpoints"
    spark.sparkContext.setCheckpointDir(folder)
    return folder
