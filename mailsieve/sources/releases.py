"""Tables that are replaced as a whole, in one step.

A folder of such tables has this layout (any Hadoop URI)::

    <folder>/data/<release>/<name>   the rows of one table as one release wrote them
    <folder>/releases                one JSON file for each published release

A release becomes current when its file appears under ``releases``, which happens in one
step after all its tables are complete. Until then readers see the tables of the release
before, also if the job is stopped halfway. All tables of a release change together, and
whoever still reads an earlier release goes on reading it, since no files are removed.
"""

from __future__ import annotations

import json
import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from mailsieve.sources.files import read_written, write_table

RELEASES_SCHEMA = "number BIGINT, release STRING, name STRING, format STRING, schema STRING"


class Release:
    """The next content of ``folder``, which nobody reads before :meth:`publish`."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark, self.folder, self.name = spark, folder.rstrip("/"), uuid.uuid4().hex
        self.tables: list[tuple[str, str, str]] = []

    def write(self, name: str, df: DataFrame, fmt: str = "parquet", partition_by: list[str] | None = None) -> DataFrame:
        """Write ``df`` as the table ``name`` of this release and return it as written."""
        path = f"{self.folder}/data/{self.name}/{name}"
        write_table(df, path, fmt=fmt, partition_by=partition_by)
        self.tables.append((name, fmt, df.schema.json()))
        return read_written(self.spark, path, df.schema, fmt=fmt).select(df.columns)

    def publish(self, number: int | None = None) -> int:
        """Make this release the current one; returns its number, counted from 1 unless given.

        Of two releases published at the same moment under the same number, all readers
        take the same one.
        """
        number = number or 1 + current_number(self.spark, self.folder)
        rows = [(number, self.name, *table) for table in self.tables]
        write_table(self.spark.createDataFrame(rows, RELEASES_SCHEMA).coalesce(1), f"{self.folder}/releases",
                    fmt="json", mode="append")
        return number


def current_number(spark: SparkSession, folder: str) -> int:
    """The number of the current release of ``folder``; 0 if there is none."""
    return max((r.number for r in _newest(spark, folder.rstrip("/"))), default=0)


def read_current(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """The table ``name`` of the current release of ``folder``."""
    folder = folder.rstrip("/")
    for r in _newest(spark, folder):
        if r.name == name:
            schema = StructType.fromJson(json.loads(r.schema))
            return read_written(spark, f"{folder}/data/{r.release}/{name}", schema, fmt=r.format).select(schema.names)
    raise FileNotFoundError(f"no published table {name!r} under {folder}")


def _newest(spark: SparkSession, folder: str) -> list[Row]:
    """One row for each table of the newest release; none if nothing was published."""
    try:
        releases = spark.read.schema(RELEASES_SCHEMA).json(f"{folder}/releases")
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return []
    last = releases.agg(F.max(F.struct("number", "release")).alias("last")).first()["last"]
    return releases.filter(F.col("release") == last.release).collect() if last else []
