"""File and JDBC sources and sinks.

Paths are any Hadoop URI (local, HDFS, ``s3a://``); credentials and endpoints come
from the session configuration, never from this package.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from mailsieve.functions.json_fields import with_object
from mailsieve.functions.times import iso_instant

# Microsecond ISO-8601 stamps with an offset, e.g. 2024-01-01T09:00:00.000001Z.
ISO_MICROS = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"

CORPUS_LINE_SCHEMA = ("email_id BIGINT, received_timestamp TIMESTAMP, email_object STRING, "
                      "label STRING")


def write_table(df: DataFrame, path: str, fmt: str = "parquet", mode: str = "overwrite",
                partition_by: list[str] | None = None) -> None:
    """Write ``df`` as a table folder; ``overwrite`` replaces the previous table."""
    writer = df.write.mode(mode).format(fmt)
    if fmt == "json":
        writer = writer.option("timestampFormat", ISO_MICROS)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.save(path)


def read_written(spark: SparkSession, path: str, schema: str | StructType, fmt: str = "parquet") -> DataFrame:
    """Read a table folder written by :func:`write_table` with its declared schema."""
    reader = spark.read.schema(schema).format(fmt)
    if fmt == "json":
        reader = reader.option("timestampFormat", ISO_MICROS)
    return reader.load(path)


def append_event_log(events: DataFrame, path: str) -> None:
    """Append events as JSON lines with ISO microsecond stamps; null keys are omitted."""
    (events.write.mode("append").option("timestampFormat", ISO_MICROS)
     .option("ignoreNullFields", "true").json(path))


def read_log_lines(spark: SparkSession, path: str, file_pattern: str | None = None,
                   recursive: bool = False) -> DataFrame:
    """Lines of JSON-lines files (a file, folder or glob) as ``(log_file, line_no, line)``.

    Every line is kept, including a last line without a newline; ``line_no`` is the
    1-based position in its file. Files of any size are read in splits. A line's number is
    its place in its split plus the lines of the file's earlier splits.
    """
    reader = spark.read.option("lineSep", "\n").option("recursiveFileLookup", str(recursive).lower())
    if file_pattern:
        reader = reader.option("pathGlobFilter", file_pattern)
    lines = reader.text(path).select(
        F.col("_metadata.file_path").alias("log_file"), F.col("_metadata.file_block_start").alias("split"),
        F.monotonically_increasing_id().alias("at"), F.regexp_replace("value", "\r\\z", "").alias("line"))
    earlier = Window.partitionBy("log_file").orderBy("split").rowsBetween(Window.unboundedPreceding, -1)
    splits = (lines.groupBy("log_file", "split").agg(F.min("at").alias("first"), F.count(F.lit(1)).alias("n"))
              .select("log_file", "split", (F.coalesce(F.sum("n").over(earlier), F.lit(0)) - F.col("first") + 1).alias("shift")))
    return lines.join(splits, ["log_file", "split"]).select("log_file", (F.col("at") + F.col("shift")).alias("line_no"), "line")


def stream_log_lines(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Streaming form of :func:`read_log_lines` over a folder of rotated log files.

    The file source records the files it has read in the query checkpoint, so a
    restarted query reads only files added since; a file must be complete
    (rotated) when it appears, since the source does not follow a growing file.
    """
    reader = spark.readStream
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    files = reader.text(path, wholetext=True).select(
        F.input_file_name().alias("log_file"), F.split(F.col("value"), "\n").alias("parts"))
    lines = files.select("log_file", F.size("parts").alias("n"),
                         F.posexplode("parts").alias("pos", "line"))
    ends_file = (F.col("pos") == F.col("n") - 1) & (F.col("line") == F.lit(""))
    return lines.filter(~ends_file).select(
        "log_file", (F.col("pos") + 1).cast("bigint").alias("line_no"),
        F.regexp_replace("line", "\r$", "").alias("line"))


def scan_corpus(spark: SparkSession, path: str, recursive: bool = True) -> DataFrame:
    """Corpus JSON-lines files under ``path``: ``email_object, label`` plus the
    optional id and time; malformed lines come back with ``_corrupt`` set."""
    reader = (spark.read.schema(CORPUS_LINE_SCHEMA + ", _corrupt STRING")
              .option("columnNameOfCorruptRecord", "_corrupt")
              .option("timestampFormat", ISO_MICROS)
              .option("pathGlobFilter", "*.json"))
    if recursive:
        reader = reader.option("recursiveFileLookup", "true")
    return reader.json(path)


def scan_corpus_lines(spark: SparkSession, path: str, bad_lines_path: str) -> DataFrame:
    """Every line of the ``.json`` files in the folder tree ``path``, malformed ones included.

    ``object_name`` is a file's path below ``path``. ``ok`` says whether the line is a JSON
    object; the fields of other lines are null. Those lines are also written, with file, line
    number and text, to the table ``<bad_lines_path>/bad_lines``. The files are read and parsed once.
    """
    lines = with_object(read_log_lines(spark, path, "*.json", recursive=True), "line", ["email_object", "label", "received_timestamp"])
    parsed = F.col("_object")
    name = F.url_decode(F.replace(F.col("log_file"), F.lit("+"), F.lit("%2B")))
    top = re.sub(r"^[A-Za-z0-9+.-]+:(//[^/]*)?", "", path).rstrip("/") + "/"
    found = lines.select(
        F.substr(name, F.instr(name, top) + F.lit(len(top))).alias("object_name"), "line_no", parsed.isNotNull().alias("ok"),
        parsed["email_object"].alias("email_object"), parsed["label"].alias("label"),
        iso_instant(parsed["received_timestamp"]).alias("received_timestamp"), F.when(parsed.isNull(), F.col("line")).alias("bad_line"))
    write_table(found, f"{bad_lines_path}/lines")
    found = spark.read.schema(found.schema).parquet(f"{bad_lines_path}/lines")
    write_table(found.where("not ok").select("object_name", "line_no", F.col("bad_line").alias("line")), f"{bad_lines_path}/bad_lines")
    return found.drop("bad_line")


def read_emails_jdbc(spark: SparkSession, url: str, table: str, properties: dict[str, str],
                     lower_bound: int, upper_bound: int, partitions: int) -> DataFrame:
    """The whole email table over JDBC, split into ``partitions`` id ranges."""
    return spark.read.jdbc(url, table, column="email_id", lowerBound=lower_bound,
                           upperBound=upper_bound, numPartitions=partitions,
                           properties=properties)


def append_emails_jdbc(df: DataFrame, url: str, table: str, properties: dict[str, str],
                       batch_size: int = 10000) -> None:
    """Append email rows over JDBC in batches (at-least-once on task retry)."""
    (df.write.mode("append").option("batchsize", batch_size)
     .jdbc(url, table, properties=properties))
