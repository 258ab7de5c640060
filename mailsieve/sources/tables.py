"""Table readers.

Every table lives in a folder as ``<name>.parquet`` (a file or a directory of
part files). Schemas are declared rather than inferred, so a streaming read and
a batch read of the same table agree.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

SCHEMAS = {
    "mail_store": "email_id BIGINT, received_timestamp TIMESTAMP, email_object STRING",
    "inbound_mail": "request_id BIGINT, arrived_at TIMESTAMP, payload STRING",
    "mailbox_log": "log_file STRING, line_no BIGINT, line STRING",
    "mailbox_requests": "request_id BIGINT, requested_at TIMESTAMP, method STRING, path STRING",
    "spam_corpus": ("email_id BIGINT, received_timestamp TIMESTAMP, email_object STRING, "
                    "label STRING"),
    "classify_requests": "request_id BIGINT, requested_at TIMESTAMP, request STRING",
    "prediction_log": "log_file STRING, line_no BIGINT, line STRING",
    "prediction_archive": "object_name STRING, line_no BIGINT, line STRING",
    "model_registry": ("model_id BIGINT, published_at TIMESTAMP, model_version STRING, n_rows BIGINT, n_spam BIGINT, "
                       "earliest_email TIMESTAMP, latest_email TIMESTAMP, intercept DOUBLE"),
    "model_terms": "model_id BIGINT, term STRING, weight DOUBLE",
    "model_configs": "config_id BIGINT, created_at TIMESTAMP, config STRING",
}


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Batch read of one table; Catalyst prunes columns and pushes filters into the scan."""
    reader = spark.read
    if name in SCHEMAS:
        reader = reader.schema(SCHEMAS[name])
    return reader.parquet(table_path(root, name))


def read_or_empty(spark: SparkSession, path: str, schema: str, fmt: str = "parquet") -> DataFrame:
    """The table at ``path``, or no rows if nothing has been written there yet."""
    try:
        return spark.read.schema(schema).format(fmt).load(path)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], schema)


def is_single_file(spark: SparkSession, path: str) -> bool:
    """Whether the table at ``path`` is one file rather than a folder of part files."""
    files = spark.read.parquet(path).inputFiles()
    name = path.rstrip("/").rsplit("/", 1)[-1]
    return len(files) == 1 and files[0].rstrip("/").rsplit("/", 1)[-1] == name


def stream_table(spark: SparkSession, root: str, name: str,
                 max_files_per_trigger: int | None = None) -> DataFrame:
    """Streaming read of one table through the file source.

    The source records the files it has read in the query checkpoint, so a
    restarted query picks up only new files; producers add closed files to the
    table folder. A table stored as a single file is watched through its parent
    folder with a file-name filter.
    """
    reader = spark.readStream.schema(SCHEMAS[name])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    path = table_path(root, name)
    if is_single_file(spark, path):
        return reader.option("pathGlobFilter", f"{name}.parquet").parquet(root.rstrip("/"))
    return reader.parquet(path)
