"""Jobs that read, normalize and audit the service logs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mailsieve.operators import logs as L
from mailsieve.operators import predictions as P
from mailsieve.plans.sql_parts import MAILBOX_EVENTS_CTE, prediction_records_cte
from mailsieve.session import prepare_session, run_folder, table_folder
from mailsieve.sources.files import write_table
from mailsieve.sources.releases import Release
from mailsieve.sources.tables import SCHEMAS, read_or_empty, read_table


def report_bad_lines(scanned: DataFrame, job: str, bad_lines_path: str | None) -> DataFrame:
    """``scanned`` without ``bad_line``, after writing the lines that have one to ``bad_lines_path``.

    The lines are parsed once, into a table from which both outputs are read.
    """
    spark = scanned.sparkSession
    out = run_folder(spark, job)
    write_table(scanned, f"{out}/lines")
    lines = spark.read.schema(scanned.schema).parquet(f"{out}/lines")
    ids = scanned.columns[:2]
    write_table(lines.where("not ok").select(*ids, F.col("bad_line").alias("line")), bad_lines_path or f"{out}/bad_lines")
    return lines.drop("bad_line")


def scan_mailbox_log(spark: SparkSession, root: str, bad_lines_path: str | None = None) -> DataFrame:
    """Every mailbox log line with the declared event fields; ``ok`` false for lines
    that are not JSON objects. Those are also written, with their text, to
    ``bad_lines_path`` (default: a new folder under the shared root)."""
    prepare_session(spark)
    return report_bad_lines(L.scanned_mailbox_log(read_table(spark, root, "mailbox_log")), "scan_mailbox_log", bad_lines_path)


SCAN_MAILBOX_LOG_SQL = f"""WITH {MAILBOX_EVENTS_CTE}
SELECT log_file, line_no, ok, event, event_time, email_id, folder, label FROM events"""


def scan_prediction_log(spark: SparkSession, root: str, bad_lines_path: str | None = None) -> DataFrame:
    """Every prediction log line with the declared prediction fields and ``ok``; bad
    lines are reported as in :func:`scan_mailbox_log`."""
    prepare_session(spark)
    return report_bad_lines(L.scanned_prediction_log(read_table(spark, root, "prediction_log")), "scan_prediction_log", bad_lines_path)


SCAN_PREDICTION_LOG_SQL = f"""WITH {prediction_records_cte()}
SELECT log_file, line_no, ok, name, event, label, event_time FROM records"""


def normalize_log_lines(spark: SparkSession, root: str) -> DataFrame:
    """Each mailbox line re-serialized as compact UTF-8 JSON; null when invalid."""
    prepare_session(spark)
    return L.normalize_lines(read_table(spark, root, "mailbox_log"))


NORMALIZE_LOG_LINES_SQL = """SELECT log_file, line_no,
       CASE WHEN json_valid(line) THEN CAST(json(line) AS VARCHAR) END AS normalized
FROM mailbox_log"""


def parse_event_times(spark: SparkSession, root: str) -> DataFrame:
    """ISO text stamps of parsed mailbox lines as UTC instants."""
    prepare_session(spark)
    return L.parse_event_times(read_table(spark, root, "mailbox_log"))


PARSE_EVENT_TIMES_SQL = f"""WITH {MAILBOX_EVENTS_CTE}
SELECT log_file, line_no, raw_timestamp AS raw, event_time FROM events WHERE ok"""


def archive_object_names(spark: SparkSession, root: str) -> DataFrame:
    """Archive, model and prediction names derived from each prediction's instant."""
    prepare_session(spark)
    return P.object_names(L.prediction_records(read_table(spark, root, "prediction_log")))


ARCHIVE_OBJECT_NAMES_SQL = f"""WITH {prediction_records_cte()}
SELECT log_file, line_no, strftime(event_time, '%Y-%m-%d_%H-%M') || '.json' AS minute_name,
       strftime(event_time, '%Y-%m-%d_%H-%M-%S') || '.json' AS second_name,
       strftime(event_time, '%Y-%m-%d_%H-%M-%S.%f') || '.json' AS micro_name
FROM records WHERE ok AND event_time IS NOT NULL"""


def daily_prediction_counts(spark: SparkSession, root: str) -> DataFrame:
    """Predictions per UTC day and predicted class."""
    prepare_session(spark)
    return P.daily_counts(L.prediction_records(read_table(spark, root, "prediction_log")))


DAILY_PREDICTION_COUNTS_SQL = f"""WITH {prediction_records_cte()}
SELECT CAST(event_time AS DATE) AS day, label, count(*) AS n FROM records
WHERE ok AND event = 'model_prediction' AND event_time IS NOT NULL GROUP BY 1, 2"""


def prediction_drift_daily(spark: SparkSession, root: str) -> DataFrame:
    """Daily spam share of predictions less that of the serving model's training data."""
    prepare_session(spark)
    return P.daily_drift(L.prediction_records(read_table(spark, root, "prediction_log")),
                         read_table(spark, root, "model_registry"))


PREDICTION_DRIFT_DAILY_SQL = f"""WITH {prediction_records_cte()},
used AS (
  SELECT r.*, (SELECT max({{'at': published_at, 'id': model_id}}).id FROM model_registry
               WHERE timezone('UTC', published_at) <= r.event_time) AS model_id
  FROM records r WHERE ok AND event = 'model_prediction' AND event_time IS NOT NULL),
daily AS (
  SELECT CAST(event_time AS DATE) AS day, model_id, count(*) AS n, count(*) FILTER (WHERE label = 'spam') AS n_spam
  FROM used GROUP BY 1, 2)
SELECT day, d.model_id, n, d.n_spam, d.n_spam / n AS spam_share, m.n_spam / nullif(m.n_rows, 0) AS training_share,
       d.n_spam / n - m.n_spam / nullif(m.n_rows, 0) AS drift
FROM daily d LEFT JOIN model_registry m ON m.model_id = d.model_id"""


def restore_lost_predictions(spark: SparkSession, root: str, restored_path: str | None = None) -> DataFrame:
    """Prediction records that failed uploads left out of the archive, after adding them to it.

    They are appended as archive rows to the folder ``restored_path``. What it already
    holds counts as archived, so a second run restores nothing.
    """
    prepare_session(spark)
    path = restored_path or run_folder(spark, "restored_predictions")
    archive = read_table(spark, root, "prediction_archive")
    if restored_path:
        archive = archive.unionByName(read_or_empty(spark, path, SCHEMAS["prediction_archive"]))
    lost = P.lost_records(read_table(spark, root, "prediction_log"), archive)
    found = run_folder(spark, "lost_predictions")
    write_table(lost, found)
    lost = spark.read.schema(SCHEMAS["prediction_log"]).parquet(found)
    write_table(lost.withColumnRenamed("log_file", "object_name"), path, mode="append")
    return lost


def compact_prediction_archive(spark: SparkSession, root: str, output: str | None = None) -> DataFrame:
    """The prediction archive without repeated uploads, rewritten from many small objects to a few files for each day.

    It replaces the table ``archive`` of the run before in one step, under ``output`` or else the
    shared folder of the compacted archive; ``sources.releases.read_current`` reads it.
    """
    prepare_session(spark)
    release = Release(spark, output or table_folder(spark, "prediction_archive"))
    lines = P.compacted_archive(read_table(spark, root, "prediction_archive")).hint("rebalance", F.col("day"))
    archive = release.write("archive", lines, partition_by=["day"])
    release.publish()
    return archive


def reconcile_prediction_archive(spark: SparkSession, root: str,
                                 report_path: str | None = None) -> DataFrame:
    """Local prediction log against its archive: totals, spam, ham, bad lines, agree."""
    prepare_session(spark)
    local = L.prediction_records(read_table(spark, root, "prediction_log"))
    archived = L.prediction_records(read_table(spark, root, "prediction_archive"),
                                    ["object_name", "line_no"])
    report = P.reconcile(spark, local, archived)
    if report_path:
        write_table(report, report_path, fmt="json")
    return report


RECONCILE_PREDICTION_ARCHIVE_SQL = f"""WITH {prediction_records_cte()},
{prediction_records_cte('prediction_archive', 'object_name', 'arecords')},
sides AS (
  SELECT 'local' AS side, count(*) FILTER (WHERE ok) AS total,
         count(*) FILTER (WHERE ok AND label = 'spam') AS spam, count(*) FILTER (WHERE NOT ok) AS bad_lines
  FROM records
  UNION ALL
  SELECT 'archive', count(*) FILTER (WHERE ok), count(*) FILTER (WHERE ok AND label = 'spam'),
         count(*) FILTER (WHERE NOT ok)
  FROM arecords)
SELECT side, total, spam, total - spam AS ham, bad_lines,
       (SELECT count(DISTINCT (total, spam)) FROM sides) = 1 AS agree
FROM sides"""



def reconcile_archive_buckets(spark: SparkSession, root: str) -> DataFrame:
    """Per 15-minute bucket: local and archived prediction records, archive objects
    and whether the bucket's flush was lost, repeated or is complete."""
    prepare_session(spark)
    local = L.prediction_records(read_table(spark, root, "prediction_log"))
    archived = L.prediction_records(read_table(spark, root, "prediction_archive"),
                                    ["object_name", "line_no"])
    return P.bucket_reconciliation(local, archived)


RECONCILE_ARCHIVE_BUCKETS_SQL = f"""WITH {prediction_records_cte()},
{prediction_records_cte('prediction_archive', 'object_name', 'arecords')},
l AS (SELECT time_bucket(INTERVAL 15 MINUTE, event_time) + INTERVAL 15 MINUTE AS bucket, count(*) AS n
      FROM records WHERE ok AND event_time IS NOT NULL GROUP BY 1),
a AS (SELECT time_bucket(INTERVAL 15 MINUTE, event_time) + INTERVAL 15 MINUTE AS bucket, count(*) AS n,
             count(DISTINCT object_name) AS objs
      FROM arecords WHERE ok AND event_time IS NOT NULL GROUP BY 1),
b AS (SELECT COALESCE(l.bucket, a.bucket) AS bucket, COALESCE(l.n, 0) AS local_records,
             COALESCE(a.n, 0) AS archived_records, COALESCE(a.objs, 0) AS archived_objects
      FROM l FULL OUTER JOIN a ON l.bucket = a.bucket)
SELECT bucket, local_records, archived_records, archived_objects,
       CASE WHEN local_records = archived_records THEN 'ok'
            WHEN archived_records = 0 THEN 'missing'
            WHEN local_records = 0 THEN 'extra'
            WHEN archived_objects > 1 AND archived_records % local_records = 0 THEN 'duplicated'
            ELSE 'mismatch' END AS status
FROM b"""
