"""Email intake jobs: validation, cleaning, numbering and storage of posted mail,
and decoding/encoding of the stored email objects."""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mailsieve.functions.email import EMAIL_KEYS, decode_fields
from mailsieve.operators import ingest as I
from mailsieve.plans.sql_parts import decoded_sql
from mailsieve.session import prepare_session, run_folder
from mailsieve.sources.files import read_written, write_table
from mailsieve.sources.tables import read_table

STORED_SCHEMA = ("request_id BIGINT, email_id BIGINT, received_timestamp TIMESTAMP, "
                 "email_object STRING")
QUARANTINE_SCHEMA = ("request_id BIGINT, arrived_at TIMESTAMP, payload STRING, status STRING, "
                     "missing_keys ARRAY<STRING>")


def validate_inbound_mail(spark: SparkSession, root: str) -> DataFrame:
    """Accepted, rejected (missing keys) or malformed, per posted email."""
    prepare_session(spark)
    return I.validate(read_table(spark, root, "inbound_mail"))


PAYLOAD_DOC_CTE = """pl AS (
  SELECT *, trim(payload, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)) AS t FROM inbound_mail),
pd AS (
  SELECT *, CASE WHEN json_valid(t) THEN CASE WHEN json_type(t) = 'OBJECT' THEN t END END AS doc FROM pl),
pk AS (
  SELECT *, CASE WHEN doc IS NOT NULL THEN json_keys(doc) END AS keys FROM pd)"""

VALIDATE_INBOUND_MAIL_SQL = f"""WITH {PAYLOAD_DOC_CTE}
SELECT request_id,
       CASE WHEN keys IS NULL THEN 'malformed'
            WHEN len(list_filter(['to', 'from', 'subject', 'body'], lambda k: NOT list_contains(keys, k))) > 0
            THEN 'rejected' ELSE 'accepted' END AS status,
       CASE WHEN keys IS NOT NULL THEN list_filter(['to', 'from', 'subject', 'body'], lambda k: NOT list_contains(keys, k)) END AS missing_keys,
       CASE WHEN keys IS NOT NULL THEN list_sort(list_distinct(list_filter(keys, lambda k: NOT list_contains(['to', 'from', 'subject', 'body'], k)))) END AS extra_keys
FROM pk"""


def strip_nul_characters(spark: SparkSession, root: str) -> DataFrame:
    """Decoded fields of posted emails with U+0000 removed, and whether any was."""
    prepare_session(spark)
    return I.clean_fields(I.parse_payloads(read_table(spark, root, "inbound_mail")))


STRIP_NUL_CHARACTERS_SQL = f"""WITH {PAYLOAD_DOC_CTE},
f AS (SELECT request_id, json_extract_string(doc, '$.to') AS a, json_extract_string(doc, '$.from') AS b,
             json_extract_string(doc, '$.subject') AS s, json_extract_string(doc, '$.body') AS d
      FROM pk WHERE doc IS NOT NULL)
SELECT request_id, replace(a, chr(0), '') AS to_addr, replace(b, chr(0), '') AS from_addr,
       replace(s, chr(0), '') AS subject, replace(d, chr(0), '') AS body,
       COALESCE(strpos(a, chr(0)) > 0, FALSE) OR COALESCE(strpos(b, chr(0)) > 0, FALSE)
         OR COALESCE(strpos(s, chr(0)) > 0, FALSE) OR COALESCE(strpos(d, chr(0)) > 0, FALSE) AS had_nul
FROM f"""


def assign_email_ids(spark: SparkSession, root: str) -> DataFrame:
    """Consecutive ids for accepted posted emails after the largest stored id."""
    prepare_session(spark)
    inbound = read_table(spark, root, "inbound_mail")
    accepted = I.with_status(I.parse_payloads(inbound)).filter(F.col("status") == I.ACCEPTED)
    start = I.max_email_id(read_table(spark, root, "mail_store"))
    return I.assign_ids(accepted, start)


ACCEPTED_CTE = f"""{PAYLOAD_DOC_CTE},
acc AS (SELECT * FROM pk WHERE keys IS NOT NULL
        AND len(list_filter(['to', 'from', 'subject', 'body'], lambda k: NOT list_contains(keys, k))) = 0),
numbered AS (SELECT *, (SELECT COALESCE(max(email_id), 0) FROM mail_store)
                       + row_number() OVER (ORDER BY arrived_at, request_id) AS email_id FROM acc)"""

ASSIGN_EMAIL_IDS_SQL = f"WITH {ACCEPTED_CTE}\nSELECT request_id, email_id FROM numbered"


def ingest_inbound_mail(spark: SparkSession, root: str, target: str | None = None) -> DataFrame:
    """Validate, clean, number and append posted emails; quarantine the rest.

    ``target`` is the email table appended to (default: a new folder under the
    shared root); ``<target>_quarantine`` receives rejected and malformed requests
    with the reason. Requests already in the target are skipped, and numbering goes
    on with the first ids after the stored table's that the target lacks, so a rerun
    after a stop, even one halfway through the append, adds no row twice and skips no id.
    """
    prepare_session(spark)
    table = target or f"{run_folder(spark, 'ingest')}/emails"
    inbound = read_table(spark, root, "inbound_mail")
    stored = read_table(spark, root, "mail_store")
    previous = _existing(spark, table)
    if previous is not None:
        inbound = inbound.join(previous.select("request_id"), "request_id", "left_anti")
    quarantined = _existing(spark, f"{table}_quarantine", QUARANTINE_SCHEMA)
    if quarantined is not None:
        inbound = inbound.join(quarantined.select("request_id"), "request_id", "left_anti")
    start = I.max_email_id(stored)
    staged = I.stage_requests(inbound).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        write_table(I.number_emails(I.accepted_rows(staged), start, previous), table, mode="append")
        write_table(I.rejected_rows(staged), f"{table}_quarantine", mode="append")
    finally:
        staged.unpersist()
    return read_written(spark, table, STORED_SCHEMA)


def _existing(spark: SparkSession, table: str, schema: str = STORED_SCHEMA) -> DataFrame | None:
    """The rows already in ``table``, or None when it does not exist yet."""
    try:
        rows = read_written(spark, table, schema)
        has_rows = rows.limit(1).count() > 0
    except AnalysisException:
        return None
    return rows if has_rows else None


def _json_value_sql(key: str) -> str:
    v = f"json_extract(doc, '$.{key}')"
    return (f"CASE WHEN json_type({v}) = 'VARCHAR' THEN to_json(replace({v} ->> '$', chr(0), '')) "
            f"ELSE {v} END")


INGEST_INBOUND_MAIL_SQL = f"""WITH {ACCEPTED_CTE}
SELECT request_id, email_id, arrived_at AS received_timestamp,
       CAST(json_object('to', {_json_value_sql('to')}, 'from', {_json_value_sql('from')},
                        'subject', {_json_value_sql('subject')}, 'body', {_json_value_sql('body')}) AS VARCHAR) AS email_object
FROM numbered"""


def decode_mail_store(spark: SparkSession, root: str) -> DataFrame:
    """Whole email table with each email object flattened to address, subject and body."""
    prepare_session(spark)
    stored = read_table(spark, root, "mail_store")
    return stored.select("email_id", "received_timestamp", *decode_fields(F.col("email_object")))


DECODE_MAIL_STORE_SQL = decoded_sql("mail_store")


def encode_email_objects(spark: SparkSession, root: str) -> DataFrame:
    """Stored emails re-serialized with exactly the four keys in order, nulls kept."""
    prepare_session(spark)
    stored = read_table(spark, root, "mail_store")
    doc = F.try_parse_json(F.col("email_object"))
    values = [F.try_variant_get(doc, f"$.{k}", "variant").alias(k) for k in EMAIL_KEYS]
    return stored.select("email_id", F.to_json(F.struct(*values), {"ignoreNullFields": "false"})
                         .alias("email_object"))


ENCODE_EMAIL_OBJECTS_SQL = """WITH d AS (
  SELECT email_id, CASE WHEN json_valid(email_object) THEN CASE WHEN json_type(email_object) = 'OBJECT'
                   THEN email_object END END AS doc FROM mail_store)
SELECT email_id, CAST(json_object('to', json_extract(doc, '$.to'), 'from', json_extract(doc, '$.from'),
                                  'subject', json_extract(doc, '$.subject'), 'body', json_extract(doc, '$.body'))
                      AS VARCHAR) AS email_object
FROM d"""
