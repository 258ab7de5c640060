"""DuckDB SQL fragments shared by the reference queries of the jobs.

They restate the parsing rules of the library in DuckDB: a log line is a JSON
object when valid and of type OBJECT; a string field keeps non-string values as
JSON text; an instant needs 'T' and an offset; an id names an email only when it
is all ASCII digits.
"""

# ISO-8601 instant with an offset, as the library reads it.
ISO_REGEX = r"[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,9})?(Z|[+-][0-9]{2}:[0-9]{2})"


def iso_instant_sql(expr: str) -> str:
    return (f"CASE WHEN regexp_full_match({expr}, '{ISO_REGEX}') "
            f"THEN timezone('UTC', TRY_CAST({expr} AS TIMESTAMPTZ)) END")


def digits_key_sql(expr: str) -> str:
    return f"CASE WHEN regexp_full_match({expr}, '[0-9]+') THEN TRY_CAST({expr} AS BIGINT) END"


def _field(key: str, doc: str = "doc") -> str:
    return f"json_extract_string({doc}, '$.\"{key}\"')"


# Parsed mailbox log: one row per line with ok and the fields (CTE body).
MAILBOX_EVENTS_CTE = f"""
mb_lines AS (
  SELECT log_file, line_no, line,
         COALESCE(CASE WHEN json_valid(line) THEN json_type(line) = 'OBJECT' END, FALSE) AS ok
  FROM mailbox_log
),
mb_events AS (
  SELECT log_file, line_no, ok, doc,
         {_field('event')} AS event,
         {_field('timestamp')} AS raw_timestamp,
         {_field('email_id')} AS email_id,
         {_field('folder')} AS folder,
         {_field('label')} AS label
  FROM (SELECT *, CASE WHEN ok THEN line END AS doc FROM mb_lines)
),
events AS (
  SELECT log_file, line_no, ok, event, raw_timestamp, email_id, folder, label,
         {iso_instant_sql('raw_timestamp')} AS event_time,
         {digits_key_sql('email_id')} AS email_key
  FROM mb_events
)"""

def prediction_records_cte(source: str = "prediction_log", id_col: str = "log_file",
                           name: str = "records") -> str:
    """Parsed prediction log lines of ``source`` as CTE ``name`` (plus ``name``_lines)."""
    return f"""
{name}_lines AS (
  SELECT {id_col}, line_no, line,
         COALESCE(CASE WHEN json_valid(line) THEN json_type(line) = 'OBJECT' END, FALSE) AS ok
  FROM {source}
),
{name} AS (
  SELECT {id_col}, line_no, ok,
         {_field('name')} AS name, {_field('event')} AS event, {_field('label')} AS label,
         {_field('timestamp')} AS raw_timestamp,
         {iso_instant_sql(_field('timestamp'))} AS event_time
  FROM (SELECT *, CASE WHEN ok THEN line END AS doc FROM {name}_lines)
)"""


# Decoded email fields of a table with an email_object column.
def decoded_sql(source: str, extra: str = "") -> str:
    doc = ("CASE WHEN json_valid(email_object) THEN CASE WHEN json_type(email_object) = 'OBJECT' "
           "THEN email_object END END")
    return f"""SELECT email_id, received_timestamp{extra},
       json_extract_string(d, '$.to') AS to_addr, json_extract_string(d, '$.from') AS from_addr,
       json_extract_string(d, '$.subject') AS subject, json_extract_string(d, '$.body') AS body
FROM (SELECT *, {doc} AS d FROM {source})"""
