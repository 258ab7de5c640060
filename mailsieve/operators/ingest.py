"""Email intake: validate raw posted emails, clean and serialize them, number them.

A payload is accepted when, with surrounding white space ignored, it is a JSON
object holding the four keys ``to``, ``from``, ``subject`` and ``body`` (an
explicit null counts as present). Other keys are dropped. Values keep their JSON
type; U+0000 is removed from string values before storage, while the six
characters backslash-u-0-0-0-0 appearing as text stay.

Payloads are parsed once into the variant type, which keeps the JSON type of
every value and gives the object's keys.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mailsieve.functions.email import EMAIL_COLUMNS, EMAIL_KEYS, strip_space
from mailsieve.functions.json_fields import json_value
from mailsieve.functions.text import has_nul, strip_nul
from mailsieve.operators.ranking import exact_rank_total

ACCEPTED, REJECTED, MALFORMED = "accepted", "rejected", "malformed"


def _doc(payload: Column) -> Column:
    return json_value(strip_space(payload))


def parse_payloads(inbound: DataFrame, payload: str = "payload") -> DataFrame:
    """Adds ``_doc`` (variant), ``_keys`` (object keys, null unless an object)."""
    doc = _doc(F.col(payload))
    as_map = F.try_variant_get(doc, "$", "map<string,variant>")
    return inbound.withColumn("_doc", doc).withColumn("_keys", F.map_keys(as_map))


def with_status(parsed: DataFrame) -> DataFrame:
    """Adds ``status``, ``missing_keys`` (required keys absent, in order) and
    ``extra_keys`` (other keys, sorted); both arrays are null for malformed rows."""
    keys = F.col("_keys")
    required = F.array(*[F.lit(k) for k in EMAIL_KEYS])
    missing = F.filter(required, lambda k: ~F.array_contains(keys, k))
    extra = F.array_sort(F.array_distinct(F.filter(keys, lambda k: ~F.array_contains(required, k))))
    return parsed.select(
        "*",
        F.when(keys.isNull(), F.lit(MALFORMED))
        .when(F.size(missing) > 0, F.lit(REJECTED))
        .otherwise(F.lit(ACCEPTED)).alias("status"),
        F.when(keys.isNotNull(), missing).alias("missing_keys"),
        F.when(keys.isNotNull(), extra).alias("extra_keys"))


def validate(inbound: DataFrame) -> DataFrame:
    """``request_id, status, missing_keys, extra_keys`` for every request."""
    return with_status(parse_payloads(inbound)).select("request_id", "status", "missing_keys",
                                                      "extra_keys")


def _value(key: str) -> Column:
    return F.try_variant_get(F.col("_doc"), f"$.{key}", "variant")


def decoded_text(key: str) -> Column:
    """A field as text: a string as itself, another JSON value as its JSON text,
    null when absent or null."""
    return F.try_variant_get(F.col("_doc"), f"$.{key}", "string")


def clean_fields(parsed: DataFrame) -> DataFrame:
    """Object payloads with the four fields as text, NUL removed, and ``had_nul``."""
    objects = parsed.filter(F.col("_keys").isNotNull())
    texts = [decoded_text(k).alias(c) for k, c in zip(EMAIL_KEYS, EMAIL_COLUMNS)]
    staged = objects.select("request_id", *texts)
    nul = None
    for c in EMAIL_COLUMNS:
        nul = has_nul(F.col(c)) if nul is None else nul | has_nul(F.col(c))
    return staged.select("request_id", *[strip_nul(F.col(c)).alias(c) for c in EMAIL_COLUMNS],
                         nul.alias("had_nul"))


def _clean_value(key: str) -> Column:
    value = _value(key)
    is_text = F.schema_of_variant(value) == F.lit("STRING")
    text = strip_nul(F.try_variant_get(value, "$", "string"))
    return F.when(is_text, text.cast("variant")).otherwise(value).alias(key)


def stored_object(parsed: DataFrame) -> Column:
    """The email object to store: the four keys in order, JSON types kept, nulls kept."""
    return F.to_json(F.struct(*[_clean_value(k) for k in EMAIL_KEYS]),
                     {"ignoreNullFields": "false"})


def stamp_received(df: DataFrame, at: Column | None = None) -> DataFrame:
    """Adds ``received_timestamp``: the given column, or the current instant."""
    return df.withColumn("received_timestamp", at if at is not None else F.current_timestamp())


def assign_ids(accepted: DataFrame, start_after: int,
               order: tuple[str, ...] = ("arrived_at", "request_id")) -> DataFrame:
    """``request_id, email_id``: consecutive ids after ``start_after`` in arrival order.

    Only the keys are ranked; callers join wider columns back by request_id.
    """
    keys = accepted.select(*dict.fromkeys(["request_id", *order]))
    ranked, _ = exact_rank_total(keys, list(order), rank_col="_rank")
    return ranked.select("request_id", (F.lit(start_after) + F.col("_rank")).alias("email_id"))


def stage_requests(inbound: DataFrame) -> DataFrame:
    """Every request parsed once: ``request_id, arrived_at, status, missing_keys``,
    the ``email_object`` to store (accepted rows) and the raw ``payload`` (others).

    Callers persist this and derive the stored rows, the ranks and the
    quarantine from it, so each payload is parsed a single time.
    """
    staged = with_status(parse_payloads(inbound))
    accepted = F.col("status") == F.lit(ACCEPTED)
    return staged.select("request_id", "arrived_at", "status", "missing_keys",
                         F.when(accepted, stored_object(staged)).alias("email_object"),
                         F.when(~accepted, F.col("payload")).alias("payload"))


def accepted_rows(staged: DataFrame) -> DataFrame:
    return staged.filter(F.col("status") == F.lit(ACCEPTED)).select("request_id", "arrived_at",
                                                                    "email_object")


def rejected_rows(staged: DataFrame) -> DataFrame:
    """Quarantine rows: rejected or malformed requests with the reason."""
    return staged.filter(F.col("status") != F.lit(ACCEPTED)).select(
        "request_id", "arrived_at", "payload", "status", "missing_keys")


def accepted_requests(inbound: DataFrame) -> DataFrame:
    """Accepted requests with ``email_object`` ready to store."""
    return accepted_rows(stage_requests(inbound))


def rejected_requests(inbound: DataFrame) -> DataFrame:
    """Quarantine rows: rejected or malformed requests with the reason."""
    return rejected_rows(stage_requests(inbound))


def fill_ids(accepted: DataFrame, start_after: int, taken: DataFrame) -> DataFrame:
    """:func:`assign_ids` that also passes over the ids in ``taken``.

    An append that stopped halfway leaves gaps among the ids it had given. The
    requests it lost come first in arrival order and so get those ids again.
    """
    last = max(start_after, max_email_id(taken))
    free = last - start_after - taken.where(F.col("email_id") > start_after).count()
    if not free:
        return assign_ids(accepted, last)
    gaps = (accepted.sparkSession.range(start_after + 1, last + 1).withColumnRenamed("id", "email_id")
            .join(taken, "email_id", "left_anti"))
    gaps = exact_rank_total(gaps, ["email_id"], rank_col="turn")[0].withColumnRenamed("email_id", "gap")
    turns = assign_ids(accepted, 0).withColumnRenamed("email_id", "turn")
    return turns.join(gaps, "turn", "left").select(
        "request_id", F.coalesce("gap", F.col("turn") + (last - free)).alias("email_id"))


def number_emails(accepted: DataFrame, start_after: int, taken: DataFrame | None = None) -> DataFrame:
    """Stored email rows ``request_id, email_id, received_timestamp, email_object``; ids in
    ``taken`` are not given again."""
    ids = assign_ids(accepted, start_after) if taken is None else fill_ids(accepted, start_after, taken)
    return (accepted.join(ids, "request_id")
            .select("request_id", "email_id", F.col("arrived_at").alias("received_timestamp"),
                    "email_object"))


def max_email_id(*tables: DataFrame) -> int:
    """Largest email id over the given email tables (0 when all are empty)."""
    best = 0
    for table in tables:
        value = table.agg(F.max("email_id")).first()[0]
        if value is not None:
            best = max(best, int(value))
    return best
