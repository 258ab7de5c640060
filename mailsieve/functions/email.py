"""The stored email object: a JSON object with keys to, from, subject, body."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from mailsieve.functions.json_fields import parse_object

EMAIL_KEYS = ["to", "from", "subject", "body"]
# Column names used inside the engine for the wire keys.
EMAIL_COLUMNS = ["to_addr", "from_addr", "subject", "body"]


def decode_fields(email_object: Column) -> list[Column]:
    """to_addr, from_addr, subject, body of a serialized email.

    Null when the key is absent or null; a non-string value as its JSON text.
    """
    parsed = parse_object(email_object, EMAIL_KEYS)
    return [parsed[k].alias(c) for k, c in zip(EMAIL_KEYS, EMAIL_COLUMNS)]


def body_text(email_object: Column) -> Column:
    """The body when it is a JSON string; null when absent, null or another type."""
    value = F.try_variant_get(F.try_parse_json(email_object), "$.body", "variant")
    return F.when(F.schema_of_variant(value) == F.lit("STRING"),
                  F.try_variant_get(value, "$", "string"))


def encode_fields(to_addr: Column, from_addr: Column, subject: Column, body: Column) -> Column:
    """Serialize to a JSON object with the four keys in order, nulls written as null."""
    return F.to_json(F.struct(to_addr.alias("to"), from_addr.alias("from"),
                              subject.alias("subject"), body.alias("body")),
                     {"ignoreNullFields": "false"})


def strip_space(text: Column) -> Column:
    """``text`` without white space of any kind around it."""
    return F.regexp_replace(text, r"^\s+|\s+\z", "")


def sender_domain(from_addr: Column) -> Column:
    """Part after the last '@', trimmed and lowercased; null without an '@'."""
    return F.when(F.instr(from_addr, "@") > 0,
                  F.lower(strip_space(F.substring_index(from_addr, "@", -1))))

