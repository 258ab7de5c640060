"""JSON parsing as column expressions.

Spark's JSON parsers stop after the first value and ignore what follows it. To tell whether a
text is JSON as a whole, it is parsed as the first of two elements of an array. The second is a
hash of the text, which the text can't hold itself: both are found only if the text is exactly one value. A field declared
as a string keeps a non-string JSON value as its JSON text, so the number ``12`` reads as ``"12"``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

END = "~end~"

# Only JSON as the standard has it.
STRICT = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def json_value(text: Column) -> Column:
    """``text`` as a variant; null unless all of it is exactly one JSON value."""
    both = F.try_parse_json(F.concat(F.lit("["), text, F.lit(","), F.xxhash64(text).cast("string"), F.lit("]")))
    alone = (F.try_variant_get(both, "$[1]", "bigint") == F.xxhash64(text)) & F.try_variant_get(both, "$[2]", "variant").isNull()
    return F.when(alone, F.try_variant_get(both, "$[0]", "variant"))


def _with_end(text: Column, element: str) -> Column:
    """``text`` and its hash, read as two elements of the type ``element``; null if that fails."""
    end = F.concat(F.lit(f',{{"{END}":'), F.xxhash64(text).cast("string"), F.lit("}]"))
    return F.from_json(F.concat(F.lit("["), text, end), f"array<{element}>", STRICT)


def with_object(df: DataFrame, text: str, fields: list[str], name: str = "_object") -> DataFrame:
    """Adds the struct ``name`` of the named string fields; null unless all of ``text`` is one JSON object.

    Each text is parsed once, whatever is later filtered by: an exploded column is never
    replaced by the expression that it came from.
    """
    both = _with_end(F.col(text), f"struct<{', '.join(f'`{f}`: string' for f in fields)}, `{END}`: bigint>")
    whole = (F.size("_both") == 2) & (F.get("_both", F.lit(1))[END] == F.xxhash64(text))
    return (df.select("*", F.explode(F.array(both)).alias("_both"))
            .select(*df.columns, F.when(whole, F.get("_both", F.lit(0))).alias(name)))


def parse_object(text: Column, fields: list[str]) -> Column:
    """Struct of the named string fields of a text that is known to be a JSON object."""
    return F.from_json(text, f"struct<{', '.join(f'`{f}`: string' for f in fields)}>")


def normalized_json(text: Column) -> Column:
    """Compact UTF-8 JSON of ``text`` with every key and value kept; null if invalid.

    An object is read as an ordered map of JSON values, which keeps its key
    order; other JSON values go through the variant type.
    """
    both = _with_end(text, "map<string,variant>")
    end = F.try_variant_get(F.try_element_at(F.get(both, F.lit(1)), F.lit(END)), "$", "bigint")
    whole = (F.size(both) == 2) & (end == F.xxhash64(text))
    return F.coalesce(F.when(whole, F.to_json(F.get(both, F.lit(0)))), F.to_json(json_value(text)))


def _plain_number(token: Column) -> Column:
    """A number written without an exponent or trailing zeros, so that equal ones look alike."""
    size = F.abs(token.try_cast("double"))
    digits = F.when(size < 1, token.try_cast("decimal(38,37)").cast("string")).otherwise(
        token.try_cast("decimal(38,16)").cast("string"))
    small = (size > 0) & (size < 1e-20)
    return F.when(token.rlike(r"E|\.0\z") & ~small, F.coalesce(
        F.regexp_replace(F.regexp_replace(digits, r"^0E-[0-9]+\z", "0"), r"\.?0*\z", ""), token)).otherwise(token)


def canonical_json(text: Column) -> Column:
    """JSON text that is the same for equal values; null unless ``text`` is one JSON value.

    Keys are sorted, escapes and white space are uniform, and numbers are written by value.
    """
    tokens = F.regexp_extract_all(F.to_json(json_value(text)),
                                  F.lit(r'"(?:[^"\\]|\\.)*+"|-?[0-9][0-9.E+-]*|[^"0-9-]+'), F.lit(0))
    return F.array_join(F.transform(tokens, lambda t: F.when(t.rlike("^[-0-9]"), _plain_number(t)).otherwise(t)), "")
