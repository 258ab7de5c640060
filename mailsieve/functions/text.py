"""Text helpers: tokens and NUL removal."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Runs of two or more Unicode letters, digits or underscores. Java's \w is
# ASCII-only, so the classes are spelled out to keep accented words whole.
TOKEN_PATTERN = r"[\p{L}\p{N}_]{2,}"


def tokenize(body: Column, lowercase: bool = True, pattern: str = TOKEN_PATTERN) -> Column:
    """Array of tokens of ``body`` in order, repeats kept; empty for null."""
    text = F.coalesce(body, F.lit(""))
    if lowercase:
        text = F.lower(text)
    return F.regexp_extract_all(text, F.lit(pattern), 0)


def strip_nul(text: Column) -> Column:
    """Remove every U+0000 character; the six characters ``\\u0000`` as text stay."""
    return F.replace(text, F.lit("\u0000"), F.lit(""))


def has_nul(text: Column) -> Column:
    return F.coalesce(F.instr(text, "\u0000") > 0, F.lit(False))
