"""ISO-8601 instants and the time-derived names used for archives, models and predictions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Date, 'T', time, optional fraction of 1 to 6 digits,
# then 'Z' or a +HH:MM / -HH:MM offset.
ISO_INSTANT = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,6})?(Z|[+-][0-9]{2}:[0-9]{2})\z"


def iso_instant(text: Column) -> Column:
    """UTC instant of an ISO-8601 date-time with an offset; null when unreadable."""
    return F.when(text.rlike(ISO_INSTANT), F.try_to_timestamp(text))


def minute_name(ts: Column) -> Column:
    """``yyyy-MM-dd_HH-mm.json`` (archive objects)."""
    return F.concat(F.date_format(ts, "yyyy-MM-dd_HH-mm"), F.lit(".json"))


def second_name(ts: Column) -> Column:
    """``yyyy-MM-dd_HH-mm-ss.json`` (saved models)."""
    return F.concat(F.date_format(ts, "yyyy-MM-dd_HH-mm-ss"), F.lit(".json"))


def micro_name(ts: Column) -> Column:
    """``yyyy-MM-dd_HH-mm-ss.SSSSSS.json`` (prediction records)."""
    return F.concat(F.date_format(ts, "yyyy-MM-dd_HH-mm-ss.SSSSSS"), F.lit(".json"))


def bucket_end(ts: Column, minutes: int = 15) -> Column:
    """End of the UTC tumbling window of ``minutes`` holding ``ts``.

    Windows are closed at the start and open at the end, so an instant exactly
    on a boundary opens the next window.
    """
    return F.window(ts, f"{minutes} minutes").end
