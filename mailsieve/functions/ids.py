"""Email ids as logged.

The mailbox service logs the id as text taken from a URL. Only ASCII digits
(leading zeros allowed) name an email; anything else (``abc``, ``1.5``, ``-3``,
`` 12``, empty) names none and must never fail a cast.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

DIGITS = r"^[0-9]+\z"


def is_digits(text: Column) -> Column:
    return text.rlike(DIGITS)


def email_key(text: Column) -> Column:
    """The logged id read as a number, or null when it is not all digits."""
    return F.when(is_digits(text), text.try_cast("bigint"))
