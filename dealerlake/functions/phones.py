"""Phone text helpers. Phones are compared byte for byte everywhere; these
only derive grouping values from them."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def calling_code(phone: Column) -> Column:
    """ASCII digits right after a leading '+', up to the first other
    character; NULL when the phone does not start with '+'."""
    return F.when(phone.startswith("+"), F.regexp_extract(phone, r"^\+([0-9]*)", 1))


def phone_digits(phone: Column) -> Column:
    """The phone's ASCII digits in order, everything else removed."""
    return F.regexp_replace(phone, "[^0-9]", "")
