"""Exact decimal arithmetic for prices, means and percentages.

Spark's decimal ``avg`` rounds its quotient to a few places before a report
rounds again, which can move a tie; these helpers divide the exact sum by the
count at 20 places and round once, half away from zero. Integer counts are
turned into decimals before dividing so no result ever passes through a
double.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from dealerlake.sources.schemas import MONEY_OUT


def round2(value: Column) -> Column:
    """Round half away from zero to two places, typed decimal(18,2)."""
    return F.round(value, 2).cast(MONEY_OUT)


def exact_mean(total: Column, count: Column) -> Column:
    """sum / count from exact decimals, rounded once to two places."""
    return round2(total / count.cast("decimal(20,0)"))


def percentage(part: Column, whole: Column) -> Column:
    """100 * part / whole rounded to two places; NULL when whole is 0."""
    ratio = part.cast("decimal(20,0)") * F.lit(100).cast("decimal(3,0)") / F.nullif(whole, F.lit(0)).cast("decimal(20,0)")
    return round2(ratio)


def list_price(price: Column, discount: Column) -> Column:
    """Undiscounted price: price / (1 - discount / 100), exact."""
    return price / (F.lit(1).cast("decimal(1,0)") - discount / F.lit(100).cast("decimal(3,0)"))
