"""Reusable column expressions.

Money is stored as binary doubles with at most two decimals. Summing doubles
gives answers that depend on the order of addition, which in Spark depends on
partitioning; two equal revenues could then rank differently from run to run.
``money_sum`` and ``money_mean`` therefore add whole cents as 64-bit integers
and divide once at the end, so results are exact and independent of the
cluster layout. Where an amount is NaN, infinite or too large to be money, the
plain double sum or mean is returned, so no row is lost.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

#: Amounts from here on are not added as cents.
MAX_AMOUNT = 1e10


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def to_cents(c: str | Column) -> Column:
    """Amount in whole cents as a long; null for null and for what is no amount of money."""
    c = _col(c)
    return F.when(F.abs(c) < MAX_AMOUNT, F.round(c * 100)).cast("long")


def beyond_cents(c: str | Column) -> Column:
    """An amount that ``to_cents`` leaves out because it is NaN, infinite or very large; else zero."""
    c = _col(c)
    return F.when(F.abs(c) >= MAX_AMOUNT, c).otherwise(0.0)


def whole_sum(cents: str | Column, beyond: str | Column) -> Column:
    """The sum of amounts from the sums of their ``to_cents`` and ``beyond_cents`` parts."""
    cents, beyond = _col(cents), _col(beyond)
    return F.when(beyond == 0, cents / 100.0).otherwise(F.coalesce(cents, F.lit(0)) / 100.0 + beyond)


def _cents_total(c: Column) -> Column:
    return F.sum(to_cents(c))


def _not_money(c: Column) -> Column:
    # NaN is larger than any number in comparisons.
    return F.max(F.abs(c) >= MAX_AMOUNT).eqNullSafe(True)


def money_sum(c: str | Column) -> Column:
    """Exact sum of an amount column (aggregate). Null when every value is null."""
    c = _col(c)
    return F.when(_not_money(c), F.sum(c)).otherwise(_cents_total(c) / 100.0)


def money_mean(c: str | Column) -> Column:
    """Exact mean of the non-null values of an amount column (aggregate)."""
    c = _col(c)
    return F.when(_not_money(c), F.avg(c)).otherwise(F.try_divide(_cents_total(c), F.count(c) * 100.0))


def pickup_date(c: str | Column = "pickup_datetime") -> Column:
    """Calendar date of a wall-clock timestamp."""
    return F.to_date(_col(c))


def hour_of_day(c: str | Column = "pickup_datetime") -> Column:
    return F.hour(_col(c))


def day_of_week(c: str | Column = "pickup_datetime") -> Column:
    """1 = Sunday through 7 = Saturday."""
    return F.dayofweek(_col(c))


def hour_start(c: str | Column = "pickup_datetime") -> Column:
    """Start of the clock hour as ``timestamp_ntz``.

    Built from its parts rather than with ``date_trunc``, which goes through a
    zoned timestamp and would shift hours around daylight-saving changes.
    """
    c = _col(c)
    return F.make_timestamp_ntz(F.year(c), F.month(c), F.dayofmonth(c), F.hour(c), F.lit(0), F.lit(0))


def seconds_between(start: str | Column, end: str | Column) -> Column:
    """Whole seconds from ``start`` to ``end`` (negative if ``end`` is earlier).

    Subtracting two ``timestamp_ntz`` values gives a day-time interval with no
    time zone involved; ``timestamp_diff`` would first convert both to zoned
    timestamps in the session zone, which misplaces times inside a
    daylight-saving gap.
    """
    return (_col(end) - _col(start)).cast("interval second").cast("long")


def distance_band(c: str | Column = "trip_distance") -> Column:
    """'Short' below 2 miles, 'Medium' from 2 to 10 inclusive, else 'Long' (NaN too)."""
    c = _col(c)
    return F.when(c < 2, "Short").when(c <= 10, "Medium").otherwise("Long")


def card_flag(c: str | Column = "payment_type") -> Column:
    """True for card payments: the code must be exactly 'CRD'. Null is not card."""
    return _col(c).eqNullSafe("CRD")
