"""Report labels."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def plain_money(x: Column) -> Column:
    """'$' and the amount with two decimals, no grouping, rounded half to even."""
    return F.concat(F.lit("$"), F.regexp_replace(F.format_number(x, 2), ",", ""))


def money_range(low: Column, high: Column) -> Column:
    return F.concat(plain_money(low), F.lit(" - "), plain_money(high))


def date_range(first: Column, last: Column, fmt: str = "yyyy-MM-dd HH:mm:ss") -> Column:
    return F.concat(F.date_format(first, fmt), F.lit(" to "), F.date_format(last, fmt))


def percent(part: Column, whole: Column, digits: int = 1) -> Column:
    """100 * part / whole rounded half up; null when whole is 0."""
    return F.round(F.try_divide(part * 100.0, whole.cast("double")), digits)
