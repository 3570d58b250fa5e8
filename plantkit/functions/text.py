"""Lenient reading of numeric text, as spreadsheet and record exports need."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A decimal number: optional sign, digits with an optional fraction (or a bare
# fraction), optional exponent.
DECIMAL_PATTERN = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$"


def strip_ws(text: Column) -> Column:
    """Trim leading and trailing whitespace of any kind (not only spaces)."""
    return F.regexp_replace(text, r"^\s+|\s+$", "")


def is_decimal_text(text: Column) -> Column:
    """True when the text, trimmed, is a decimal number; null stays null."""
    return strip_ws(text).rlike(DECIMAL_PATTERN)


def decimal_or_null(text: Column) -> Column:
    """The number the text spells after trimming, else null."""
    trimmed = strip_ws(text)
    return F.when(trimmed.rlike(DECIMAL_PATTERN), trimmed.cast("double"))


def truncated_int(text: Column, message: str) -> Column:
    """Text read as a decimal number and truncated toward zero; anything else fails the run."""
    number = decimal_or_null(text)
    return F.when(number.isNotNull(), number.cast("int")).otherwise(
        F.raise_error(F.concat(F.lit(message + ": "), F.coalesce(text, F.lit("null"))))
    )


def quote_name(name: str) -> str:
    """Backtick-quote a column name that may hold spaces, '#', '*', '/', ':' or '.'."""
    return "`" + name.replace("`", "``") + "`"
