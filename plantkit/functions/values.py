"""Typed access to JSON values held as VARIANT (record fields, historian items).

A record stores each field as ``{"value": ...}`` where the value may be a JSON
number, a string holding a number, a string, a rich-text object or null. VARIANT
keeps these apart (unlike a JSON string column, where the text ``"{...}"`` and an
object look alike), and keeps an absent key apart from an explicit null.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from plantkit.functions.text import decimal_or_null

NUMBER_KINDS = r"^(TINYINT|SMALLINT|INT|BIGINT|FLOAT|DOUBLE|DECIMAL)"


def member(v: Column, path: str) -> Column:
    """The member at a JSON path as VARIANT; SQL null when absent, variant null when JSON null."""
    return F.try_variant_get(v, path, "variant")


def null_if_json_null(v: Column) -> Column:
    return F.when(~F.coalesce(F.is_variant_null(v), F.lit(False)), v)


def kind(v: Column) -> Column:
    return F.schema_of_variant(v)


def is_json_number(v: Column) -> Column:
    return kind(v).rlike(NUMBER_KINDS)


def is_json_string(v: Column) -> Column:
    return kind(v) == "STRING"


def is_json_object(v: Column) -> Column:
    return kind(v).startswith("OBJECT")


def as_text(v: Column, written: Column | None = None) -> Column:
    """A JSON string as its content; any other value as compact JSON text.

    VARIANT turns ``183825.0`` into ``183825``; callers that need a number as written pass its
    text in ``written``.
    """
    text = F.when(is_json_string(v), F.try_variant_get(v, "$", "string"))
    if written is not None:
        text = text.when(is_json_number(v), F.coalesce(written, F.to_json(v)))
    return text.otherwise(F.to_json(v))


def as_number(v: Column) -> Column:
    """A JSON number, or a string that trimmed is a decimal number, as a double; else null."""
    return F.when(is_json_number(v), F.try_variant_get(v, "$", "double")).when(
        is_json_string(v), decimal_or_null(F.try_variant_get(v, "$", "string"))
    )
