"""Formatting rules for outage record fields on their way to the claim tracker.

Each rule takes the field's value as VARIANT with JSON null already turned into
SQL null (see ``plantkit.functions.values``). They run as plain column
expressions, so a whole table is cleaned in one projection.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from plantkit.functions.values import as_number, as_text, is_json_object, member, null_if_json_null

# Defaults written for missing values.
NO_DATA = "NO_DATA"
MULTIPLE_UNITS = "Multiple Units"
MISSING_DATE = "2000-01-01T00:00:00Z"

# Milliseconds per hour, for downtime.
MS_PER_HOUR = 3_600_000.0

# The tracker's claim-name formula joins site and description with this text.
CLAIM_NAME_SEPARATOR = " -  "

# Labels with their own rule.
UNIT_NUMBER = "Unit Number"
LATITUDE = "Unit # - Latitude"
LONGITUDE = "Unit # - Longitude"
COST = "Estimated cost to repair / return to service"
DOWNTIME = "Total Downtime"
PLANT_NAME = "Plant Name"
DESCRIPTION = "Description of Outage/Root Cause"
TECHNOLOGY = "Technology"


def fill_missing(text: Column, default: str = NO_DATA) -> Column:
    """A missing value becomes the default; empty text is kept."""
    return F.coalesce(text, F.lit(default))


def epoch_ms_to_iso(v: Column) -> Column:
    """Epoch milliseconds as UTC ``yyyy-MM-ddTHH:mm:ssZ``; null gives the fixed default.

    Fractions of a second are dropped toward the past. Non-numeric values pass
    through as text. Needs a UTC session clock.
    """
    ms = as_number(v)
    rendered = F.date_format(F.timestamp_seconds(F.floor(ms / 1000)), "yyyy-MM-dd'T'HH:mm:ss'Z'")
    return F.when(v.isNull(), F.lit(MISSING_DATE)).when(ms.isNotNull(), rendered).otherwise(as_text(v))


def to_coordinate(v: Column) -> Column:
    """Latitude or longitude as a number; unparseable gives 0, missing stays missing."""
    return F.when(v.isNull(), F.lit(None).cast("double")).otherwise(F.coalesce(as_number(v), F.lit(0.0)))


def to_currency(v: Column) -> Column:
    """Dollar text with thousands separators and two decimals, rounded half to even.

    Null gives NO_DATA, unparseable gives $0.00, a negative amount reads $-1,234.50.
    """
    x = as_number(v)
    return (
        F.when(v.isNull(), F.lit(NO_DATA))
        .when(x.isNotNull(), F.concat(F.lit("$"), F.format_number(x, 2)))
        .otherwise(F.lit("$0.00"))
    )


def ms_to_hours(v: Column) -> Column:
    """Milliseconds as hours; unparseable gives 0, missing stays missing."""
    return F.when(v.isNull(), F.lit(None).cast("double")).otherwise(
        F.coalesce(as_number(v) / MS_PER_HOUR, F.lit(0.0))
    )


def rich_text_member(v: Column) -> Column:
    """The '#text' member of a rich-text object: '' when absent, null when JSON null."""
    text = member(v, "$['#text']")
    return F.when(text.isNull(), F.lit("")).otherwise(as_text(null_if_json_null(text)))


def rich_text(v: Column, written: Column | None = None) -> Column:
    """Plain text of a description that may be a rich-text object; null gives NO_DATA."""
    return (
        F.when(v.isNull(), F.lit(NO_DATA))
        .when(is_json_object(v), rich_text_member(v))
        .otherwise(as_text(v, written))
    )


def normalize_field(label: Column, v: Column, written: Column | None = None) -> tuple[Column, Column]:
    """Apply the first matching formatting rule; returns (value_text, value_num).

    Rules in order: missing non-date value -> default; '...Date' -> ISO text;
    coordinates -> number; repair cost -> currency text; downtime -> hours;
    rich-text object -> its text; anything else -> its text as written.
    """
    is_date = label.endswith("Date")
    missing = v.isNull() & ~is_date
    is_coord = label.isin(LATITUDE, LONGITUDE)
    is_cost = label == COST
    is_downtime = label == DOWNTIME
    value_text = (
        F.when(missing, F.when(label == UNIT_NUMBER, F.lit(MULTIPLE_UNITS)).otherwise(F.lit(NO_DATA)))
        .when(is_date, epoch_ms_to_iso(v))
        .when(is_coord | is_downtime, F.lit(None).cast("string"))
        .when(is_cost, to_currency(v))
        .when(is_json_object(v), rich_text_member(v))
        .otherwise(as_text(v, written))
    )
    value_num = (
        F.when(missing | is_date, F.lit(None).cast("double"))
        .when(is_coord, to_coordinate(v))
        .when(is_cost, F.lit(None).cast("double"))
        .when(is_downtime, ms_to_hours(v))
    )
    return value_text, value_num


def claim_name(record_id: Column, site: Column, description: Column) -> Column:
    """The tracker's display name: site, separator, description; '' for record 0."""
    return F.when(
        record_id != 0,
        F.concat(F.coalesce(site, F.lit("")), F.lit(CLAIM_NAME_SEPARATOR), F.coalesce(description, F.lit(""))),
    ).otherwise(F.lit(""))
