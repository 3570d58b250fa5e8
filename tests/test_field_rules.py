"""Formatting rules of record fields, on values written the way the record service exports them."""

import json

from pyspark.sql import functions as F

from plantkit.functions import fields as rules
from plantkit.functions.values import null_if_json_null

# Values made up for the test, one JSON value per row, null meaning the key is absent.
VALUES = [
    ("unit_null", None),
    ("unit", "WTG001"),
    ("epoch_text", "1640995200000"),
    ("epoch_num", 1640995200999),
    ("lat", "40.7128"),
    ("lon", "-74.0060"),
    ("bad", "invalid"),
    ("cost", "125000.50"),
    ("cost_half", 2.675),
    ("cost_neg", -1234.5),
    ("downtime", "7200000"),
    ("rich", {"#text": "Another description", "other": "data"}),
    ("rich_nokey", {"format": "html"}),
    ("rich_null", {"#text": None}),
    ("json_null", "__null__"),
    ("padded", "  Wind "),
]


def _frame(spark):
    rows = []
    for key, value in VALUES:
        if value is None:
            rows.append((key, None))
        elif value == "__null__":
            rows.append((key, '{"value": null}'))
        else:
            rows.append((key, json.dumps({"value": value})))
    df = spark.createDataFrame(rows, "key string, entry string")
    v = null_if_json_null(F.try_variant_get(F.try_parse_json("entry"), "$.value", "variant"))
    return df.select("key", v.alias("v"))


def _eval(spark, expr):
    return {r["key"]: r["out"] for r in _frame(spark).select("key", expr.alias("out")).collect()}


def test_fill_missing(spark):
    from plantkit.functions.values import as_text

    out = _eval(spark, rules.fill_missing(as_text(F.col("v")), rules.MULTIPLE_UNITS))
    assert out["unit_null"] == "Multiple Units"
    assert out["unit"] == "WTG001"
    assert out["json_null"] == "Multiple Units"


def test_epoch_ms_to_iso(spark):
    out = _eval(spark, rules.epoch_ms_to_iso(F.col("v")))
    assert out["epoch_text"] == "2022-01-01T00:00:00Z"
    assert out["epoch_num"] == "2022-01-01T00:00:00Z"
    assert out["unit_null"] == "2000-01-01T00:00:00Z"
    assert out["bad"] == "invalid"


def test_to_coordinate(spark):
    out = _eval(spark, rules.to_coordinate(F.col("v")))
    assert out["lat"] == 40.7128
    assert out["lon"] == -74.006
    assert out["bad"] == 0.0
    assert out["unit_null"] is None


def test_to_currency(spark):
    out = _eval(spark, rules.to_currency(F.col("v")))
    assert out["cost"] == "$125,000.50"
    assert out["cost_half"] == "$2.67"
    assert out["cost_neg"] == "$-1,234.50"
    assert out["bad"] == "$0.00"
    assert out["unit_null"] == "NO_DATA"


def test_ms_to_hours(spark):
    out = _eval(spark, rules.ms_to_hours(F.col("v")))
    assert out["downtime"] == 2.0
    assert out["bad"] == 0.0
    assert out["unit_null"] is None


def test_rich_text(spark):
    out = _eval(spark, rules.rich_text(F.col("v")))
    assert out["rich"] == "Another description"
    assert out["rich_nokey"] == ""
    assert out["rich_null"] is None
    assert out["padded"] == "  Wind "
    assert out["unit_null"] == "NO_DATA"


def test_normalize_rules_in_order(spark):
    df = _frame(spark)
    cases = [
        ("unit_null", "Unit Number", "Multiple Units", None),
        ("unit_null", "Plant Name", "NO_DATA", None),
        ("unit_null", "Actual Start Date", "2000-01-01T00:00:00Z", None),
        ("unit_null", rules.LATITUDE, "NO_DATA", None),
        ("bad", rules.LONGITUDE, None, 0.0),
        ("cost", rules.COST, "$125,000.50", None),
        ("downtime", rules.DOWNTIME, None, 2.0),
        ("rich", "Description of Outage/Root Cause", "Another description", None),
        ("epoch_num", "Owner Region", "1640995200999", None),
    ]
    for key, label, text, num in cases:
        t, n = rules.normalize_field(F.lit(label), F.col("v"))
        row = df.where(F.col("key") == key).select(t.alias("t"), n.alias("n")).first()
        assert (row["t"], row["n"]) == (text, num), (key, label)


def test_claim_name(spark):
    df = spark.createDataFrame([(1, "Site", "Broken"), (0, "Site", "Broken"), (2, None, "x")], "r long, s string, d string")
    got = [r[0] for r in df.select(rules.claim_name(F.col("r"), F.col("s"), F.col("d"))).collect()]
    assert got == ["Site -  Broken", "", " -  x"]
