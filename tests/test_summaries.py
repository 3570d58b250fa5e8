"""Historian summaries become one row per tag and time with a single shuffle; the items are made up."""

from datetime import datetime

import pytest

from plantkit.sources.summaries import pivot_summaries

ITEM = "tag string, Timestamp timestamp, type string, response_id long, requested_at timestamp, value double"


def at(hour):
    return datetime(2024, 7, 1, hour)


def test_latest_reply_wins_per_type(spark):
    items = [
        ("a", at(0), "Average", 1, at(1), 1.0),
        ("a", at(0), "Average", 2, at(2), 2.0),
        ("a", at(0), "Minimum", 1, at(1), 0.5),
        ("a", at(0), "Maximum", 3, at(1), None),
        ("a", at(1), "Maximum", 1, at(1), 9.0),
        ("b", at(0), "Other", 1, at(1), 7.0),
    ]
    wide = pivot_summaries(spark.createDataFrame(items, ITEM))
    assert wide._jdf.queryExecution().executedPlan().toString().count("Exchange hashpartitioning") == 1
    got = {(r["tag"], r["Timestamp"].hour): (r["Average"], r["Minimum"], r["Maximum"]) for r in wide.collect()}
    assert got == {("a", 0): (2.0, 0.5, None), ("a", 1): (None, None, 9.0), ("b", 0): (None, None, None)}


def test_a_repeat_within_one_reply_fails(spark):
    twice = [("a", at(0), "Average", 1, at(1), 1.0)] * 2
    with pytest.raises(Exception, match="repeated summary item in reply 1"):
        pivot_summaries(spark.createDataFrame(twice, ITEM)).collect()
