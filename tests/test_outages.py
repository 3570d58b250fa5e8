"""Acknowledgements, change history and telemetry of outages, on hand-worked rows made up for the tests."""

import json
from datetime import datetime, timezone

from plantkit.operators import acknowledgements as ak
from plantkit.operators import outages as ou


def test_rows_are_matched_by_claim_id(spark):
    def cell(text):
        return {"columnId": 1, "value": text, "displayValue": text}

    result = [{"id": 12, "cells": [cell("b")]}, {"cells": [cell("c")]}, {"id": 11, "cells": [cell("x"), cell("a")]}]
    accepted = json.dumps({"message": "SUCCESS", "resultCode": 0, "result": result})
    refused = json.dumps({"message": "ERROR", "resultCode": 4, "result": {"message": "busy"}})
    at = datetime(2025, 1, 1)
    replies = spark.createDataFrame(
        [(1, 7, "add", 1, ["a"], at, refused), (2, 7, "add", 2, ["a", "b", "b", None, "c"], at, accepted),
         (3, 8, "add", 1, ["d"], at, None), (4, 9, "add", 1, [], at, accepted)],
        "reply_id long, batch_id long, operation string, attempt int, claim_ids array<string>, received_at timestamp, body string",
    )
    acks = ak.sheet_acknowledgements(replies)
    found = {(r.reply_id, r.claim_id): (r.status, r.error, r.sheet_row_id) for r in acks.collect()}
    assert found == {
        (1, "a"): ("failed", "busy", None), (2, "a"): ("success", None, 11), (2, "b"): ("success", None, 12),
        (2, "c"): ("success", None, None), (3, "d"): ("failed", None, None),
    }
    latest = {r.claim_id: r.status for r in ak.latest_acknowledgements(acks).collect()}
    assert latest == {"a": "success", "b": "success", "c": "success", "d": "failed"}


def test_changes_between_fetches(spark):
    first = '{"1": {"value": 1e3}, "2": {"value": "a: 5, \\"6"}, "3": {"value": {"z": 12.50, "a": "é"}}, "4": {"value": null}}'
    second = '{"1": {"value": 1000.0}, "2": {"value": "a: 5, \\"6"}, "3": {"value": {"z": 12.5, "a": "é"}}, "5": {"value": true}}'
    days = [datetime(2025, 1, d) for d in (1, 2, 3)]
    records = spark.createDataFrame(
        [(9, days[1], second), (9, days[0], first), (9, days[0], first), (9, days[2], second), (8, days[0], first)],
        "record_id long, fetched_at timestamp, fields string",
    )
    fields = spark.createDataFrame([(1, "Cost")], "field_id int, label string")
    changes = {r.field_id: (r.label, r.old_value, r.new_value) for r in ou.change_history(records, fields).collect()}
    assert changes == {
        "1": ("Cost", "1e3", "1000.0"),
        "3": (None, '{"z":12.50,"a":"é"}', '{"z":12.5,"a":"é"}'),
        "5": (None, None, "true"),
    }


def test_telemetry_of_an_outage(spark):
    start, end = datetime(2024, 7, 1, tzinfo=timezone.utc), datetime(2024, 7, 11, tzinfo=timezone.utc)

    def at(day, hour=0):
        return datetime(2024, 7, day, hour, tzinfo=timezone.utc)

    spans = spark.createDataFrame(
        [(1, "P", int(at(2, 12).timestamp()) * 10**6, int(at(5, 12).timestamp()) * 10**6)],
        "record_id long, plant_name string, from_us long, to_us long",
    )
    history = spark.createDataFrame([("P", "p1"), ("P", "p1"), ("Q", "q1")], "PlantName string, GlobalPlantcode string")
    catalog = spark.createDataFrame([("p1", "t"), ("p1", "t"), ("q1", "u")], "plant_code string, tag string")
    readings = spark.createDataFrame(
        [(1, "t", at(1), 10.0, at(1)), (2, "t", at(3, 12), 20.0, at(4)), (2, "t", at(3, 12), 20.0, at(4)),
         (3, "t", at(5, 12), 99.0, at(6)), (4, "u", at(3), 5.0, at(3))],
        "reading_id long, tag string, ts timestamp, value double, received_at timestamp",
    )
    rows = ou.outage_telemetry(spans, history, catalog, readings, start, end).collect()
    assert [(r.tag, r.samples, r.minimum, r.maximum) for r in rows] == [("t", 1, 10.0, 20.0)]
    assert abs(rows[0].average - (10 * 24 + 20 * 48) / 72) < 1e-9
