"""Claim selection, upsert planning, batches and template expansion on small built inputs."""

import json
from datetime import datetime, timezone

from pyspark.sql import functions as F

from plantkit.operators import claims as cl
from plantkit.operators import hierarchy as hi
from plantkit.operators import tracker as tr
from plantkit.operators.ordering import ordered_position

FIELDS = [
    (3, "Record ID#"), (12, "Technology"), (95, "Estimated cost to repair / return to service"),
    (102, "Total Downtime"), (440, "Actual Start Date"), (516, "Insurance Claim Candidate"),
]
NOV = int(datetime(2024, 11, 1, tzinfo=timezone.utc).timestamp() * 1000)
HOUR_MS = 3_600_000


def _record(rid, tech, cost, hours, flag="yes", start=NOV, fetched=datetime(2025, 1, 1)):
    body = {"3": {"value": rid}, "12": {"value": tech}, "95": {"value": cost}, "102": {"value": hours * HOUR_MS},
            "440": {"value": start}, "516": {"value": flag}}
    return (rid, fetched, json.dumps(body))


def test_eligibility_thresholds(spark):
    # Outage records made up for the test.
    records = [
        _record(1, "Wind", 216000, 10),
        _record(2, "Wind", 216001, 10),
        _record(3, "BESS", 160001, 10),
        _record(4, "Hydro", 1, 721),
        _record(5, "wind", 999999, 10),
        _record(6, "Wind ", 999999, 10),
        _record(7, "Solar", "TBD", 10),
        _record(8, "Solar", 999999, 800, flag="Yes"),
        _record(9, "Solar", 999999, 800, start=NOV - 1),
        _record(10, "Wind", 100, 10, fetched=datetime(2025, 1, 1)),
        _record(10, "Wind", 300000, 10, fetched=datetime(2025, 2, 1)),
    ]
    df = spark.createDataFrame(records, "record_id long, fetched_at timestamp, fields string")
    catalog = spark.createDataFrame(FIELDS, "field_id int, label string")
    got = sorted(r["record_id"] for r in cl.eligible_claims(df, catalog).collect())
    assert got == [2, 3, 4, 10]


def test_upsert_plan_partitions_active_claims(spark):
    found = spark.createDataFrame(
        [("1", "query", 1), ("2", "query", 2), ("3", "manual", 3)], "claim_id string, source string, record_id long"
    )
    keys = spark.createDataFrame(
        [("tracker", "2", 20, 1, None, 0), ("tracker", "2", 21, None, None, 0), ("tracker", "3", 30, 2, None, 0),
         ("tracker", "4", 40, 3, None, 0), ("archive", "3", 90, 1, None, 0)],
        "sheet_type string, claim_id string, row_id long, row_number int, parent_id long, indent int",
    )
    deduped = tr.dedupe_keys(keys)
    plan = {r["claim_id"]: (r["operation"], r["sheet_row_id"]) for r in tr.plan_upsert(tr.exclude_archived(found, deduped), deduped).collect()}
    assert plan == {"1": ("add", None), "2": ("update", 20)}
    copies = {(r["sheet_type"], r["claim_id"]): r["copies"] for r in deduped.collect()}
    assert copies[("tracker", "2")] == 2


def test_batches_and_positions(spark):
    plan = spark.createDataFrame(
        [(str(i), i * 7 % 1000, "add" if i % 3 else "update") for i in range(1, 351)],
        "claim_id string, record_id long, operation string",
    )
    got = tr.assign_batches(plan.repartition(7)).collect()
    for op in ("add", "update"):
        mine = sorted((r["record_id"], r["position"], r["batch_id"]) for r in got if r["operation"] == op)
        assert [p for _, p, _ in mine] == list(range(len(mine)))
        assert all(b == p // 100 for _, p, b in mine)


def test_ordered_position_without_groups(spark):
    df = spark.createDataFrame([(f"t{i:03d}",) for i in range(50, 0, -1)], "tag string")
    got = sorted((r["tag"], r["position"]) for r in ordered_position(df, [], "tag", partitions=4).collect())
    assert [p for _, p in got] == list(range(50))


def test_template_phases(spark):
    # 15 template rows with phases at 1, 3 and 13, one row without a level.
    levels = [1, 2, 1, 2, 2, 2, 2, 2, 2, 2, None, 2, 1, 2, 2]
    outline = spark.createDataFrame(
        [(9, i + 1, 100 + i, lvl) for i, lvl in enumerate(levels)],
        "sheet_id long, template_row_index int, row_id long, indent_level int",
    )
    phases = hi.assign_phase(outline)
    counts = {}
    for r in phases.collect():
        if r["level"] == 2:
            counts[r["phase_index"]] = counts.get(r["phase_index"], 0) + 1
    assert counts == {1: 1, 3: 8, 13: 2}
    adds = spark.createDataFrame([("a",), ("b",)], "claim_id string")
    names = spark.createDataFrame([(100, "Phase I")], "row_id long, task_name string")
    expanded = hi.expand_template(adds, phases, names)
    assert expanded.count() == 2 * 14
    subtasks = {r["claim_id"]: r["subtasks_added"] for r in hi.subtask_counts(adds, expanded).collect()}
    assert subtasks == {"a": 14, "b": 14}
    first = expanded.where((F.col("claim_id") == "a") & (F.col("template_row_index") == 2)).first()
    assert first["parent_index"] == 1 and first["level"] == 2


def test_reconcile_by_claim_id(spark):
    batched = spark.createDataFrame(
        [(str(i), i, "add", None, i // 100) for i in range(150)],
        "claim_id string, record_id long, operation string, sheet_row_id long, batch_id int",
    )
    ok = F.col("batch_id") == 1
    acks = batched.select(
        "claim_id", "operation", "batch_id",
        F.when(ok, "success").otherwise("failed").alias("status"),
        F.when(~ok, "batch rejected").alias("error"),
        F.when(ok, F.col("record_id") + 1000).alias("sheet_row_id"),
    )
    outcomes = tr.reconcile_outcomes(batched, acks)
    out = {r["claim_id"]: (r["status"], r["sheet_row_id"]) for r in outcomes.collect()}
    assert out["0"] == ("failed", None)
    assert out["120"] == ("success", 1120)
    stats = {r["batch_id"]: (r["size"], r["succeeded"], r["error"]) for r in tr.batch_stats(outcomes).collect()}
    assert stats == {0: (100, False, "batch rejected"), 1: (50, True, None)}


def test_upsert_keeps_both_columns_of_one_title(spark):
    """A tracker with two 'Notes' columns, an updated row, an untouched one and a new claim; values are made up."""
    cell = "array<struct<columnId: long, value: string, displayValue: string>>"
    tracked = spark.createDataFrame(
        [
            ("tracker", "7", 70, [(1, "7", "7"), (2, "old", None), (3, "left", "Left"), (4, "right", None), (4, "last", None)]),
            ("tracker", "8", 80, [(1, "8", "8"), (3, None, None)]),
        ],
        f"sheet_type string, claim_id string, row_id long, cells {cell}",
    )
    sheets = [(5, "Outage Insurance Claims Tracker", 0), (6, "Outage Insurance Claims Archive", 1), (9, "Insurance Claim Task Template", 2)]
    titles = [(1, "Claim"), (2, "Site"), (3, "Notes"), (4, "Notes"), (6, "Claim Name / Task Name")]
    layout = tr.tracker_layout(
        spark.createDataFrame(sheets, "sheet_id long, sheet_name string, list_pos int"),
        spark.createDataFrame([(5, c, t) for c, t in titles] + [(9, 50, "Other")], "sheet_id long, column_id long, title string"),
    )
    updates = spark.createDataFrame(
        [("7", 70, 2, "new", None), ("7", 70, 4, None, 1.5)], "claim_id string, row_id long, column_id long, value_text string, value_num double"
    )
    added = spark.createDataFrame(
        [("9", 2, "East", None, None), ("9", 6, None, None, "=formula")],
        "claim_id string, column_id long, value_text string, value_num double, formula string",
    )
    adds = spark.createDataFrame([("9",), ("10",)], "claim_id string")
    names = spark.createDataFrame([("9", "East -  fire")], "claim_id string, claim_name string")
    got = tr.apply_upsert(tracked, layout, updates, adds, added, names).collect()
    shown = {(r["claim_id"], r["column_id"]): (r["value_text"], r["value_num"]) for r in got}
    assert len(got) == len(shown) == 4 * 5
    assert [shown["7", c] for c in (1, 2, 3, 4, 6)] == [("7", None), ("new", None), ("Left", None), (None, 1.5), (None, None)]
    assert [shown["8", c][0] for c in (1, 2, 3, 4, 6)] == ["8", None, None, None, None]
    assert [shown["9", c][0] for c in (1, 2, 3, 4, 6)] == [None, "East", None, None, "East -  fire"]
    assert {(r["row_id"], r["is_new"]) for r in got} == {(70, False), (80, False), (None, True)}
    assert all(shown["10", c] == (None, None) for c in (1, 2, 3, 4, 6))
