"""Silent sensors, downtime, lost energy, price periods and the state of claims, on rows made up for the tests."""

import json
import random
from datetime import datetime, timedelta, timezone

from plantkit.operators import outages as ou
from plantkit.operators import prices as pr
from plantkit.operators import timeseries
from plantkit.operators import tracker as tr
from plantkit.operators.timeseries import sensor_gaps
from plantkit.sources.sheets import row_statuses
from plantkit.streaming import claim_alerts
from plantkit.streaming.telemetry import READING_SCHEMA
from tests.helpers import spark_rows

START = datetime(2024, 7, 1, tzinfo=timezone.utc)
RECORDS = "record_id long, fetched_at timestamp, fields string"


def _expected_gaps(rows):
    samples, bad = {}, {}
    for number, tag, ts, value, _, received in rows:
        if value is None or value != value:
            bad.setdefault(tag, {})[number] = ts
        elif (received, number) >= samples.setdefault(tag, {}).get(ts, ((received, number), 0))[0]:
            samples[tag][ts] = ((received, number), value)
    latest = max(ts for found in samples.values() for ts in found)
    gaps = set()
    for tag, found in samples.items():
        times = sorted(found)
        for ts, following in zip(times, [*times[1:], None]):
            length = ((following or latest) - ts) / timedelta(minutes=1)
            if length > 60:
                count = sum(ts < x and (following is None or x < following) for x in bad.get(tag, {}).values())
                gaps.add((tag, ts.replace(tzinfo=None), following and following.replace(tzinfo=None), round(length, 6), found[ts][1], count))
    return gaps


def test_sensor_gaps_match_brute_force(spark):
    random.seed(4)
    rows = []
    for number in range(400):
        ts = START + timedelta(minutes=random.choice([20, 30, 60]) * random.randrange(300))
        value = random.choice([None, float("nan"), 1.0, 2.0, 3.0])
        rows.append((number, random.choice("aaab"), ts, value, None, START + timedelta(minutes=number % 7)))
    rows += rows[::9] + [(900, "only bad", START, None, None, START), (901, "b", START + timedelta(days=20), None, None, START)]
    got = spark_rows(sensor_gaps(spark.createDataFrame(rows, READING_SCHEMA)))
    assert len(got) == len(set(got)) and set(got) == _expected_gaps(rows)
    assert any(x[2] is None for x in got) and any(x[5] > 1 for x in got)
    assert sensor_gaps(spark.createDataFrame([], READING_SCHEMA)).count() == 0


def test_silent_sensors_take_more_tasks_with_more_readings(spark, monkeypatch, capsys):
    rows = [(k, "a", START + timedelta(hours=k), 1.0, None, START) for k in range(900)]
    monkeypatch.setattr(timeseries, "READINGS_PER_TASK", 50, raising=False)
    sensor_gaps(spark.createDataFrame(rows, READING_SCHEMA)).explain()
    assert ", 18), REPARTITION_BY_NUM" in capsys.readouterr().out


def _ms(*at):
    return datetime(*at, tzinfo=timezone.utc).timestamp() * 1000


def test_overlapping_outages_count_once(spark):
    fields = spark.createDataFrame(
        [(1, "Plant Name"), (2, "Unit Number"), (3, "Actual Start Date"), (4, "Actual End Date")], "field_id int, label string"
    )

    def record(number, began, ended, plant="P", unit="1", fetched=datetime(2025, 3, 2)):
        values = {"1": plant, "2": unit, "3": began, "4": ended}
        return number, fetched, json.dumps({k: {"value": v} for k, v in values.items()})

    rows = [
        record(1, _ms(2025, 1, 30), _ms(2025, 2, 3)),
        record(2, _ms(2025, 1, 31), _ms(2025, 2, 1, 12)),
        record(3, _ms(2025, 2, 2), _ms(2025, 2, 4)),
        record(4, _ms(2025, 2, 10), str(_ms(2025, 2, 10, 6))),
        record(5, _ms(2025, 3, 1), None, None, None),
        record(6, None, _ms(2025, 3, 1)),
        record(7, _ms(2025, 3, 5), None),
        record(8, _ms(2025, 1, 2), _ms(2025, 1, 1)),
    ]
    # An earlier fetch of a record doesn't count, nor does a repeated row.
    rows += [record(4, _ms(2024, 2, 10), None, fetched=datetime(2025, 2, 11)), rows[0]]
    got = spark_rows(ou.unit_downtime(spark.createDataFrame(rows, RECORDS), fields))
    assert got == [("NO_DATA", "Multiple Units", 2025, 3, 1, 24.0), ("P", "1", 2025, 1, 2, 48.0), ("P", "1", 2025, 2, 4, 78.0)]


def test_lost_energy(spark):
    def us(day, hour=0):
        return int((START + timedelta(days=day - 1, hours=hour)).timestamp()) * 10**6

    spans = spark.createDataFrame(
        [(1, "P", us(3), us(3, 12)), (2, "P", us(1), us(2)), (3, "Q", us(3), us(4))],
        "record_id long, plant_name string, from_us long, to_us long",
    )
    history = spark.createDataFrame([("P", "p"), ("P", "p"), ("Q", "q")], "PlantName string, GlobalPlantcode string")
    catalog = spark.createDataFrame(
        [("p", "power", "kW"), ("p", "power", "kW"), ("p", "wind", "m/s"), ("p", "late", "kW"), ("q", "late", None)],
        "plant_code string, tag string, uom string",
    )
    readings = spark.createDataFrame(
        [(1, "power", START, 1000.0, None, START), (2, "power", START + timedelta(days=1), 3000.0, None, START),
         (3, "power", START + timedelta(days=2), 500.0, None, START), (4, "wind", START, 7.0, None, START),
         (5, "late", START + timedelta(days=2, hours=1), 9.0, None, START)],
        READING_SCHEMA,
    )
    got = ou.outage_energy(spans, history, catalog, readings, START, START + timedelta(days=10))
    began = datetime(2024, 7, 3)
    assert spark_rows(got) == [(1, began, began + timedelta(hours=12), 1, 12.0, 24.0, 6.0)]


def test_price_periods(spark):
    days = [datetime(2025, 1, d) for d in range(1, 6)]
    rows = [("p", 1, days[2], 7.0), ("p", 1, days[0], 5.0), ("p", 1, days[1], 5.0), ("p", 1, days[1], 4.0), ("p", 1, days[3], 5.0),
            ("p", 1, days[3], 5.0), ("p", 1, days[4], float("nan")), ("p", 1, None, 9.0), ("p", 2, days[0], None), ("P", 1, days[4], 1.0)]
    schema = "GlobalPlantcode string, Subplant int, PriceStartDate timestamp_ntz, EconomicThresholdPrice double"
    assert spark_rows(pr.price_schedule(spark.createDataFrame(rows, schema))) == [
        ("P", 1, days[4], None, 1.0), ("p", 1, days[0], days[2], 5.0), ("p", 1, days[2], days[3], 7.0), ("p", 1, days[3], None, 5.0),
    ]


def test_claim_audit(spark):
    def ids(*found):
        return spark.createDataFrame([(x,) for x in found], "claim_id string")

    keys = [("tracker", "1"), ("tracker", "2 "), ("tracker", "2"), ("tracker", " 3"), ("archive", "1"), ("archive", "9"), ("tracker", "8")]
    got = tr.claim_audit(
        spark.createDataFrame([(1,), (2,), (3,), (7,)], "record_id long"),
        ids("1", "3"),
        ids(" 2", "x", None),
        spark.createDataFrame(keys, "sheet_type string, claim_id string"),
        spark.createDataFrame([("3", "add"), ("2", "update")], "claim_id string, operation string"),
    )
    assert spark_rows(got) == [
        ("1", True, True, False, 1, 1, False, True),
        ("2", True, False, True, 2, 0, False, False),
        ("3", True, True, False, 1, 0, True, False),
        ("8", False, False, False, 1, 0, False, True),
        ("9", False, False, False, 0, 1, False, False),
        ("x", False, False, True, 0, 0, False, False),
    ]


def test_claim_progress(spark):
    rows = spark.createDataFrame(
        [(1, 11, 5, [(7, "Open", None), (7, "x", "Complete")]), (1, 12, None, []), (1, 13, 9, [(7, "complete", None), (6, "Complete", None)]),
         (1, 14, 2, [(7, "Complete", None)])],
        "sheet_id long, row_id long, row_number int, cells array<struct<columnId: long, value: string, displayValue: string>>",
    )
    columns = spark.createDataFrame([(1, 6, "Status", None), (1, 7, "Status", 3)], "sheet_id long, column_id long, title string, col_index int")
    statuses = row_statuses(rows, columns)
    assert {r["row_id"]: r["status"] for r in statuses.collect()} == {11: "Complete", 12: None, 13: "complete", 14: "Complete"}
    tree = spark.createDataFrame(
        [(11, 1, "A", "a"), (12, 1, "B", "b"), (13, 1, "B", None), (14, 2, "A", "a")],
        "task_row_id long, claim_row_id long, phase_name string, task_name string",
    )
    keys = spark.createDataFrame([("tracker", 1, "c"), ("tracker", 2, "c"), ("tracker", 3, "d"), ("archive", 4, "e")], "sheet_type string, row_id long, claim_id string")
    assert spark_rows(tr.claim_progress(keys, tree, statuses)) == [
        (1, "c", 3, 1, 13, "B", None), (2, "c", 1, 1, None, None, None), (3, "d", 0, 0, None, None, None),
    ]


def test_alerts_over_late_and_repeated_fetches(spark, scratch_dir):
    labels = [(1, "Technology"), (2, "Total Downtime"), (3, "Estimated cost to repair / return to service")]
    fields = spark.createDataFrame(labels, "field_id int, label string")

    def fetch(number, day, cost, flag="yes"):
        values = {"516": flag, "440": _ms(2024, 12, 1), "1": "Wind", "2": 3_600_000, "3": cost}
        return number, datetime(2025, 1, day), json.dumps({k: {"value": v} for k, v in values.items()})

    files = [
        [fetch(1, 5, 300_000), fetch(2, 5, 1), fetch(3, 2, 400_000)],
        [fetch(1, 3, 250_000), fetch(1, 2, 9), fetch(2, 4, 500_000), fetch(3, 6, 400_000, "no"), fetch(4, 1, None)],
        [fetch(1, 5, 300_000)],
    ]
    for rows in files:
        spark.createDataFrame(rows, RECORDS).coalesce(1).write.mode("append").parquet(f"{scratch_dir}/in")
        claim_alerts.run_claim_alerts(
            spark, f"{scratch_dir}/in", fields, f"{scratch_dir}/table", f"{scratch_dir}/checkpoint"
        ).awaitTermination()
    assert spark_rows(claim_alerts.read_alerts(spark, f"{scratch_dir}/table")) == [
        (1, datetime(2025, 1, 3), "Wind", 1.0, 250_000.0, True),
        (2, datetime(2025, 1, 4), "Wind", 1.0, 500_000.0, False),
        (3, datetime(2025, 1, 2), "Wind", 1.0, 400_000.0, False),
    ]
