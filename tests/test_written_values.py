"""Whole numbers keep a written fraction, and claims and prices their latest or effective row; all rows are made up for the test."""

from datetime import datetime

from plantkit.operators import claims as cl
from plantkit.operators import prices as ops
from plantkit.operators import tracker as tr
from plantkit.plans import prices
from tests.helpers import spark_rows
from tests.test_price_sync import CANDIDATE_SCHEMA, HISTORY_SCHEMA


def test_whole_numbers_keep_their_fraction(spark):
    fields = '{"6": {"value": 183825.0}, "7": {"value": 12}, "8": {"value": " a "}, "9": {"value": null}, "10": {"value": {"b": 1}}, "11": {"value": true}}'
    current = spark.createDataFrame([(1, fields)], "record_id long, fields string")
    catalog = spark.createDataFrame([(k, f"L{k}") for k in range(6, 12)], "field_id int, label string")
    got = {r["field_id"]: (r["value_text"], r["is_object"]) for r in cl.records_to_table(current, catalog).collect()}
    assert got == {
        6: ("183825.0", False), 7: ("12", False), 8: (" a ", False), 9: (None, False), 10: ('{"b":1}', True), 11: ("true", False),
    }
    found = spark.createDataFrame([("1", 1, fields)], "claim_id string, record_id long, fields string")
    pairs = spark.createDataFrame([(k, f"L{k}", f"T{k}") for k in (6, 7, 8, 9)], "pair_no int, qb_field string, ss_field string")
    cleaned = {r["qb_field"]: r["value_text"] for r in cl.normalize_claim_fields(found, catalog, pairs).collect()}
    assert cleaned == {"L6": "183825.0", "L7": "12", "L8": " a ", "L9": "NO_DATA"}


def test_manual_list_wins(spark):
    eligible = spark.createDataFrame([("1",), ("2",)], "claim_id string")
    manual = spark.createDataFrame([("2",), (" 1",), ("2",)], "claim_id string")
    assert spark_rows(cl.active_claims(eligible, manual)) == [(" 1", "manual"), ("1", "qb_query"), ("2", "manual")]


def test_last_row_of_a_claim(spark):
    keys = [("tracker", "a", 5, 1), ("tracker", "a", 4, 2), ("tracker", "b", 9, None), ("tracker", "b", 7, 8), ("archive", "a", 1, 1)]
    last = tr.last_claim_rows(spark.createDataFrame(keys, "sheet_type string, claim_id string, row_id long, row_number int"))
    assert spark_rows(last) == [("archive", "a", 1, 1), ("tracker", "a", 4, 2), ("tracker", "b", 9, None)]


def _history(spark):
    stored = [("G1", 1, datetime(2024, 1, 1), 10.0), ("G1", 1, datetime(2024, 1, 1), 11.0), ("G1", 1, datetime(2024, 3, 1), 12.0),
              ("G1", 1, datetime(2024, 2, 1), float("nan")), ("G1", 1, None, 50.0), ("G2", None, datetime(2024, 1, 1), 5.0)]
    return spark.createDataFrame([("E", "P", g, "C", s, d, p) for g, s, d, p in stored], HISTORY_SCHEMA)


def _candidates(spark):
    rows = [("G1", 1, datetime(2023, 12, 31), 11.0), ("G1", 1, datetime(2024, 2, 15), 11.0), ("G1", 1, datetime(2024, 3, 1), 13.0), ("G2", 2, datetime(2024, 5, 1), 5.0)]
    return spark.createDataFrame([(1, k, 9, "P", *row) for k, row in enumerate(rows)], CANDIDATE_SCHEMA)


def test_price_in_force(spark):
    got = {r["row_id"]: (r["in_force_price"], r["in_force_since"], r["moved"]) for r in ops.price_history_as_of(_candidates(spark), _history(spark)).collect()}
    assert got == {
        0: (None, None, True), 1: (11.0, datetime(2024, 1, 1), False), 2: (12.0, datetime(2024, 3, 1), True), 3: (None, None, True),
    }


def test_reconciliation_counts_every_row_once(spark):
    rows = ops.price_reconciliation(_candidates(spark), _history(spark)).collect()
    assert sum(r["sheet_count"] for r in rows) == 4 and sum(r["stored_count"] for r in rows) == 6
    status = {(r["GlobalPlantcode"], r["PriceStartDate"]): r["status"] for r in rows}
    assert status[("G1", datetime(2024, 3, 1))] == "differs" and status[("G1", None)] == "stored_only"
    assert status[("G1", datetime(2024, 2, 15))] == "sheet_only"
    same = _candidates(spark)
    assert {r["status"] for r in ops.price_reconciliation(same, same).collect()} == {"agrees"}


def test_price_sync_writes_a_snapshot_and_counts(spark, data_dir, scratch_dir):
    base = f"{data_dir}/sf0.01"
    before = spark.read.parquet(f"{base}/price_history.parquet").count()
    counts = prices.run_price_sync(spark, base, f"{scratch_dir}/history", appended_out=f"{scratch_dir}/rows", export_dir=f"{scratch_dir}/lines")
    added = spark.read.parquet(f"{scratch_dir}/rows").count()
    assert counts["appended"] == added == spark.read.text(f"{scratch_dir}/lines").count() > 0
    assert counts["candidates"] >= counts["new_keys"] >= counts["changed"]
    assert spark.read.parquet(f"{scratch_dir}/history").count() == before + added
    assert spark.read.parquet(f"{base}/price_history.parquet").count() == before
