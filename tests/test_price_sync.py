"""Price sheets to history: header dates, century rule, history comparison and reruns."""

from datetime import datetime

import pytest
from pyspark.sql import functions as F

from plantkit.functions import dates
from plantkit.operators import prices as ops

HISTORY_SCHEMA = (
    "ElementCode string, PlantName string, GlobalPlantcode string, PlantCode string, "
    "Subplant int, PriceStartDate timestamp_ntz, EconomicThresholdPrice double"
)
CANDIDATE_SCHEMA = (
    "sheet_id long, row_id long, column_id long, InternalName string, GlobalPlantcode string, "
    "Subplant int, PriceStartDate timestamp_ntz, EconomicThresholdPrice double"
)


def test_header_dates(spark):
    titles = ["Effective 1-5-2025", "01.05.25", "2/30/24", "Before 12/16/24", "Notes", "1/1/68", "13/1/24 or 1/2/24"]
    df = spark.createDataFrame([(t,) for t in titles], "title string")
    got = {r["title"]: r["label"] for r in dates.with_header_date_label(df, "title", "label").collect()}
    assert got["Effective 1-5-2025"] == "1/5/25"
    assert got["01.05.25"] == "01/05/25"
    assert got["2/30/24"] is None
    assert got["Before 12/16/24"] == "12/16/24"
    assert got["Notes"] is None
    assert got["1/1/68"] == "1/1/68"
    # only the first match of a pattern is tried
    assert got["13/1/24 or 1/2/24"] is None


def test_date_label_century(spark):
    df = spark.createDataFrame([("1/1/68",), ("1/1/69",), ("2/30/24",), ("01/05/25",)], "label string")
    got = {r["label"]: r["d"] for r in df.select("label", dates.parse_date_label(F.col("label")).alias("d")).collect()}
    assert got["1/1/68"] == datetime(2068, 1, 1)
    assert got["1/1/69"] == datetime(1969, 1, 1)
    assert got["2/30/24"] is None
    assert got["01/05/25"] == datetime(2025, 1, 5)


def _sync(spark, history_rows, candidate_rows):
    history = spark.createDataFrame(history_rows, HISTORY_SCHEMA)
    candidates = spark.createDataFrame(candidate_rows, CANDIDATE_SCHEMA)
    new_keys = ops.new_price_keys(candidates, history)
    changed = ops.changed_prices(new_keys, ops.latest_price_per_series(history))
    return ops.enrich_from_history(changed, history)


def _cand(i, plant, sub, date, price):
    return (1, i, 100 + i, "Plant", plant, sub, date, price)


def test_tolerance_and_unseen_series(spark):
    hist = [("E1", "P", "G1", "C", 1, datetime(2024, 1, 1), 10.0)]
    cands = [
        _cand(1, "G1", 1, datetime(2024, 2, 1), 10.0005),
        _cand(2, "G1", 1, datetime(2024, 3, 1), 10.002),
        _cand(3, "G9", 1, datetime(2024, 3, 1), 5.0),
    ]
    got = sorted((r["GlobalPlantcode"], r["EconomicThresholdPrice"], r["ElementCode"]) for r in _sync(spark, hist, cands).collect())
    assert got == [("G1", 10.002, "E1"), ("G9", 5.0, None)]


def test_rerun_can_add_rows(spark):
    # History Jan=10; sheet Jan=11, Feb=10, Mar=12: run 1 adds Mar, run 2 adds Feb, Jan never changes.
    hist = [("E1", "P", "G1", "C", 1, datetime(2024, 1, 1), 10.0)]
    cands = [
        _cand(1, "G1", 1, datetime(2024, 1, 1), 11.0),
        _cand(2, "G1", 1, datetime(2024, 2, 1), 10.0),
        _cand(3, "G1", 1, datetime(2024, 3, 1), 12.0),
    ]
    first = _sync(spark, hist, cands).collect()
    assert [r["PriceStartDate"].month for r in first] == [3]
    hist2 = hist + [tuple(r) for r in first]
    second = _sync(spark, hist2, cands).collect()
    assert [r["PriceStartDate"].month for r in second] == [2]


def test_null_keys_and_null_dates(spark):
    hist = [
        ("E1", "P", "G1", "C", 1, None, 20.0),
        ("E1", "P", "G1", "C", 1, datetime(2024, 5, 1), 10.0),
        ("E1", "P", "G1", "C", 1, datetime(2024, 6, 1), None),
    ]
    latest = ops.latest_price_per_series(spark.createDataFrame(hist, HISTORY_SCHEMA)).first()
    assert latest["latest_price"] == 20.0
    assert latest["latest_date"] == datetime(2024, 6, 1)
    assert latest["rows"] == 3
    cands = [_cand(1, "G1", 1, None, 25.0), _cand(2, "G1", 1, datetime(2024, 7, 1), 20.0005)]
    got = _sync(spark, hist, cands).collect()
    assert got == []


def test_two_attribute_tuples_duplicate_rows(spark):
    hist = [
        ("E1", "Plant A", "G1", "C", 1, datetime(2024, 1, 1), 10.0),
        ("E2", "Plant A2", "G1", "C", 1, datetime(2024, 1, 1), 10.0),
    ]
    got = _sync(spark, hist, [_cand(1, "G1", 1, datetime(2024, 2, 1), 11.0)]).collect()
    assert sorted(r["ElementCode"] for r in got) == ["E1", "E2"]


def test_empty_history_passes_all(spark):
    got = _sync(spark, [], [_cand(1, "G1", 1, datetime(2024, 2, 1), 11.0), _cand(1, "G1", 1, datetime(2024, 2, 1), 11.0)])
    assert got.count() == 2
    assert got.columns == list(ops.HISTORY_COLUMNS)


def test_bad_subplant_fails_the_run(spark, data_dir):
    from plantkit.functions.text import truncated_int

    df = spark.createDataFrame([("1.9",), ("2.0",), ("x",)], "s string")
    with pytest.raises(Exception):
        df.select(truncated_int(F.col("s"), "bad subplant")).collect()
    ok = df.where(F.col("s") != "x").select(truncated_int(F.col("s"), "bad subplant").alias("v")).collect()
    assert sorted(r["v"] for r in ok) == [1, 2]


def test_price_sync_end_to_end_counts(spark, data_dir):
    from plantkit.plans import prices

    base = f"{data_dir}/sf0.01"
    candidates = prices.price_candidates(spark, base).count()
    new_keys = prices.new_price_keys(spark, base).count()
    changed = prices.changed_prices(spark, base).count()
    synced = prices.price_sync(spark, base)
    assert synced.columns == list(ops.HISTORY_COLUMNS)
    assert candidates >= new_keys >= changed
    history = prices._history(spark, base).count()
    assert prices.updated_price_history(spark, base).count() == history + synced.count()


def test_equal_dated_titles_keep_their_own_cells(spark):
    """Two columns with one title, and a third with the same date, each give their own price."""
    catalog = spark.createDataFrame([(1, "Economic Thresholds - North", 0)], "sheet_id long, sheet_name string, list_pos int")
    titles = [(10, "Plant Code", 0), (11, "Subplant", 1), (12, "1/5/25", 2), (13, "1/5/25", 3), (14, "Effective 1-5-2025", 4)]
    columns = spark.createDataFrame([(1, c, t, None, i) for c, t, i in titles], "sheet_id long, column_id long, title string, col_type string, col_index int")
    cells = [(10, "G1"), (11, "2"), (12, "7.5"), (14, "n/a")]
    rows = spark.createDataFrame([(1, 5, [{"columnId": c, "value": v} for c, v in cells])], "sheet_id long, row_id long, cells array<struct<columnId: long, value: string>>")
    got = {r["column_id"]: r["price_text"] for r in ops.unpivot_dated(catalog, columns, rows).collect()}
    assert got == {12: "7.5", 13: None, 14: "n/a"}
    assert [(r["column_id"], r["Subplant"], r["EconomicThresholdPrice"]) for r in ops.price_candidates(catalog, columns, rows).collect()] == [(12, 2, 7.5)]
