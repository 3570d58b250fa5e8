"""Batch positions at size, raw landings, CSV snapshots and claims tracked without a row id."""

import os
from datetime import datetime

import pytest

from plantkit.operators import tracker as tr
from plantkit.plans import claims


def test_batches_are_full_when_the_plan_spans_many_ranges(spark, scratch_dir):
    spark.range(200_000).selectExpr(
        "cast(id as string) claim_id", "id * 7 % 200003 record_id", "'query' source",
        "if(id % 3 = 0, 'update', 'add') operation", "id sheet_row_id",
    ).repartition(7).write.parquet(f"{scratch_dir}/plan")
    tr.assign_batches(spark.read.parquet(f"{scratch_dir}/plan")).write.parquet(f"{scratch_dir}/batches")
    got = spark.read.parquet(f"{scratch_dir}/batches").toPandas()
    assert len(got) == 200_000
    for _, rows in got.groupby("operation"):
        rows = rows.sort_values("record_id")
        assert list(rows["position"]) == list(range(len(rows)))
        assert (rows.groupby("batch_id").size().iloc[:-1] == 100).all()


def test_both_landings_of_a_day_stay(spark, data_dir, scratch_dir):
    base, out = os.path.join(data_dir, "sf0.001"), f"{scratch_dir}/raw"
    morning, noon = datetime(2025, 1, 5, 7), datetime(2025, 1, 5, 13)
    first = claims.land_raw_records(spark, base, morning, out).count()
    claims.land_raw_records(spark, base, noon, out)
    assert claims.land_raw_records(spark, base, noon, out).count() == first
    stored = spark.read.parquet(out).groupBy("landed_at").count().selectExpr("cast(landed_at as string) t", "count").collect()
    assert sorted(map(tuple, stored)) == [("2025-01-05 07:00:00", first), ("2025-01-05 13:00:00", first)]


def test_claim_tracked_without_row_id_is_updated(spark):
    active = spark.createDataFrame([("1", 1, "query"), ("2", 2, "query")], "claim_id string, record_id long, source string")
    keys = spark.createDataFrame([("tracker", "1", None, 1)], "sheet_type string, claim_id string, row_id long, copies long")
    assert {r["claim_id"]: r["operation"] for r in tr.plan_upsert(active, keys).collect()} == {"1": "update", "2": "add"}


def test_missing_key_pair_fails(spark):
    empty = spark.createDataFrame([], "pair_no int, qb_field string, ss_field string")
    with pytest.raises(Exception, match="field mapping"):
        tr.key_title(empty).collect()
