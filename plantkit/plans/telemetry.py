"""Telemetry jobs: ten-minute time-weighted summaries per sensor tag, stored by month.

Two paths fill the monthly table: rolling up raw historian samples, or storing
summaries the historian already computed (flattened from its JSON replies).
"""

from __future__ import annotations

import logging
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from plantkit.operators import timeseries as ts
from plantkit.session import fresh_path, use_utc
from plantkit.sources import stage
from plantkit.sources import summaries as sm
from plantkit.sources.tables import read_table

log = logging.getLogger(__name__)

# The rollup window: July to September 2024, UTC.
ROLLUP_START = datetime(2024, 7, 1, tzinfo=timezone.utc)
ROLLUP_END = datetime(2024, 10, 1, tzinfo=timezone.utc)
ROLLUP_MONTHS = [(2024, 7), (2024, 8), (2024, 9)]
BUCKET_MINUTES = 10
TAG_CHUNK = 9

OUTPUT_COLUMNS = ("tag", "Timestamp", "Average", "Maximum", "Minimum", "year", "month")


def _readings(spark: SparkSession, base: str) -> DataFrame:
    use_utc(spark)
    return read_table(spark, base, "sensor_readings")


def time_weighted_summary(
    spark: SparkSession, base: str, start: datetime = ROLLUP_START, end: datetime = ROLLUP_END, every_minutes: int = BUCKET_MINUTES
) -> DataFrame:
    return ts.time_weighted_summary(_readings(spark, base), start, end, every_minutes)


def resolve_tags(spark: SparkSession, base: str) -> DataFrame:
    return ts.resolve_tags(_readings(spark, base), read_table(spark, base, "point_catalog"))


def tag_coverage(spark: SparkSession, base: str) -> DataFrame:
    return ts.tag_coverage(_readings(spark, base), read_table(spark, base, "point_catalog"))


def summary_coverage(spark: SparkSession, base: str, months: list[tuple[int, int]] = ROLLUP_MONTHS) -> DataFrame:
    """Which days of which tags lack historian summaries."""
    responses = _responses(spark, base)
    return ts.summary_coverage(resolve_tags(spark, base), months, responses, sm.flatten_summaries(responses))


def extraction_grid(spark: SparkSession, base: str, months: list[tuple[int, int]] = ROLLUP_MONTHS, chunk: int = TAG_CHUNK) -> DataFrame:
    return ts.extraction_grid(resolve_tags(spark, base), months, chunk)


def monthly_rows(summary: DataFrame) -> DataFrame:
    """Time-weighted summaries in the monthly table's shape."""
    out = summary.select(
        "tag",
        F.col("bucket_start").alias("Timestamp"),
        F.col("average").alias("Average"),
        F.col("minimum").alias("Minimum"),
        F.col("maximum").alias("Maximum"),
    )
    return ts.with_year_month(out)


def rollup(
    readings: DataFrame, catalog: DataFrame, start: datetime, end: datetime, every_minutes: int, carried: DataFrame | None = None
) -> DataFrame:
    """Summaries of the resolved tags in the monthly table's shape.

    Tags missing from the point catalog are removed before the heavy work.
    """
    tags = catalog.select("tag")
    wanted = readings.join(tags, "tag", "left_semi")
    held = carried.join(tags, "tag", "left_semi") if carried is not None else None
    return monthly_rows(ts.time_weighted_summary(wanted, start, end, every_minutes, held))


def telemetry_rollup(
    spark: SparkSession, base: str, start: datetime = ROLLUP_START, end: datetime = ROLLUP_END, every_minutes: int = BUCKET_MINUTES
) -> DataFrame:
    """Run the rollup into a new monthly table and return its rows."""
    path = fresh_path(spark, "telemetry_rollup")
    run_telemetry_rollup(spark, base, path, start, end, every_minutes)
    return spark.read.parquet(path).select("tag", "Timestamp", "Average", "Minimum", "Maximum", "year", "month")


def run_telemetry_rollup(
    spark: SparkSession,
    base: str,
    out_dir: str,
    start: datetime = ROLLUP_START,
    end: datetime = ROLLUP_END,
    every_minutes: int = BUCKET_MINUTES,
    carried: DataFrame | None = None,
) -> dict[str, int]:
    """Write the rollup by year and month, replacing only months with data; report tag counts.

    ``carried``: the value of each tag at the start, such as ``carried_values`` of the readings
    stream gives; with it the rollup doesn't read the samples before the start.
    """
    readings = _readings(spark, base)
    catalog = read_table(spark, base, "point_catalog")
    stage.write_monthly(rollup(readings, catalog, start, end, every_minutes, carried), out_dir)
    coverage = ts.tag_coverage(readings, catalog).agg(
        F.count(F.lit(1)).alias("requested"), F.count_if("resolved").alias("resolved")
    ).first()
    tags = {**coverage.asDict(), "failed": coverage["requested"] - coverage["resolved"]}
    log.info("telemetry rollup, tags: %s", tags)
    return tags


def _responses(spark: SparkSession, base: str) -> DataFrame:
    use_utc(spark)
    return read_table(spark, base, "summary_responses")


def flatten_summaries(spark: SparkSession, base: str) -> DataFrame:
    return sm.flatten_summaries(_responses(spark, base)).select(
        "response_id", "tag", "item_index", "type", "Timestamp", "value", "raw_value"
    )


def to_utc(spark: SparkSession, base: str) -> DataFrame:
    flat = sm.flatten_summaries(_responses(spark, base))
    return flat.select("ts_text", "Timestamp").where(F.col("ts_text").isNotNull()).distinct().withColumnRenamed(
        "Timestamp", "ts"
    )


def pivot_summaries(spark: SparkSession, base: str) -> DataFrame:
    return sm.pivot_summaries(sm.flatten_summaries(_responses(spark, base)))


def telemetry_from_summaries(spark: SparkSession, base: str, out_dir: str | None = None) -> DataFrame:
    """Historian summaries stored by month (written, then read back)."""
    table = ts.with_year_month(pivot_summaries(spark, base))
    path = out_dir or fresh_path(spark, "telemetry_from_summaries")
    stage.write_monthly(table, path)
    return spark.read.parquet(path).select("tag", "Timestamp", "Average", "Minimum", "Maximum", "year", "month")


def sensor_gaps(spark: SparkSession, base: str, longest_minutes: int = 60) -> DataFrame:
    """When sensors fell silent for over an hour, so that summaries only repeat their last value."""
    return ts.sensor_gaps(_readings(spark, base), longest_minutes)
