"""Input tables, read from a folder holding one Parquet dataset per table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

# The operational tables the jobs read.
INPUT_TABLES = (
    "sensor_readings",
    "point_catalog",
    "summary_responses",
    "outage_records",
    "record_fields",
    "field_map",
    "manual_claims",
    "sheet_catalog",
    "sheet_columns",
    "sheet_rows",
    "price_history",
    "write_replies",
)


def table_path(base: str, name: str) -> str:
    return f"{base.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base: str, name: str) -> DataFrame:
    """Read one input table; Parquet gives pushdown of filters and column pruning."""
    return spark.read.parquet(table_path(base, name))
