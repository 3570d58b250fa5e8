"""Input profiles: row count, column count and column names of every input table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from plantkit.operators.metrics import table_profile as profile_tables
from plantkit.sources.tables import INPUT_TABLES, read_table


def table_profile(spark: SparkSession, base: str) -> DataFrame:
    return profile_tables({name: read_table(spark, base, name) for name in INPUT_TABLES})
