"""Alerts of insurance claims from the stream of fetched outage records.

A record's alert shows its earliest qualifying fetch, and whether its newest fetch still qualifies.
Both are kept in one row per record of a state table, so fetches may come late, repeated and in any
order, and a batch that is repeated after a stop changes nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from plantkit.operators.claims import ClaimRules, judge_fetches
from plantkit.sources.state_table import StateTable
from plantkit.streaming.outage_state import record_stream

ALERT = "alert struct<qualified_at: timestamp, technology: string, downtime_hours: double, cost: double>"
ALERT_SCHEMA = f"record_id bigint, {ALERT}, fetched_at timestamp, still_qualifies boolean"


def alert_table(spark: SparkSession, table_dir: str) -> StateTable:
    return StateTable(spark, table_dir, ALERT_SCHEMA, "record_id")


def merge_alerts(rows: DataFrame) -> DataFrame:
    """One row per record from stored and new ones."""
    return rows.groupBy("record_id").agg(
        F.min_by("alert", "alert.qualified_at").alias("alert"),
        F.max("fetched_at").alias("fetched_at"),
        F.max_by("still_qualifies", "fetched_at").alias("still_qualifies"),
    )


def run_claim_alerts(
    spark: SparkSession,
    source: str,
    record_fields: DataFrame,
    table_dir: str,
    checkpoint_dir: str,
    base_path: str | None = None,
    files_per_batch: int | None = None,
    claim_rules: ClaimRules = ClaimRules(),
    available_now: bool = True,
) -> StreamingQuery:
    """Start (or resume from ``checkpoint_dir``) the stream that maintains the alerts."""

    def merge(batch: DataFrame, epoch_id: int) -> None:
        judged = judge_fetches(batch, record_fields, claim_rules)
        alert = F.struct(F.col("fetched_at").alias("qualified_at"), "technology", "downtime_hours", "cost")
        rows = judged.select(
            "record_id", F.when(F.col("qualifies"), alert).alias("alert"), "fetched_at", F.col("qualifies").alias("still_qualifies")
        )
        alert_table(batch.sparkSession, table_dir).merge(rows, epoch_id, merge_alerts)

    writer = (
        record_stream(spark, source, base_path, files_per_batch)
        .writeStream.foreachBatch(merge)
        .option("checkpointLocation", checkpoint_dir)
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def read_alerts(spark: SparkSession, table_dir: str) -> DataFrame:
    """The records with a qualifying fetch, as of the last merged batch."""
    return (
        alert_table(spark, table_dir).read().where(F.col("alert").isNotNull()).select("record_id", "alert.*", "still_qualifies")
    )
