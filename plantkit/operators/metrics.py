"""Run reports: one-row summaries and table profiles."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SUMMARY_COLUMNS = (
    "total_qb_claims",
    "total_archived_claims",
    "claims_processed_for_update",
    "claims_processed_for_add",
    "successful_updates",
    "failed_updates",
    "successful_additions",
    "failed_additions",
    "total_subtasks_added",
    "parents_with_subtasks",
    "update_batches_processed",
    "add_batches_processed",
)


def sync_summary(
    lookup: DataFrame, deduped: DataFrame, batched: DataFrame, outcomes: DataFrame, subtasks: DataFrame, parents: DataFrame
) -> DataFrame:
    """One row of totals for a claim sync; every count is 0 when its input is empty."""
    op, st = F.col("operation"), F.col("status")
    parts = [
        lookup.agg(F.count_if(F.col("status") == "found").alias("total_qb_claims")),
        deduped.agg(F.count_if(F.col("sheet_type") == "archive").alias("total_archived_claims")),
        batched.agg(
            F.count_if(op == "update").alias("claims_processed_for_update"),
            F.count_if(op == "add").alias("claims_processed_for_add"),
            F.count_distinct(F.when(op == "update", F.col("batch_id"))).alias("update_batches_processed"),
            F.count_distinct(F.when(op == "add", F.col("batch_id"))).alias("add_batches_processed"),
        ),
        outcomes.agg(
            F.count_if((op == "update") & (st == "success")).alias("successful_updates"),
            F.count_if((op == "update") & (st == "failed")).alias("failed_updates"),
            F.count_if((op == "add") & (st == "success")).alias("successful_additions"),
            F.count_if((op == "add") & (st == "failed")).alias("failed_additions"),
        ),
        subtasks.join(parents.select("claim_id"), "claim_id", "left_semi").agg(
            F.coalesce(F.sum("subtasks_added"), F.lit(0)).alias("total_subtasks_added"),
            F.count_if(F.col("subtasks_added") > 0).alias("parents_with_subtasks"),
        ),
    ]
    row = reduce(lambda a, b: a.crossJoin(F.broadcast(b)), parts)
    return row.select(*[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c) for c in SUMMARY_COLUMNS])


def table_profile(tables: dict[str, DataFrame]) -> DataFrame:
    """Row count, column count and column names of each table (one row per table)."""
    rows = [
        df.agg(F.count(F.lit(1)).alias("row_count")).select(
            F.lit(name).alias("table_name"),
            "row_count",
            F.lit(len(df.columns)).cast("int").alias("column_count"),
            F.lit(",".join(df.columns)).alias("column_names"),
        )
        for name, df in tables.items()
    ]
    return reduce(DataFrame.unionByName, rows)
