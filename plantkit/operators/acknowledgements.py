"""The sheet service's replies to row writes, as one acknowledgement per claim sent."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from plantkit.functions.values import is_json_object

RESULT_SCHEMA = "array<struct<id: bigint, cells: array<struct<value: string>>>>"


def sheet_acknowledgements(replies: DataFrame) -> DataFrame:
    """One row per reply and distinct claim id sent in it, every attempt kept.

    A written row is found by the cell that holds the claim id, never by its position; of several
    such rows the last with an id counts. Claims are matched inside the reply, whose size the
    service bounds, so no reply is shuffled.
    """
    body = F.try_parse_json("body")
    accepted = F.coalesce(
        is_json_object(body) & (F.try_variant_get(body, "$.message", "string") == "SUCCESS"), F.lit(False)
    )
    written = F.filter(F.try_variant_get(body, "$.result", RESULT_SCHEMA), lambda row: row["id"].isNotNull())
    read = replies.select(
        "reply_id",
        "operation",
        F.col("batch_id").cast("bigint").alias("batch_id"),
        "attempt",
        "received_at",
        F.array_distinct(F.filter("claim_ids", lambda claim: claim.isNotNull())).alias("claims"),
        F.when(accepted, "success").otherwise("failed").alias("status"),
        F.when(~accepted, F.try_variant_get(body, "$.result.message", "string")).alias("error"),
        F.when(
            accepted,
            F.transform(
                written,
                lambda row: F.struct(
                    row["id"].alias("id"), F.transform(row["cells"], lambda cell: cell["value"]).alias("texts")
                ),
            ),
        ).alias("written"),
    )

    def outcome(claim: Column) -> Column:
        rows = F.filter("written", lambda row: F.array_contains(row["texts"], claim))
        return F.struct(claim.alias("claim_id"), F.try_element_at(rows, F.lit(-1))["id"].alias("sheet_row_id"))

    return read.select(
        "reply_id", "operation", "batch_id", "attempt", "received_at", "status", "error",
        F.inline(F.transform("claims", outcome)),
    ).select(
        "reply_id", "claim_id", "operation", "batch_id", "attempt", "received_at", "status", "error", "sheet_row_id"
    )


def latest_acknowledgements(acks: DataFrame) -> DataFrame:
    """The last acknowledgement of each claim and operation, whether it succeeded or not."""
    return (
        acks.groupBy("claim_id", "operation")
        .agg(
            F.max_by(
                F.struct("batch_id", "status", "error", "sheet_row_id"), F.struct("received_at", "reply_id")
            ).alias("ack")
        )
        .select("claim_id", "operation", "ack.*")
    )
