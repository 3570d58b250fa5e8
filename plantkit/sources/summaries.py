"""Historian summary replies: JSON keyed by tag, each with a status and summary items."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from plantkit.functions.dates import iso_to_utc
from plantkit.functions.values import is_json_number, is_json_string, member

RAW_MAP = "map<string, string>"
ENTRY_SCHEMA = "struct<Status: string, Content: struct<Items: array<string>>>"
OK_STATUS = 200


def flatten_summaries(responses: DataFrame) -> DataFrame:
    """One row per tag, item, type and timestamp of the successful tags of each reply.

    An item is kept when it has ``Type`` and ``Value`` and its ``Value`` has
    ``Timestamp`` and ``Value`` (an explicit null counts as present). Raw JSON
    text is kept as written (``from_json`` to strings), and VARIANT tells numbers,
    strings and objects apart.
    """
    tags = responses.select(
        "response_id", "requested_at", F.explode(F.from_json("body", RAW_MAP)).alias("tag", "entry_text")
    )
    entries = tags.select(
        "response_id", "requested_at", "tag", F.from_json("entry_text", ENTRY_SCHEMA).alias("entry")
    ).where(
        (F.col("entry.Status").try_cast("int") == OK_STATUS) & F.col("entry.Content.Items").isNotNull()
    )
    items = entries.select(
        "response_id",
        "requested_at",
        "tag",
        F.posexplode("entry.Content.Items").alias("item_index", "item_text"),
    ).select(
        "response_id",
        "requested_at",
        "tag",
        "item_index",
        F.from_json("item_text", RAW_MAP).alias("item"),
    ).withColumn("value_obj", F.from_json(F.col("item")["Value"], RAW_MAP))
    kept = items.where(
        F.map_contains_key("item", "Type")
        & F.map_contains_key("item", "Value")
        & F.coalesce(F.map_contains_key("value_obj", "Timestamp"), F.lit(False))
        & F.coalesce(F.map_contains_key("value_obj", "Value"), F.lit(False))
    )
    typed = member(F.try_parse_json(F.col("item")["Value"]), "$.Value")
    is_null = F.coalesce(F.is_variant_null(typed), F.lit(True))
    return kept.select(
        "response_id",
        "requested_at",
        "tag",
        F.col("item_index").cast("int"),
        F.col("item")["Type"].alias("type"),
        F.col("value_obj")["Timestamp"].alias("ts_text"),
        F.when(is_json_number(typed), F.try_variant_get(typed, "$", "double")).alias("value"),
        F.when(is_null | is_json_number(typed), F.lit(None).cast("string"))
        .when(is_json_string(typed), F.to_json(typed))
        .otherwise(F.col("value_obj")["Value"])
        .alias("raw_value"),
    ).withColumn("Timestamp", iso_to_utc(F.col("ts_text")))


def pivot_summaries(flat: DataFrame) -> DataFrame:
    """One row per (tag, Timestamp) with Average, Minimum and Maximum.

    Across replies the latest request (then greatest reply id) wins per type; a
    type repeated for one timestamp within one reply fails the run. Both groupings use one
    shuffle, by tag and time.
    """
    per_reply = flat.repartition("tag", "Timestamp").groupBy("tag", "Timestamp", "type", "response_id").agg(
        F.count(F.lit(1)).alias("n"), F.first("value").alias("value"), F.max("requested_at").alias("requested_at")
    )
    checked = per_reply.withColumn(
        "value",
        F.when(F.col("n") == 1, F.col("value")).otherwise(
            F.raise_error(F.concat(F.lit("repeated summary item in reply "), F.col("response_id").cast("string")))
        ),
    )
    order = F.struct("requested_at", "response_id")
    aggs = []
    for kind in ("Average", "Minimum", "Maximum"):
        is_kind = F.col("type") == kind
        aggs.append(F.max_by(F.when(is_kind, F.col("value")), F.when(is_kind, order)).alias(kind))
    return checked.groupBy("tag", "Timestamp").agg(*aggs)
