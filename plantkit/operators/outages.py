"""Outage records over time: what changed between fetches, and what the sensors showed meanwhile."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from plantkit.functions.fields import MULTIPLE_UNITS, PLANT_NAME, UNIT_NUMBER, fill_missing
from plantkit.functions.values import as_number, as_text
from plantkit.operators.claims import END_DATE, START_DATE, record_values
from plantkit.operators.timeseries import epoch_micros, held_values
from plantkit.sources.records import written_values

DAY_MINUTES = 24 * 60
DAY_MICROS = DAY_MINUTES * 60_000_000
HOUR_MICROS = 60 * 60_000_000


def change_history(records: DataFrame, record_fields: DataFrame) -> DataFrame:
    """One row per record, fetch and field whose value differs from the fetch before.

    Values compare as text, numbers as written; a missing key, a missing value and JSON null are
    all null. Equal fetches count once, and a record fetched once has no changes.
    """
    fetches = records.select("record_id", "fetched_at", "fields").dropDuplicates(["record_id", "fetched_at"])
    in_time = Window.partitionBy("record_id").orderBy("fetched_at")
    pairs = fetches.select(
        "record_id",
        "fetched_at",
        F.lag("fetched_at").over(in_time).alias("previous_fetched_at"),
        F.lag("fields").over(in_time).alias("old_fields"),
        F.col("fields").alias("new_fields"),
    ).where(F.col("previous_fetched_at").isNotNull() & ~F.col("old_fields").eqNullSafe(F.col("new_fields")))
    no_fields = F.create_map().cast("map<string, string>")
    parsed = pairs.select(
        "record_id",
        "fetched_at",
        "previous_fetched_at",
        F.coalesce(written_values(F.col("old_fields")), no_fields).alias("old"),
        F.coalesce(written_values(F.col("new_fields")), no_fields).alias("new"),
    )
    values = parsed.select(
        "record_id",
        "fetched_at",
        "previous_fetched_at",
        "old",
        "new",
        F.explode(F.array_union(F.map_keys("old"), F.map_keys("new"))).alias("field_id"),
    ).select(
        "record_id",
        "fetched_at",
        "field_id",
        "previous_fetched_at",
        F.try_element_at("old", F.col("field_id")).alias("old_value"),
        F.try_element_at("new", F.col("field_id")).alias("new_value"),
    )
    labels = record_fields.select(F.col("field_id").cast("string").alias("field_id"), "label")
    return (
        values.where(~F.col("old_value").eqNullSafe(F.col("new_value")))
        .join(labels, "field_id", "left")
        .select("record_id", "fetched_at", "field_id", "label", "previous_fetched_at", "old_value", "new_value")
    )


def outage_spans(records: DataFrame, record_fields: DataFrame, start: datetime, end: datetime) -> DataFrame:
    """Each record's outage in microseconds, cut to [start, end); one without a numeric end still runs."""
    current = record_values(records, record_fields, {"plant": PLANT_NAME, "began": START_DATE, "ended": END_DATE})
    began, ended = (F.floor(as_number(F.col(c)) * 1000).cast("bigint") for c in ("began", "ended"))
    start_us, end_us = F.lit(epoch_micros(start)), F.lit(epoch_micros(end))
    return current.select(
        "record_id",
        F.try_variant_get("plant", "$", "string").alias("plant_name"),
        F.when(began.isNotNull(), F.greatest(began, start_us)).alias("from_us"),
        F.least(F.coalesce(ended, end_us), end_us).alias("to_us"),
    ).where(F.col("from_us") < F.col("to_us"))


def outage_telemetry(
    spans: DataFrame, history: DataFrame, catalog: DataFrame, readings: DataFrame, start: datetime, end: datetime
) -> DataFrame:
    """Time-weighted average, minimum and maximum of each of the plant's tags during each outage.

    Days that an outage covers whole are read from one row per tag and day; only its first and
    last day meet the single values. ``start`` is a UTC midnight.
    """
    start_us = epoch_micros(start)
    plants = history.select(F.col("PlantName").alias("plant_name"), F.col("GlobalPlantcode").alias("plant_code")).distinct()
    plant_tags = plants.join(catalog.select("plant_code", "tag"), "plant_code").select("plant_name", "tag").distinct()
    tagged = spans.join(plant_tags, "plant_name").select("record_id", "tag", "from_us", "to_us")

    def day_of(us):
        return F.floor((us - start_us) / DAY_MICROS).cast("bigint")

    day_from = F.lit(start_us) + F.col("day") * DAY_MICROS
    days = tagged.select(
        "*", F.explode(F.sequence(day_of(F.col("from_us")), day_of(F.col("to_us") - 1))).alias("day")
    ).withColumn("whole", (F.col("from_us") <= day_from) & (F.col("to_us") >= day_from + DAY_MICROS))

    wanted = readings.join(plant_tags.select("tag").distinct(), "tag", "left_semi")
    held = held_values(wanted, start, end, DAY_MINUTES).withColumnRenamed("k", "day")
    width = F.col("b") - F.col("a")
    sampled = F.count_if(F.col("t_us") == F.col("a"))
    sums = (
        F.sum(F.col("value") * width).alias("vw"),
        F.sum(width).alias("w"),
        F.min("value").alias("lo"),
        F.max("value").alias("hi"),
        sampled.alias("n"),
    )
    keys = ("record_id", "tag", "from_us", "to_us")
    whole = days.where("whole").join(held.groupBy("tag", "day").agg(*sums), ["tag", "day"]).drop("day", "whole")
    edges = (
        days.where(~F.col("whole"))
        .join(held, ["tag", "day"])
        .withColumns({"a": F.greatest("a", "from_us"), "b": F.least("b", "to_us")})
        .where(F.col("a") < F.col("b"))
        .groupBy(*keys)
        .agg(*sums)
    )
    total = whole.unionByName(edges).groupBy(*keys).agg(
        F.sum("vw").alias("vw"), F.sum("w").alias("w"), F.min("lo").alias("minimum"), F.max("hi").alias("maximum"),
        F.sum("n").alias("samples"),
    )
    return total.select(
        "record_id",
        "tag",
        F.timestamp_micros("from_us").alias("outage_start"),
        F.timestamp_micros("to_us").alias("outage_end"),
        "samples",
        F.least(F.greatest(F.col("vw") / F.col("w"), "minimum"), "maximum").alias("average"),
        "minimum",
        "maximum",
    )


def outage_energy(
    spans: DataFrame, history: DataFrame, catalog: DataFrame, readings: DataFrame, start: datetime, end: datetime, days_before: int = 7
) -> DataFrame:
    """Energy by the plant's power sensors during each outage, and by their average of the days before.

    Sensors in kW with an average in both periods count; an outage without any, or without days
    before it since ``start``, gives no row.
    """
    earlier = spans.select(
        "record_id",
        "plant_name",
        F.greatest(F.col("from_us") - days_before * DAY_MICROS, F.lit(epoch_micros(start))).alias("from_us"),
        F.col("from_us").alias("to_us"),
    ).where("from_us < to_us")
    averages = outage_telemetry(spans.unionByName(earlier), history, catalog.where(F.col("uom") == "kW"), readings, start, end)
    # A tag with both periods has two rows, the earlier one first.
    both = (
        averages.groupBy("record_id", "tag")
        .agg(
            F.count(F.lit(1)).alias("periods"),
            F.max("outage_start").alias("outage_start"),
            F.max("outage_end").alias("outage_end"),
            F.min_by("average", "outage_start").alias("before"),
            F.max_by("average", "outage_start").alias("during"),
        )
        .where("periods = 2")
    )
    hours = (F.unix_micros("outage_end") - F.unix_micros("outage_start")) / HOUR_MICROS
    return (
        both.groupBy("record_id", "outage_start", "outage_end")
        .agg(F.count(F.lit(1)).alias("tags"), F.sum("before").alias("before"), F.sum("during").alias("during"))
        .withColumn("hours", hours)
        .select(
            "record_id",
            "outage_start",
            "outage_end",
            "tags",
            "hours",
            (F.col("before") * F.col("hours") / 1000).alias("earlier_mwh"),
            (F.col("during") * F.col("hours") / 1000).alias("outage_mwh"),
        )
    )


def unit_downtime(records: DataFrame, record_fields: DataFrame) -> DataFrame:
    """Hours per unit and UTC month in which at least one of its outages ran, up to the last fetch.

    Outages that begin at the same time, or before the month, are merged before they are shuffled.
    """
    wanted = {"plant": PLANT_NAME, "unit": UNIT_NUMBER, "began": START_DATE, "ended": END_DATE}
    began, ended = (F.floor(as_number(F.col(c)) * 1000).cast("bigint") for c in ("began", "ended"))
    fetched = records.agg(F.unix_micros(F.max("fetched_at")).alias("now_us"))
    spans = (
        record_values(records, record_fields, wanted)
        .crossJoin(F.broadcast(fetched))
        .select(
            fill_missing(as_text(F.col("plant"))).alias("plant_name"),
            fill_missing(as_text(F.col("unit")), MULTIPLE_UNITS).alias("unit_number"),
            began.alias("from_us"),
            F.least(F.coalesce(ended, "now_us"), "now_us").alias("to_us"),
        )
        .where("from_us < to_us")
    )
    month_of = {us: F.date_trunc("month", F.timestamp_micros(us)) for us in ("from_us", "last_us")}
    months = F.sequence(month_of["from_us"], month_of["last_us"], F.expr("INTERVAL 1 MONTH"))
    opens, closes = F.unix_micros("opens"), F.unix_micros(F.col("opens") + F.expr("INTERVAL 1 MONTH"))
    unit_month = ("plant_name", "unit_number", "opens")
    pieces = (
        spans.withColumn("last_us", F.col("to_us") - 1)
        .select("*", F.explode(months).alias("opens"))
        .select(*unit_month, F.greatest("from_us", opens).alias("from_us"), F.least("to_us", closes).alias("to_us"))
        .groupBy(*unit_month, "from_us")
        .agg(F.max("to_us").alias("to_us"), F.count(F.lit(1)).alias("outages"))
    )
    before = Window.partitionBy(*unit_month).orderBy("from_us").rowsBetween(Window.unboundedPreceding, -1)
    covered = F.coalesce(F.max("to_us").over(before), "from_us")
    return (
        pieces.withColumn("new_us", F.greatest(F.lit(0), F.col("to_us") - F.greatest(covered, "from_us")))
        .groupBy(*unit_month)
        .agg(F.sum("outages").alias("outages"), (F.sum("new_us") / HOUR_MICROS).alias("down_hours"))
        .select("plant_name", "unit_number", F.year("opens").alias("year"), F.month("opens").alias("month"), "outages", "down_hours")
    )
