"""Ten-minute telemetry summaries kept current from the readings stream.

Four tables lie below the output folder. ``samples`` holds what has landed, by day. ``sums`` holds
one row per tag and ten-minute bucket with samples, and ``last`` each tag's last sample of a day;
both depend on the samples of their own day alone. ``rollup`` holds the summaries by month.

A micro-batch lands its samples and rereads only the days that they fall on. Then it rewrites the
months that the change reaches: from the day of the sample to the tag's next one, as a value holds
until then. These come from ``sums``, and the values carried into them from ``last``, so late
samples revise earlier buckets without a look at the history. Every step writes whole partitions
that follow from the samples, so repeating a batch after a stop gives the same tables.
"""

from __future__ import annotations

from datetime import date, datetime, timezone

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from plantkit.operators import timeseries as ts
from plantkit.plans.telemetry import BUCKET_MINUTES, ROLLUP_END, ROLLUP_START, monthly_rows
from plantkit.sources import stage

READING_SCHEMA = (
    "reading_id bigint, tag string, ts timestamp, value double, quality string, received_at timestamp"
)
SAMPLE_SCHEMA = "tag string, ts timestamp, value double, received_at timestamp, reading_id bigint, day date, epoch bigint"
SUM_SCHEMA = (
    "tag string, opens_us bigint, first_us bigint, last_us bigint, last double, vw double, w bigint, lo double, hi double, day date"
)
LAST_SCHEMA = "tag string, last_us bigint, value double, day date"
# Bucket numbers in ``sums`` are counted from here; days and months begin at bucket edges.
ORIGIN = datetime(1970, 1, 1, tzinfo=timezone.utc)


def _midnight(day: date) -> datetime:
    return datetime(day.year, day.month, day.day, tzinfo=timezone.utc)


def _stored(spark: SparkSession, path: str, schema: str) -> DataFrame:
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], schema)


def carried_values(spark: SparkSession, out_dir: str, start: datetime) -> DataFrame:
    """``tag, value`` as held at ``start``, a UTC midnight, from one stored row per tag and day."""
    last = _stored(spark, f"{out_dir.rstrip('/')}/last", LAST_SCHEMA).where(F.col("day") < F.lit(start.date()))
    return last.groupBy("tag").agg(F.max_by("value", "last_us").alias("value"))


def _land(batch: DataFrame, epoch_id: int, root: str, end: datetime) -> list[date]:
    """Store a batch's samples by day; returns the days."""
    samples = ts.valid_samples(batch).where(F.col("ts") < F.lit(end).cast("timestamp"))
    dated = samples.withColumns({"day": F.to_date("ts"), "epoch": F.lit(epoch_id).cast("bigint")})
    stage.append_partition(dated.hint("rebalance", "day"), f"{root}/samples", "day", "epoch")
    landed = _stored(batch.sparkSession, f"{root}/samples", SAMPLE_SCHEMA).where(F.col("epoch") == epoch_id)
    return [r["day"] for r in landed.select("day").distinct().collect()]


def _sum_days(spark: SparkSession, root: str, days: list[date]) -> None:
    """Sum up the samples of these days again, and no others."""
    samples = _stored(spark, f"{root}/samples", SAMPLE_SCHEMA).where(F.col("day").isin(days))
    every_us = BUCKET_MINUTES * ts.MICROS_PER_MINUTE
    opens = F.col("kb") * every_us
    sums = ts.bucket_sums(samples, ORIGIN, BUCKET_MINUTES).withColumns(
        {"opens_us": opens, "day": F.to_date(F.timestamp_micros(opens))}
    )
    stage.append_partition(sums.drop("kb").hint("rebalance", "day"), f"{root}/sums", "day")
    summed = _stored(spark, f"{root}/sums", SUM_SCHEMA).where(F.col("day").isin(days))
    last = summed.groupBy("tag", "day").agg(F.max("last_us").alias("last_us"), F.max_by("last", "last_us").alias("value"))
    stage.append_partition(last.hint("rebalance", "day"), f"{root}/last", "day")


def _reach(spark: SparkSession, root: str, epoch_id: int, days: list[date], start: datetime, end: datetime) -> tuple[date, date] | None:
    """The first and last day in [start, end) on which the batch can change a summary."""
    landed = _stored(spark, f"{root}/samples", SAMPLE_SCHEMA).where((F.col("epoch") == epoch_id) & F.col("day").isin(days))
    following = F.lead("day").over(Window.partitionBy("tag").orderBy("day"))
    final = F.date_sub(F.lit(end.date()), 1)
    spans = (
        _stored(spark, f"{root}/last", LAST_SCHEMA)
        .where(F.col("day") >= min(days))
        .select("tag", "day", F.coalesce(following, final).alias("until"))
        .join(landed.select("tag", "day").distinct(), ["tag", "day"], "left_semi")
        .where(F.col("until") >= F.lit(start.date()))
    )
    found = spans.agg(F.min("day").alias("first"), F.max("until").alias("last")).first()
    return (max(found["first"], start.date()), found["last"]) if found["first"] else None


def _process(catalog: DataFrame, root: str, start: datetime, end: datetime):
    tags = catalog.select("tag")

    def process(batch: DataFrame, epoch_id: int) -> None:
        spark = batch.sparkSession
        days = _land(batch, epoch_id, root, end)
        if not days:
            return
        _sum_days(spark, root, days)
        reach = _reach(spark, root, epoch_id, days, start, end)
        if reach is None:
            return
        first, last = reach
        since = max(_midnight(first.replace(day=1)), start)
        after = date(last.year + last.month // 12, last.month % 12 + 1, 1)
        until = min(_midnight(after), end)
        every_us = BUCKET_MINUTES * ts.MICROS_PER_MINUTE
        kb = ((F.col("opens_us") - ts.epoch_micros(since)) / every_us).cast("bigint")
        sums = (
            _stored(spark, f"{root}/sums", SUM_SCHEMA)
            .where((F.col("day") >= F.lit(since.date())) & (F.col("day") < F.lit(until.date())))
            .withColumn("kb", kb)
            .drop("day", "opens_us")
        )
        summary = ts.fill_buckets(
            sums.join(tags, "tag", "left_semi"),
            carried_values(spark, root, since).join(tags, "tag", "left_semi"),
            since,
            until,
            BUCKET_MINUTES,
        )
        stage.write_monthly(monthly_rows(summary), f"{root}/rollup")

    return process


def run_streaming_rollup(
    spark: SparkSession,
    source: str,
    catalog: DataFrame,
    out_dir: str,
    checkpoint_dir: str,
    base_path: str | None = None,
    files_per_batch: int | None = None,
    start: datetime = ROLLUP_START,
    end: datetime = ROLLUP_END,
    available_now: bool = True,
):
    """Start (or resume) the stream; summaries go to ``<out_dir>/rollup`` by year and month.

    ``start`` and ``end`` are UTC midnights.
    """
    if any(x != _midnight(x.astimezone(timezone.utc).date()) for x in (start, end)):
        raise ValueError("the rollup starts and ends at a UTC midnight")
    reader = spark.readStream.schema(READING_SCHEMA)
    if base_path:
        reader = reader.option("basePath", base_path)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    writer = (
        reader.parquet(source)
        .writeStream.foreachBatch(_process(catalog, out_dir.rstrip("/"), start, end))
        .option("checkpointLocation", checkpoint_dir)
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def read_rollup(spark: SparkSession, out_dir: str) -> DataFrame:
    return spark.read.parquet(f"{out_dir.rstrip('/')}/rollup").select(
        "tag", "Timestamp", "Average", "Minimum", "Maximum", "year", "month"
    )
