"""Sensor telemetry: time-weighted ten-minute summaries from raw samples, tag
resolution against the historian point list, and extraction work units.

Time weighting: a sample's value holds from its timestamp until the tag's next
sample (the last holds until ``end``); hold intervals are clipped to
``[start, end)`` and split at bucket edges; each bucket's average weights values
by overlap in microseconds. Minimum and maximum cover every value whose interval
overlaps the bucket, including a value carried in from an earlier bucket.

The work is partitioned by (tag, bucket) rather than by tag, so a tag holding a
large share of all samples is spread over many tasks. Each sample's successor is
found inside its bucket; the last sample of a bucket takes the first sample of
the tag's next non-empty bucket, found in a small per-bucket table.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from plantkit.operators.ordering import ordered_position

MICROS_PER_MINUTE = 60_000_000
# Readings that one task sorts at once. Spark sizes tasks by compressed bytes, of which a reading has few.
READINGS_PER_TASK = 250_000


def epoch_micros(dt: datetime) -> int:
    return int(dt.timestamp()) * 1_000_000 + dt.microsecond


def valid_samples(readings: DataFrame) -> DataFrame:
    """Readings with a usable value (not null, not NaN)."""
    return readings.where(F.col("value").isNotNull() & ~F.isnan("value")).select(
        "tag", "ts", "value", "received_at", "reading_id"
    )


def last_samples(readings: DataFrame, before: datetime) -> DataFrame:
    """Each tag's last sample before a moment."""
    order = F.struct("ts", "received_at", "reading_id")
    return (
        valid_samples(readings)
        .where(F.col("ts") < F.lit(before).cast("timestamp"))
        .groupBy("tag")
        .agg(F.max_by(F.struct("ts", "value", "received_at", "reading_id"), order).alias("s"))
        .select("tag", "s.*")
    )


def _between(readings: DataFrame, start: datetime, end: datetime) -> DataFrame:
    ts = F.col("ts")
    return valid_samples(readings).where((ts >= F.lit(start).cast("timestamp")) & (ts < F.lit(end).cast("timestamp")))


def _in_buckets(samples: DataFrame, from_us: Column, every_us: int) -> DataFrame:
    """The samples that count, with their bucket ``kb`` and the next sample's time inside it."""
    t_us = F.unix_micros("ts")
    kb = F.floor((F.greatest(t_us, from_us) - from_us) / every_us).cast("bigint")
    keyed = samples.select("tag", t_us.alias("t_us"), "value", "received_at", "reading_id", kb.alias("kb"))
    in_bucket = Window.partitionBy("tag", "kb").orderBy("t_us", "received_at", "reading_id")
    # The last row of each timestamp wins; its successor is the next distinct timestamp.
    ordered = keyed.withColumn("next_us", F.lead("t_us").over(in_bucket))
    return ordered.where(F.col("next_us").isNull() | (F.col("next_us") != F.col("t_us"))).select(
        "tag", "kb", "t_us", "value", "next_us"
    )


def bucket_sums(samples: DataFrame, start: datetime, every_minutes: int) -> DataFrame:
    """One row per tag and bucket with samples, from the samples inside the bucket alone.

    ``samples`` are valid ones from ``start`` on, where bucket ``kb`` 0 opens. So a bucket's row
    stays right however its neighbours change, and can be stored.
    """
    width = F.col("next_us") - F.col("t_us")
    return (
        _in_buckets(samples, F.lit(epoch_micros(start)), every_minutes * MICROS_PER_MINUTE)
        .groupBy("tag", "kb")
        .agg(
            F.min("t_us").alias("first_us"),
            F.max("t_us").alias("last_us"),
            F.max_by("value", "t_us").alias("last"),
            F.sum(F.col("value") * width).alias("vw"),
            F.sum(width).alias("w"),
            F.min("value").alias("lo"),
            F.max("value").alias("hi"),
        )
    )


def fill_buckets(sums: DataFrame, carried: DataFrame, start: datetime, end: datetime, every_minutes: int) -> DataFrame:
    """Summaries of all buckets in [start, end), from ``bucket_sums`` counted from the same start.

    ``carried`` has the ``value`` that each ``tag`` holds at the start. What holds across bucket
    edges is added from the neighbours, which also fills the buckets without samples.
    """
    start_us, end_us, every_us = epoch_micros(start), epoch_micros(end), every_minutes * MICROS_PER_MINUTE
    by_tag = Window.partitionBy("tag").orderBy("kb")
    opens = F.lit(start_us) + F.col("kb") * every_us
    final_k = (end_us - 1 - start_us) // every_us
    held = carried.select("tag", F.lit(-1).cast("bigint").alias("kb"), F.col("value").alias("last"))
    linked = sums.unionByName(held, allowMissingColumns=True).select(
        "*",
        F.lag("last").over(by_tag).alias("before"),
        F.greatest("kb", F.lit(0)).alias("from_k"),
        (F.coalesce(F.lead("kb").over(by_tag) - 1, F.lit(final_k))).alias("until_k"),
        (F.col("first_us") - opens).alias("head"),
        (F.least(opens + every_us, F.lit(end_us)) - F.col("last_us")).alias("tail"),
    ).withColumn("before", F.when(F.col("head") > 0, F.col("before")))
    own = F.col("k") == F.col("kb")
    head = F.when(F.col("before").isNotNull(), F.col("head")).otherwise(0)
    vw = F.coalesce("vw", F.lit(0.0)) + F.col("last") * F.col("tail") + F.coalesce(F.col("before") * head, F.lit(0.0))
    mean = vw / (F.coalesce("w", F.lit(0)) + F.col("tail") + head)
    low, high = F.least("lo", "before"), F.greatest("hi", "before")
    return linked.where("from_k <= until_k").select("*", F.explode(F.sequence("from_k", "until_k")).alias("k")).select(
        "tag",
        F.timestamp_micros(F.lit(start_us) + F.col("k") * every_us).alias("bucket_start"),
        F.when(own, F.least(F.greatest(mean, low), high)).otherwise(F.col("last")).alias("average"),
        F.when(own, low).otherwise(F.col("last")).alias("minimum"),
        F.when(own, high).otherwise(F.col("last")).alias("maximum"),
    )


def time_weighted_summary(
    readings: DataFrame, start: datetime, end: datetime, every_minutes: int = 10, carried: DataFrame | None = None
) -> DataFrame:
    """Per tag and bucket: time-weighted average, minimum and maximum.

    Among samples sharing tag and timestamp the latest ``received_at``, then the
    greatest ``reading_id``, wins (so repeated rows count once). ``start`` and
    ``end`` are UTC instants (timezone-aware datetimes).

    ``carried`` gives the ``value`` that each ``tag`` holds at the start, for callers that store it;
    without it, all readings before the start are read for these values.
    """
    sums = bucket_sums(_between(readings, start, end), start, every_minutes)
    return fill_buckets(sums, last_samples(readings, start) if carried is None else carried, start, end, every_minutes)


def held_values(readings: DataFrame, start: datetime, end: datetime, every_minutes: int) -> DataFrame:
    """Every value with the times [a, b) that it holds, split at bucket edges into buckets ``k``."""
    start_us, end_us, every_us = epoch_micros(start), epoch_micros(end), every_minutes * MICROS_PER_MINUTE
    # A value carried in from before the start counts in the first bucket.
    inside = _between(readings, start, end).unionByName(last_samples(readings, start))
    samples = _in_buckets(inside, F.lit(start_us), every_us)
    following = samples.groupBy("tag", "kb").agg(F.min("t_us").alias("first_us")).select(
        "tag", "kb", F.lead("first_us").over(Window.partitionBy("tag").orderBy("kb")).alias("next_first_us")
    )
    spans = samples.join(following, ["tag", "kb"]).select(
        "tag",
        "t_us",
        "value",
        F.greatest("t_us", F.lit(start_us)).alias("from_us"),
        F.coalesce("next_us", "next_first_us", F.lit(end_us)).alias("to_us"),
    ).where("from_us < to_us")
    first_k, last_k = (F.floor((us - start_us) / every_us).cast("bigint") for us in (F.col("from_us"), F.col("to_us") - 1))
    opens = F.lit(start_us) + F.col("k") * every_us
    return spans.select("*", F.explode(F.sequence(first_k, last_k)).alias("k")).select(
        "tag", "t_us", "value", "k", F.greatest("from_us", opens).alias("a"), F.least("to_us", opens + every_us).alias("b")
    )


def resolve_tags(readings: DataFrame, catalog: DataFrame) -> DataFrame:
    """Distinct reading tags matched exactly to the point list: lowest point id and its webid."""
    tags = readings.select("tag").distinct()
    points = catalog.groupBy("tag").agg(
        F.min_by(F.struct("point_id", "webid"), "point_id").alias("p"), F.count(F.lit(1)).alias("candidates")
    )
    return tags.join(points, "tag").select("tag", "p.point_id", "p.webid", "candidates")


def tag_coverage(readings: DataFrame, catalog: DataFrame) -> DataFrame:
    """Per reading tag: in the point list or not, readings and usable readings."""
    valid = F.col("value").isNotNull() & ~F.isnan("value")
    counts = readings.groupBy("tag").agg(
        F.count(F.lit(1)).alias("readings"), F.count_if(valid).alias("valid_readings")
    )
    listed = catalog.select("tag", F.lit(True).alias("resolved")).distinct()
    return counts.join(listed, "tag", "left").select(
        "tag", F.coalesce("resolved", F.lit(False)).alias("resolved"), "readings", "valid_readings"
    )


def with_year_month(df: DataFrame, ts_col: str = "Timestamp") -> DataFrame:
    return df.withColumn("year", F.year(ts_col)).withColumn("month", F.month(ts_col))


def month_days(spark, months: list[tuple[int, int]]) -> DataFrame:
    """Half-open UTC days [day_start, day_end) of the given (year, month) list."""
    listed = spark.createDataFrame(months, "year int, month int")
    first = F.make_date("year", "month", F.lit(1))
    days = listed.select(F.explode(F.sequence(first, F.last_day(first), F.expr("INTERVAL 1 DAY"))).alias("day"))
    day_start = F.to_utc_timestamp(F.col("day").cast("timestamp"), "UTC")
    return days.select(day_start.alias("day_start"), (day_start + F.expr("INTERVAL 1 DAY")).alias("day_end"))


def extraction_grid(resolved: DataFrame, months: list[tuple[int, int]], chunk: int = 9) -> DataFrame:
    """Resolved tags in chunks of ``chunk`` (by binary tag order) crossed with the days of the months."""
    ranked = ordered_position(resolved.select("tag"), [], "tag")
    chunks = ranked.select("tag", F.floor(F.col("position") / chunk).cast("int").alias("chunk_id"))
    days = month_days(resolved.sparkSession, months)
    return chunks.crossJoin(F.broadcast(days)).select("tag", "day_start", "chunk_id", "day_end")


def summary_coverage(resolved: DataFrame, months: list[tuple[int, int]], responses: DataFrame, flat: DataFrame) -> DataFrame:
    """Per resolved tag and day: requests made, ten-minute averages received, and what that means.

    ``flat``: the flattened items of ``responses``. Every status but 'complete' calls for a new request.
    """
    grid = resolved.select("tag").crossJoin(F.broadcast(month_days(resolved.sparkSession, months).select("day_start")))
    last_moment = F.col("window_end") - F.expr("INTERVAL 1 MICROSECOND")
    days = F.sequence(F.date_trunc("day", "window_start"), F.date_trunc("day", last_moment), F.expr("INTERVAL 1 DAY"))
    requests = (
        responses.where(F.col("window_start") < F.col("window_end"))
        .select(F.explode(F.array_distinct(F.json_object_keys("body"))).alias("tag"), days.alias("days"))
        .select("tag", F.explode("days").alias("day_start"))
        .groupBy("tag", "day_start")
        .agg(F.count(F.lit(1)).alias("requests"))
    )
    bucket = F.floor(F.unix_seconds("Timestamp") / (10 * 60))
    found = (
        flat.where((F.col("type") == "Average") & F.col("value").isNotNull() & F.col("Timestamp").isNotNull())
        .select("tag", F.date_trunc("day", "Timestamp").alias("day_start"), bucket.alias("bucket"))
        .distinct()
        .groupBy("tag", "day_start")
        .agg(F.count(F.lit(1)).cast("int").alias("buckets_found"))
    )
    n = F.col("buckets_found")
    return (
        grid.join(requests, ["tag", "day_start"], "left")
        .join(found, ["tag", "day_start"], "left")
        .na.fill(0, ["requests", "buckets_found"])
        .withColumn(
            "status",
            F.when(n == 24 * 6, "complete").when(n > 0, "partial").when(F.col("requests") > 0, "failed").otherwise("missing"),
        )
    )


def sensor_gaps(readings: DataFrame, longest_minutes: int = 60) -> DataFrame:
    """Samples after which their tag stayed silent for longer than ``longest_minutes``.

    After a tag's last sample the silence lasts until the latest sample of all tags, with a null
    ``gap_end``. ``bad_readings`` counts the readings without a usable value meanwhile.

    A tag is split by day. What a silence needs from later days, their first sample and the bad
    readings before it, comes from one row per tag and day.
    """
    usable = F.col("value").isNotNull() & ~F.isnan("value")
    tasks = max(readings.sparkSession.sparkContext.defaultParallelism, readings.count() // READINGS_PER_TASK)
    moments = (
        readings.where(F.col("ts").isNotNull())
        .select("tag", F.to_date("ts").alias("day"), "ts", "value", "received_at", "reading_id")
        .repartition(tasks, "tag", "day")
        .groupBy("tag", "day", "ts")
        .agg(
            F.max_by("value", F.when(usable, F.struct("received_at", "reading_id"))).alias("value"),
            F.count_distinct(F.when(~usable, F.col("reading_id"))).alias("bad"),
        )
    )
    in_day = Window.partitionBy("tag", "day").orderBy("ts")
    sampled = F.col("value").isNotNull()
    # Each sample with the bad readings up to the next one; those before a day's first have no sample.
    spells = (
        moments.withColumn("since", F.last(F.when(sampled, F.col("ts")), ignorenulls=True).over(in_day))
        .groupBy("tag", "day", "since")
        .agg(F.max("value").alias("value"), F.sum(F.when(sampled, 0).otherwise(F.col("bad"))).alias("bad"))
    )
    by_tag = Window.partitionBy("tag")
    past = by_tag.orderBy("day").rowsBetween(Window.unboundedPreceding, 0)
    later = by_tag.orderBy(F.desc("day")).rowsBetween(Window.unboundedPreceding, -1)
    days = (
        spells.groupBy("tag", "day")
        .agg(F.min("since").alias("first"), F.sum(F.when(F.col("since").isNull(), F.col("bad")).otherwise(0)).alias("early"))
        .select("tag", "day", "first", F.sum("early").over(past).alias("passed"), F.sum("early").over(by_tag).alias("all"))
        .withColumn("next", F.last(F.when(F.col("first").isNotNull(), F.struct("first", "passed")), ignorenulls=True).over(later))
        .select("tag", "day", F.col("next.first").alias("next_day_ts"), (F.coalesce("next.passed", "all") - F.col("passed")).alias("more"))
    )
    latest = valid_samples(readings).agg(F.max("ts").alias("latest"))
    last_of_day = F.col("next_ts").isNull()
    silence = F.unix_micros(F.coalesce("gap_end", "latest")) - F.unix_micros("since")
    return (
        spells.where(F.col("since").isNotNull())
        .withColumn("next_ts", F.lead("since").over(Window.partitionBy("tag", "day").orderBy("since")))
        .where(last_of_day | (F.unix_micros("next_ts") - F.unix_micros("since") > longest_minutes * MICROS_PER_MINUTE))
        .join(days, ["tag", "day"])
        .crossJoin(F.broadcast(latest))
        .withColumn("gap_end", F.coalesce("next_ts", "next_day_ts"))
        .where(silence > longest_minutes * MICROS_PER_MINUTE)
        .select(
            "tag",
            F.col("since").alias("gap_start"),
            "gap_end",
            (silence / MICROS_PER_MINUTE).alias("minutes"),
            F.col("value").alias("held_value"),
            (F.col("bad") + F.when(last_of_day, F.col("more")).otherwise(0)).alias("bad_readings"),
        )
    )
