"""Order-dependent numbering without a single-task global window."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from plantkit.session import cut_lineage


def ordered_position(df: DataFrame, group_cols: list[str], order_col: str, partitions: int | None = None) -> DataFrame:
    """Add ``position``: the 0-based rank of each row within its group by ``order_col``.

    Rows are range-partitioned on (group, order), numbered inside each range, and
    shifted by the row counts of the earlier ranges of the same group. No task
    ever holds more than one range, however large a group is; only the per-range
    counts (one row per range and group) are gathered.
    """
    # Without a number, Spark joins ranges that are small, so few rows take few tasks.
    by = [*([partitions] if partitions else []), *group_cols, order_col]
    # Stored once: the counts and the rows must come from the same ranges, and Spark samples
    # the bounds of a range partitioning anew for every plan that reads it.
    ranged = cut_lineage(df.repartitionByRange(*by).withColumn("_range", F.spark_partition_id()))
    counts = ranged.groupBy(*group_cols, "_range").agg(
        F.count(F.lit(1)).alias("_n"), F.min(order_col).alias("_first")
    )
    earlier = (Window.partitionBy(*group_cols) if group_cols else Window).orderBy("_first").rowsBetween(
        Window.unboundedPreceding, -1
    )
    offsets = counts.select(*group_cols, "_range", F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_offset"))
    within = Window.partitionBy(*group_cols, "_range").orderBy(order_col)
    numbered = ranged.withColumn("_local", F.row_number().over(within) - 1)
    return (
        numbered.join(F.broadcast(offsets), [*group_cols, "_range"])
        .withColumn("position", (F.col("_offset") + F.col("_local")).cast("bigint"))
        .drop("_range", "_offset", "_local")
    )
