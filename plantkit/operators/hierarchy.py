"""Task template: phases and tasks copied under every newly added claim."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window


PHASE_LEVEL = 1
TASK_LEVEL = 2


def assign_phase(outline: DataFrame) -> DataFrame:
    """Each task row's phase: the nearest earlier phase row in template order.

    Rows with another or no level are dropped without breaking a phase, and so
    are tasks before the first phase. The window runs per template sheet.
    """
    upto = Window.partitionBy("sheet_id").orderBy("template_row_index").rowsBetween(Window.unboundedPreceding, 0)
    level = F.col("indent_level")
    phase = F.last(F.when(level == PHASE_LEVEL, F.col("template_row_index")), ignorenulls=True).over(upto)
    return (
        outline.select("sheet_id", "row_id", "template_row_index", level.alias("level"), phase.alias("phase_index"))
        .where(F.col("level").isin(PHASE_LEVEL, TASK_LEVEL) & F.col("phase_index").isNotNull())
        .select("row_id", "template_row_index", F.col("level").cast("int"), F.col("phase_index").cast("int"))
    )


def template_cells(outline: DataFrame, matches: DataFrame) -> DataFrame:
    """Template cells to copy: a value, formula or link, in a column the tracker also has."""
    cols = matches.where(F.col("kind") == "template").select("source_column_id", "tracker_column_id")
    cells = outline.select(F.col("row_id").alias("template_row_id"), F.explode("cells").alias("c"))
    keep = F.col("c.value").isNotNull() | F.col("c.formula").isNotNull() | F.col("c.hyperlink.url").isNotNull()
    return (
        cells.where(keep)
        .join(F.broadcast(cols), F.col("c.columnId") == F.col("source_column_id"))
        .select(
            "template_row_id",
            "tracker_column_id",
            F.coalesce("c.value", F.lit("")).alias("value"),
            F.col("c.formula").alias("formula"),
            F.col("c.hyperlink.url").alias("url"),
        )
    )


def expand_template(adds: DataFrame, phases: DataFrame, names: DataFrame) -> DataFrame:
    """One row per added claim and kept template row: phases under the claim, tasks under their phase.

    ``names``: (row_id, task_name) of the template rows.
    """
    template = phases.join(names, "row_id", "left").select(
        "template_row_index",
        "level",
        F.when(F.col("level") == TASK_LEVEL, F.col("phase_index")).cast("int").alias("parent_index"),
        F.coalesce("task_name", F.lit("")).alias("task_name"),
    )
    return adds.select("claim_id").crossJoin(template).select(
        "claim_id", "template_row_index", "level", "parent_index", "task_name"
    )


def place_tasks(parents: DataFrame, phases: DataFrame, cells: DataFrame) -> DataFrame:
    """The cells of the task rows to write under each parent row; a row without cells has one empty entry."""
    template = phases.join(cells.withColumnRenamed("template_row_id", "row_id"), "row_id", "left").select(
        "template_row_index",
        "level",
        F.when(F.col("level") == TASK_LEVEL, F.col("phase_index")).cast("int").alias("parent_index"),
        "tracker_column_id",
        "value",
        "formula",
        "url",
    )
    return parents.select("claim_id", "parent_row_id").crossJoin(template)


def subtask_counts(adds: DataFrame, expanded: DataFrame) -> DataFrame:
    """Template rows placed under each added claim, with a success flag."""
    counts = expanded.groupBy("claim_id").agg(F.count(F.lit(1)).alias("subtasks_added"))
    return (
        adds.select("claim_id")
        .join(counts, "claim_id", "left")
        .select(
            "claim_id",
            F.coalesce("subtasks_added", F.lit(0)).cast("bigint").alias("subtasks_added"),
        )
        .withColumn("status", F.when(F.col("subtasks_added") > 0, "success").otherwise("failed"))
    )
