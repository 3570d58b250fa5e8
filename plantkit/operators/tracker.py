"""Tracker reconciliation: which claims the tracker and archive sheets already hold,
the add/update plan, its write batches, the cell changes and the write outcomes.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from plantkit.operators.ordering import ordered_position
from plantkit.sources.sheets import NAME_TITLE, cell_at, claim_sheets, title_columns

RECORD_ID_LABEL = "Record ID#"
BATCH_SIZE = 100

# Formula the tracker's claim-name cell carries on new rows.
CLAIM_NAME_FORMULA = (
    '=IF([Record # in Outage Management (QB)*]@row <> 0, '
    '[Site Name (QB)*]@row + " -  " + [Accident Description]@row, "")'
)


def key_title(field_map: DataFrame) -> DataFrame:
    """One row: the tracker title holding claim ids (target of the first 'Record ID#' pair).

    Without that pair no tracked claim could be recognized, so the run fails.
    """
    title = F.min_by("ss_field", "pair_no")
    missing = F.raise_error(F.lit(f"the field mapping has no '{RECORD_ID_LABEL}' pair")).cast("string")
    return field_map.where(F.col("qb_field") == RECORD_ID_LABEL).agg(F.coalesce(title, missing).alias("key_title"))


def keyed_rows(catalog: DataFrame, columns: DataFrame, rows: DataFrame, field_map: DataFrame) -> DataFrame:
    """The rows of the tracker and archive sheets whose key cell is not empty, with that cell's claim id."""
    sheets = claim_sheets(catalog).where(F.col("sheet_type").isin("tracker", "archive"))
    key_cols = (
        title_columns(columns)
        .join(key_title(field_map), F.col("title") == F.col("key_title"))
        .join(sheets, "sheet_id")
        .select("sheet_id", "sheet_type", F.col("column_id").alias("key_col"))
    )
    keyed = rows.join(key_cols, "sheet_id")
    claim = cell_at(F.col("cells"), F.col("key_col"))["displayValue"]
    return keyed.where(claim.isNotNull() & (claim != "")).select(
        "sheet_type",
        claim.alias("claim_id"),
        "row_id",
        "row_number",
        "parent_id",
        "indent",
        "cells",
    )


def sheet_keys(catalog: DataFrame, columns: DataFrame, rows: DataFrame, field_map: DataFrame) -> DataFrame:
    """Claim ids with their rows in the tracker and archive sheets."""
    return keyed_rows(catalog, columns, rows, field_map).drop("cells")


def _sheet_order() -> Column:
    """Rows by number, those without one last, then by id."""
    return F.struct(F.col("row_number").isNull(), F.col("row_number"), F.col("row_id"))


def dedupe_keys(keys: DataFrame) -> DataFrame:
    """Per sheet and claim id, the first row in sheet order and the number of copies."""
    return keys.groupBy("sheet_type", "claim_id").agg(
        F.min_by("row_id", _sheet_order()).alias("row_id"), F.count(F.lit(1)).alias("copies")
    )


def last_claim_rows(keys: DataFrame) -> DataFrame:
    """Per sheet and claim id, the last row in sheet order: the most recent entry of the claim."""
    last = F.max_by(F.struct("row_id", F.col("row_number").cast("int").alias("row_number")), _sheet_order())
    return keys.groupBy("sheet_type", "claim_id").agg(last.alias("last")).select("sheet_type", "claim_id", "last.*")


def with_added_claims(deduped: DataFrame, added: DataFrame) -> DataFrame:
    """The keys with claims that were added since the tracker was exported; these have no row id yet."""
    tracked = deduped.where(F.col("sheet_type") == "tracker").select("claim_id")
    new = added.select("claim_id").distinct().join(tracked, "claim_id", "left_anti")
    return deduped.unionByName(
        new.select(
            F.lit("tracker").alias("sheet_type"), "claim_id", F.lit(None).cast("bigint").alias("row_id"), F.lit(1).cast("bigint").alias("copies")
        )
    )


def exclude_archived(found: DataFrame, deduped: DataFrame) -> DataFrame:
    """Found claims that are not in the archive sheet (ids compared as text)."""
    archived = deduped.where(F.col("sheet_type") == "archive").select("claim_id")
    return found.join(archived, "claim_id", "left_anti").select("claim_id", "source", "record_id")


def plan_upsert(active: DataFrame, deduped: DataFrame) -> DataFrame:
    """Update the claims the tracker holds (at their first row); add the others.

    A tracked claim may have no row id yet, when the sheet service has not acknowledged it.
    """
    tracked = deduped.where(F.col("sheet_type") == "tracker").select(
        "claim_id", F.col("row_id").alias("sheet_row_id"), F.lit(True).alias("tracked")
    )
    return active.join(tracked, "claim_id", "left").select(
        "claim_id",
        "record_id",
        "source",
        F.when(F.col("tracked"), "update").otherwise("add").alias("operation"),
        "sheet_row_id",
    )


def assign_batches(plan: DataFrame, size: int = BATCH_SIZE) -> DataFrame:
    """0-based position within each operation by record id, and its batch number."""
    positioned = ordered_position(plan, ["operation"], "record_id")
    return positioned.withColumn("batch_id", F.floor(F.col("position") / size).cast("int"))


def match_columns(catalog: DataFrame, columns: DataFrame, field_map: DataFrame) -> DataFrame:
    """Mapped titles and template titles matched to tracker column ids by exact title."""
    sheets = claim_sheets(catalog)
    chosen = title_columns(columns)
    tracker = chosen.join(sheets.where(F.col("sheet_type") == "tracker"), "sheet_id").select(
        "title", F.col("column_id").alias("tracker_column_id")
    )
    wanted = field_map.select(F.col("ss_field").alias("title")).unionByName(
        catalog.sparkSession.createDataFrame([(NAME_TITLE,)], "title string")
    ).distinct()
    mapping = wanted.join(tracker, "title").select(
        F.lit("mapping").alias("kind"), "title", F.lit(None).cast("bigint").alias("source_column_id"), "tracker_column_id"
    )
    template = (
        chosen.join(sheets.where(F.col("sheet_type") == "template"), "sheet_id")
        .select("title", F.col("column_id").alias("source_column_id"))
        .join(tracker, "title")
        .select(F.lit("template").alias("kind"), "title", "source_column_id", "tracker_column_id")
    )
    return mapping.unionByName(template)


def update_cells(plan: DataFrame, mapped: DataFrame, matches: DataFrame) -> DataFrame:
    """One new value per mapped tracker column of each updated row."""
    targets = matches.where((F.col("kind") == "mapping") & (F.col("title") != NAME_TITLE)).select(
        F.col("title").alias("ss_field"), "tracker_column_id"
    )
    updates = plan.where((F.col("operation") == "update") & F.col("sheet_row_id").isNotNull()).select(
        "claim_id", "sheet_row_id"
    )
    return (
        updates.join(mapped, "claim_id")
        .join(targets, "ss_field")
        .select(
            "claim_id",
            F.col("sheet_row_id").alias("row_id"),
            F.col("tracker_column_id").alias("column_id"),
            "value_text",
            "value_num",
        )
    )


def add_cells(plan: DataFrame, mapped: DataFrame, matches: DataFrame) -> DataFrame:
    """Cells of the new rows; the claim-name cell carries the name formula."""
    targets = matches.where(F.col("kind") == "mapping").select(F.col("title").alias("ss_field"), "tracker_column_id")
    adds = plan.where(F.col("operation") == "add").select("claim_id")
    is_name = F.col("ss_field") == NAME_TITLE
    return (
        adds.join(mapped, "claim_id")
        .join(targets, "ss_field")
        .select(
            "claim_id",
            F.col("tracker_column_id").alias("column_id"),
            F.when(~is_name, F.col("value_text")).alias("value_text"),
            F.when(~is_name, F.col("value_num")).alias("value_num"),
            F.when(is_name, F.lit(CLAIM_NAME_FORMULA)).alias("formula"),
        )
    )


def reconcile_outcomes(planned: DataFrame, acks: DataFrame) -> DataFrame:
    """Each planned write's status, the batch it was sent in and its row.

    ``acks`` holds one acknowledgement per claim and operation: (claim_id, operation, batch_id,
    status, error, sheet_row_id). A write without one counts as failed.
    """
    found = acks.select(
        "claim_id", "operation", "batch_id", "status", "error", F.col("sheet_row_id").alias("new_row_id")
    )
    return planned.drop("batch_id").join(found, ["claim_id", "operation"], "left").select(
        "claim_id",
        "record_id",
        "operation",
        "batch_id",
        F.coalesce("status", F.lit("failed")).alias("status"),
        F.when(F.col("operation") == "update", F.col("sheet_row_id"))
        .when(F.col("status") == "success", F.col("new_row_id"))
        .cast("bigint")
        .alias("sheet_row_id"),
        F.when(F.col("status").isNull(), "no acknowledgement").otherwise(F.col("error")).alias("error"),
    )


def batch_stats(outcomes: DataFrame) -> DataFrame:
    """Per write batch: size, success and error."""
    return outcomes.groupBy("operation", "batch_id").agg(
        F.count(F.lit(1)).alias("size"),
        F.bool_and(F.col("status") == "success").alias("succeeded"),
        F.max("error").alias("error"),
    )


def successful_parents(outcomes: DataFrame) -> DataFrame:
    """Added claims whose write succeeded and received a row id."""
    return outcomes.where(
        (F.col("operation") == "add") & (F.col("status") == "success") & F.col("sheet_row_id").isNotNull()
    ).select("claim_id", F.col("sheet_row_id").alias("parent_row_id"))


def tracker_layout(catalog: DataFrame, columns: DataFrame) -> DataFrame:
    """The tracker's columns as one row: ``sheet_type`` and ``layout``, an array of (column_id, title)."""
    tracker = claim_sheets(catalog).where(F.col("sheet_type") == "tracker")
    return columns.join(tracker, "sheet_id").groupBy("sheet_type").agg(
        F.array_sort(F.collect_set(F.struct("column_id", "title"))).alias("layout")
    )


def _by_column(cells: DataFrame, key: str) -> DataFrame:
    """New values per row as a map from column id to (value_text, value_num)."""
    value = F.struct("value_text", "value_num")
    return cells.groupBy(key).agg(F.map_from_entries(F.collect_list(F.struct("column_id", value))).alias("new"))


def apply_upsert(
    tracked: DataFrame, layout: DataFrame, updates: DataFrame, adds: DataFrame, added_cells: DataFrame, names: DataFrame
) -> DataFrame:
    """The tracker's claim rows after the sync, one row per claim row and tracker column.

    ``tracked``: the tracker's rows from ``keyed_rows``. Changed columns of an updated row take their
    new value, all others keep the row's own (last) cell. ``adds`` become new rows with their
    ``added_cells``; the claim-name cell shows the claim's name instead of the formula. New values are
    merged into each row before its columns are laid out, so only rows are joined, not cells.
    """
    named = added_cells.join(names, "claim_id", "left").withColumn(
        "value_text", F.when(F.col("formula").isNotNull(), F.col("claim_name")).otherwise(F.col("value_text"))
    )
    existing = tracked.join(_by_column(updates, "row_id"), "row_id", "left").select(
        "claim_id", "row_id", F.lit(False).alias("is_new"), "sheet_type", "cells", "new"
    )
    created = adds.join(_by_column(named, "claim_id"), "claim_id", "left").select(
        "claim_id",
        F.lit(None).cast("bigint").alias("row_id"),
        F.lit(True).alias("is_new"),
        F.lit("tracker").alias("sheet_type"),
        F.lit(None).cast(tracked.schema["cells"].dataType).alias("cells"),
        "new",
    )

    def shown(column: Column) -> Column:
        cell = F.try_element_at(F.filter("cells", lambda c: c["columnId"] == column["column_id"]), F.lit(-1))
        new = F.try_element_at("new", column["column_id"])
        text = F.when(new.isNotNull(), new["value_text"]).otherwise(F.coalesce(cell["displayValue"], cell["value"]))
        return F.struct("claim_id", "row_id", "is_new", column["column_id"].alias("column_id"), column["title"].alias("title"),
                        text.alias("value_text"), new["value_num"].alias("value_num"))

    return existing.unionByName(created).join(layout, "sheet_type").select(F.inline(F.transform("layout", shown)))


def claim_task_tree(keys: DataFrame, rows: DataFrame, names: DataFrame) -> DataFrame:
    """Claim, phase and task rows already in the tracker, one row per task.

    ``rows``: tracker rows (row_id, parent_id); ``names``: (row_id, name).
    """
    claims = keys.where(F.col("sheet_type") == "tracker").select(
        F.col("row_id").alias("claim_row_id"), "claim_id"
    )
    links = rows.select("row_id", "parent_id")
    phases = links.join(claims, F.col("parent_id") == F.col("claim_row_id")).select(
        F.col("row_id").alias("phase_row_id"), "claim_row_id", "claim_id"
    )
    tasks = links.join(phases, F.col("parent_id") == F.col("phase_row_id")).select(
        F.col("row_id").alias("task_row_id"), "phase_row_id", "claim_row_id", "claim_id"
    )
    phase_names = names.select(F.col("row_id").alias("phase_row_id"), F.col("name").alias("phase_name"))
    task_names = names.select(F.col("row_id").alias("task_row_id"), F.col("name").alias("task_name"))
    return (
        tasks.join(phase_names, "phase_row_id", "left")
        .join(task_names, "task_row_id", "left")
        .select("task_row_id", "phase_row_id", "claim_row_id", "claim_id", "phase_name", "task_name")
    )


def claim_progress(keys: DataFrame, tree: DataFrame, statuses: DataFrame, done: str = "Complete") -> DataFrame:
    """Per claim row of the tracker: its tasks, those done, and the next one in sheet order.

    ``statuses``: ``row_id, row_number, status`` of the tracker's rows.
    """
    tasks = tree.join(statuses.withColumnRenamed("row_id", "task_row_id"), "task_row_id", "left")
    is_done = F.coalesce(F.col("status") == done, F.lit(False))
    position = F.struct(F.col("row_number").isNull(), F.col("row_number"), F.col("task_row_id"))
    counted = tasks.groupBy("claim_row_id").agg(
        F.count(F.lit(1)).alias("tasks"),
        F.count_if(is_done).alias("tasks_done"),
        F.min_by(F.struct("task_row_id", "phase_name", "task_name"), F.when(~is_done, position)).alias("next"),
    )
    claims = keys.where(F.col("sheet_type") == "tracker").select(F.col("row_id").alias("claim_row_id"), "claim_id")
    return claims.join(counted, "claim_row_id", "left").select(
        "claim_row_id",
        "claim_id",
        F.coalesce("tasks", F.lit(0)).cast("bigint").alias("tasks"),
        F.coalesce("tasks_done", F.lit(0)).cast("bigint").alias("tasks_done"),
        F.col("next.task_row_id").alias("next_task_row_id"),
        F.col("next.phase_name").alias("next_phase"),
        F.col("next.task_name").alias("next_task"),
    )


def claim_audit(records: DataFrame, eligible: DataFrame, manual: DataFrame, keys: DataFrame, plan: DataFrame) -> DataFrame:
    """Where each claim id stands, spaces at its ends aside; all lists meet in one aggregate.

    ``added_again``: the tracker has the claim, but the plan adds it, as its id there has stray spaces.
    ``left_behind``: the tracker still has a claim that is archived, or that no list holds any more.
    """

    def seen(rows: DataFrame, claim_id: Column, where: str | Column) -> DataFrame:
        return rows.select(F.trim(claim_id).alias("claim_id"), (F.lit(where) if isinstance(where, str) else where).alias("place"))

    claim_id = F.col("claim_id")
    places = (
        seen(records, F.col("record_id").cast("string"), "record")
        .unionByName(seen(eligible, claim_id, "eligible"))
        .unionByName(seen(manual, claim_id, "manual"))
        .unionByName(seen(keys, claim_id, F.col("sheet_type")))
        .unionByName(seen(plan.where("operation = 'add'"), claim_id, "added"))
    )

    def count(place: str) -> Column:
        return F.count_if(F.col("place") == place)

    return (
        places.where(claim_id.isNotNull())
        .groupBy("claim_id")
        .agg(
            (count("record") > 0).alias("has_record"),
            (count("eligible") > 0).alias("qualifies"),
            (count("manual") > 0).alias("manual"),
            count("tracker").alias("tracker_rows"),
            count("archive").alias("archive_rows"),
            (count("added") > 0).alias("added"),
        )
        .where("qualifies or manual or tracker_rows + archive_rows > 0")
        .select(
            "claim_id", "has_record", "qualifies", "manual", "tracker_rows", "archive_rows",
            F.expr("added and tracker_rows > 0").alias("added_again"),
            F.expr("tracker_rows > 0 and (archive_rows > 0 or not (qualifies or manual))").alias("left_behind"),
        )
    )
