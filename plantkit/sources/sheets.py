"""Sheet exports: catalog of sheets, column catalogs and rows of sparse cells.

Rows carry their cells as ``ARRAY<STRUCT<columnId, value, displayValue, formula,
hyperlink STRUCT<url>>>``. Most row-level work here stays inside each row with
array functions against a small per-sheet layout (which column holds which title),
so sheets of any length are read in one pass without a shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

# Names of the sheets the jobs read.
PRICE_SHEET_PREFIX = "Economic Thresholds - "
TRACKER_SHEET = "Outage Insurance Claims Tracker"
ARCHIVE_SHEET = "Outage Insurance Claims Archive"
TEMPLATE_SHEET = "Insurance Claim Task Template"

# Column title holding a tracker row's display name.
NAME_TITLE = "Claim Name / Task Name"
STATUS_TITLE = "Status"

DEFAULT_COLUMN_TYPE = "TEXT_NUMBER"


def first_sheet_per_name(catalog: DataFrame) -> DataFrame:
    """Per exact sheet name: the first sheet in listing order (then lowest id) and the match count."""
    return catalog.groupBy("sheet_name").agg(
        F.min_by("sheet_id", F.struct("list_pos", "sheet_id")).alias("sheet_id"),
        F.count(F.lit(1)).alias("matches"),
    )


def resolve_sheet_names(catalog: DataFrame, wanted: DataFrame) -> DataFrame:
    """Wanted names (column ``sheet_name``) to sheet ids; a name with no match fails the run."""
    resolved = wanted.select("sheet_name").distinct().join(first_sheet_per_name(catalog), "sheet_name", "left")
    return resolved.select(
        "sheet_name",
        F.when(F.col("sheet_id").isNotNull(), F.col("sheet_id"))
        .otherwise(F.raise_error(F.concat(F.lit("no sheet named "), F.col("sheet_name"))))
        .cast("bigint")
        .alias("sheet_id"),
        F.coalesce(F.col("matches"), F.lit(0)).cast("bigint").alias("matches"),
    )


def default_wanted_names(catalog: DataFrame) -> DataFrame:
    """Every price sheet name plus the three claim sheets."""
    spark = catalog.sparkSession
    fixed = spark.createDataFrame([(TRACKER_SHEET,), (ARCHIVE_SHEET,), (TEMPLATE_SHEET,)], "sheet_name string")
    prices = catalog.where(F.col("sheet_name").startswith(PRICE_SHEET_PREFIX)).select("sheet_name")
    return prices.unionByName(fixed).distinct()


def price_sheets(catalog: DataFrame) -> DataFrame:
    """Sheets named 'Economic Thresholds - <region>', first in listing order per name."""
    return (
        first_sheet_per_name(catalog)
        .where(F.col("sheet_name").startswith(PRICE_SHEET_PREFIX))
        .select("sheet_id", "sheet_name")
    )


def claim_sheets(catalog: DataFrame) -> DataFrame:
    """The tracker, archive and template sheets as (sheet_type, sheet_id); each must exist."""
    spark = catalog.sparkSession
    wanted = spark.createDataFrame(
        [("tracker", TRACKER_SHEET), ("archive", ARCHIVE_SHEET), ("template", TEMPLATE_SHEET)],
        "sheet_type string, sheet_name string",
    )
    resolved = resolve_sheet_names(catalog, wanted.select("sheet_name"))
    return wanted.join(resolved, "sheet_name").select("sheet_type", "sheet_id")


def column_catalog(columns: DataFrame) -> DataFrame:
    """Column catalog with defaults: type TEXT_NUMBER and index 0 when missing."""
    return columns.select(
        "sheet_id",
        "column_id",
        "title",
        F.coalesce("col_type", F.lit(DEFAULT_COLUMN_TYPE)).alias("col_type"),
        F.coalesce("col_index", F.lit(0)).cast("int").alias("col_index"),
    )


def title_columns(columns: DataFrame) -> DataFrame:
    """Per sheet and title, the column that holds it: greatest index (missing as 0), then greatest id."""
    return columns.groupBy("sheet_id", "title").agg(
        F.max_by("column_id", F.struct(F.coalesce("col_index", F.lit(0)), "column_id")).alias("column_id")
    )


def cell_at(cells: Column, column_id: Column) -> Column:
    """The first cell of a row in the given column, or null."""
    return F.get(F.filter(cells, lambda c: c["columnId"] == column_id), 0)


def sheet_cells(rows: DataFrame, columns: DataFrame) -> DataFrame:
    """All cells in long form, titled by the column catalog ('col_<id>' for unknown columns).

    ``cell_text`` is the display value, else the value.
    """
    cells = rows.select(
        "sheet_id",
        "row_id",
        F.coalesce("row_number", F.lit(0)).alias("row_number"),
        "parent_id",
        F.coalesce("indent", F.lit(0)).alias("indent"),
        F.posexplode("cells").alias("cell_pos", "cell"),
    ).select("*", F.col("cell.columnId").alias("column_id"))
    titles = columns.select("sheet_id", "column_id", F.col("title").alias("catalog_title"))
    return cells.join(titles, ["sheet_id", "column_id"], "left").select(
        "sheet_id",
        "row_id",
        "row_number",
        "parent_id",
        "indent",
        "column_id",
        F.coalesce("catalog_title", F.concat(F.lit("col_"), F.col("column_id").cast("string"))).alias("title"),
        F.coalesce("cell.displayValue", "cell.value").alias("cell_text"),
        F.col("cell.formula").alias("formula"),
        F.col("cell.hyperlink.url").alias("url"),
        F.col("cell.value").alias("value"),
        "cell_pos",
    )


def sheet_to_wide(rows: DataFrame, columns: DataFrame, sheet_ids: DataFrame | None = None) -> DataFrame:
    """One row per sheet row with a column per title holding the cell value.

    Cells naming a column id absent from the catalog land in ``Column_<id>``. A
    title that repeats within a sheet takes the cell of its greatest-index column.
    The result's columns are planned from the catalog, so the rows are not shuffled;
    only their distinct unknown column ids are looked for first.
    """
    if sheet_ids is not None:
        rows = rows.join(sheet_ids.select("sheet_id"), "sheet_id", "left_semi")
        columns = columns.join(sheet_ids.select("sheet_id"), "sheet_id", "left_semi")
    by_title = title_columns(columns).groupBy("sheet_id").agg(
        F.map_from_entries(F.collect_list(F.struct("title", "column_id"))).alias("_by_title")
    )
    known = columns.groupBy("sheet_id").agg(F.collect_set("column_id").alias("_known"))
    laid_out = rows.join(known.join(by_title, "sheet_id"), "sheet_id", "left").withColumn(
        "_known", F.coalesce("_known", F.array().cast("array<bigint>"))
    )
    ids = F.transform("cells", lambda cell: cell["columnId"])
    unknown = laid_out.select(F.explode(F.array_except(ids, "_known")).alias("id")).where("id is not null").distinct()
    titles = columns.join(rows.select("sheet_id").distinct(), "sheet_id", "left_semi").select("title").distinct()
    cells = F.col("cells")
    wide = {r["title"]: cell_at(cells, F.try_element_at("_by_title", F.lit(r["title"])))["value"] for r in titles.collect()}
    for r in unknown.collect():
        value = F.when(~F.array_contains("_known", r["id"]), cell_at(cells, F.lit(r["id"]))["value"])
        name = f"Column_{r['id']}"
        wide[name] = F.coalesce(wide[name], value) if name in wide else value
    return laid_out.select(
        "sheet_id", F.col("row_id").alias("_row_id"), *(wide[name].alias(name) for name in sorted(wide))
    )


def template_outline(rows: DataFrame, catalog: DataFrame) -> DataFrame:
    """Template rows in sheet order: 1-based position, row id, indent level and cell count."""
    template = claim_sheets(catalog).where(F.col("sheet_type") == "template").select("sheet_id")
    order = Window.partitionBy("sheet_id").orderBy(F.col("row_number").asc_nulls_last(), F.col("row_id"))
    return (
        rows.join(template, "sheet_id", "left_semi")
        .select(
            "sheet_id",
            F.row_number().over(order).cast("int").alias("template_row_index"),
            "row_id",
            F.col("indent").cast("int").alias("indent_level"),
            F.size("cells").cast("int").alias("num_cells"),
            "cells",
        )
    )


def land_raw_sheets(rows: DataFrame, catalog: DataFrame, run_ts: Column) -> DataFrame:
    """Each sheet row as fetched, with its sheet name and cells as JSON, stamped with the run time."""
    names = catalog.select("sheet_id", "sheet_name").dropDuplicates(["sheet_id"])
    return rows.join(names, "sheet_id", "left").select(
        "sheet_id",
        "sheet_name",
        "row_id",
        "row_number",
        "parent_id",
        "indent",
        F.to_json("cells").alias("cells_json"),
        run_ts.cast("timestamp").alias("extracted_at"),
    )


def row_title_text(rows: DataFrame, columns: DataFrame, title: str) -> DataFrame:
    """Per row, the text (display value, else value) of its cell under ``title``; null if none."""
    chosen = title_columns(columns).where(F.col("title") == title).select(
        "sheet_id", F.col("column_id").alias("_title_col")
    )
    joined = rows.select("sheet_id", "row_id", "cells").join(F.broadcast(chosen), "sheet_id", "left")
    cell = cell_at(F.col("cells"), F.col("_title_col"))
    return joined.select("row_id", F.coalesce(cell["displayValue"], cell["value"]).alias("name"))


def row_statuses(rows: DataFrame, columns: DataFrame, title: str = STATUS_TITLE) -> DataFrame:
    """``row_id, row_number, status`` of sheet rows; of several status cells in a row the last counts."""
    chosen = title_columns(columns).where(F.col("title") == title).select("sheet_id", F.col("column_id").alias("status_column"))
    found = F.try_element_at(F.filter("cells", lambda c: c["columnId"] == F.col("status_column")), F.lit(-1))
    return rows.join(chosen, "sheet_id", "left").select(
        "row_id", "row_number", F.coalesce(found["displayValue"], found["value"]).alias("status")
    )
