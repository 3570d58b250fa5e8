"""Price sync: price sheets with one column per effective date, reconciled with a
stored, append-only, effective-dated price history.

Sheet rows are reshaped inside each row against a per-sheet layout, so the sheets
are read in one pass; only the history comparison shuffles, and it compares
candidates with one pre-aggregated row per price series.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from plantkit.functions import dates, labels
from plantkit.functions.text import decimal_or_null, is_decimal_text, truncated_int
from plantkit.session import cut_lineage
from plantkit.sources.sheets import cell_at, price_sheets, title_columns

# Identifier columns of a price sheet; their titles are never read as dates.
ID_TITLES = ("QENEL", "Market Entity", "Internal Name", "Plant Code", "Subplant", "GlobalPlantcode")

# Fixed renames applied after date normalization, in order.
HEADER_RENAMES = (("Plant Code", "GlobalPlantcode"), ("Before 12/16/24", "10/1/24"))

# Identifier titles and the output columns they fill.
ID_FIELDS = (
    ("qenel", "QENEL"),
    ("market_entity", "Market Entity"),
    ("internal_name", "Internal Name"),
    ("plant_code", "Plant Code"),
    ("subplant_text", "Subplant"),
)

SERIES_KEYS = ("GlobalPlantcode", "Subplant")
HISTORY_KEYS = ("GlobalPlantcode", "Subplant", "PriceStartDate")
ATTRIBUTES = ("ElementCode", "PlantName", "PlantCode")
HISTORY_COLUMNS = (
    "ElementCode",
    "PlantName",
    "GlobalPlantcode",
    "PlantCode",
    "Subplant",
    "PriceStartDate",
    "EconomicThresholdPrice",
)
HISTORY_SCHEMA = (
    "ElementCode string, PlantName string, GlobalPlantcode string, PlantCode string, Subplant int, "
    "PriceStartDate timestamp_ntz, EconomicThresholdPrice double"
)
CANDIDATE_COLUMNS = (
    "sheet_id",
    "row_id",
    "column_id",
    "InternalName",
    "GlobalPlantcode",
    "Subplant",
    "PriceStartDate",
    "EconomicThresholdPrice",
)

PRICE_TOLERANCE = 0.001


def normalize_date_headers(catalog: DataFrame, columns: DataFrame) -> DataFrame:
    """Every price-sheet header with its normalized title (M/D/YY dates, fixed renames)."""
    cols = columns.join(price_sheets(catalog).select("sheet_id"), "sheet_id", "left_semi")
    cols = dates.with_header_date_label(cols, "title", "_date_label")
    title = F.col("title")
    cols = cols.withColumn(
        "_searched", F.when(title.isin(*ID_TITLES), title).otherwise(F.coalesce("_date_label", "title"))
    )
    renames = F.create_map(*[F.lit(x) for pair in HEADER_RENAMES for x in pair])
    new_title = F.coalesce(F.try_element_at(renames, F.col("_searched")), F.col("_searched"))
    return cols.select("sheet_id", "column_id", "title", new_title.alias("new_title"), "col_index")


def dated_headers(catalog: DataFrame, columns: DataFrame) -> DataFrame:
    """Normalized price-sheet headers with the start date of dated ones, stored once.

    The column catalog is small metadata; storing it keeps the header searches from
    being re-inlined into every consumer of the layout.
    """
    heads = normalize_date_headers(catalog, columns)
    heads = heads.withColumn("PriceStartDate", dates.parse_date_label(F.col("new_title")))
    return cut_lineage(heads)


def parse_date_labels(catalog: DataFrame, columns: DataFrame) -> DataFrame:
    """Distinct normalized date labels with their midnight start date (null if invalid)."""
    heads = normalize_date_headers(catalog, columns)
    return (
        heads.where(dates.is_date_label(F.col("new_title")))
        .select(F.col("new_title").alias("label"))
        .distinct()
        .select("label", dates.parse_date_label(F.col("label")).alias("price_start_date"))
    )


def price_layout(catalog: DataFrame, columns: DataFrame) -> DataFrame:
    """Per price sheet: the column id of each identifier title and the list of dated columns.

    One row per sheet, sized by the sheet's column count, so it is broadcast to the
    row scan.
    """
    heads = dated_headers(catalog, columns)
    chosen = title_columns(columns.join(heads.select("sheet_id").distinct(), "sheet_id", "left_semi"))
    ids = chosen.groupBy("sheet_id").agg(
        *[F.max(F.when(F.col("title") == title, F.col("column_id"))).alias(f"{alias}_col") for alias, title in ID_FIELDS]
    )
    dated = (
        heads.where(F.col("PriceStartDate").isNotNull())
        .groupBy("sheet_id")
        .agg(
            F.array_sort(
                F.collect_list(
                    F.struct(
                        F.coalesce("col_index", F.lit(0)).alias("pos"),
                        "column_id",
                        "PriceStartDate",
                    )
                )
            ).alias("dated")
        )
    )
    sheets = heads.select("sheet_id").distinct()
    return (
        sheets.join(ids, "sheet_id", "left")
        .join(dated, "sheet_id", "left")
        .withColumn("dated", F.coalesce("dated", F.array().cast(dated.schema["dated"].dataType)))
    )


def price_rows(catalog: DataFrame, columns: DataFrame, rows: DataFrame) -> DataFrame:
    """One row per price-sheet row: identifier cell values and the (date, price text) pairs."""
    return laid_out_rows(price_layout(catalog, columns), rows)


def laid_out_rows(layout: DataFrame, rows: DataFrame) -> DataFrame:
    """``price_rows`` by a layout that ``price_layout`` made before."""
    joined = rows.select("sheet_id", "row_id", "cells").join(F.broadcast(layout), "sheet_id")
    cells = F.col("cells")
    id_values = [cell_at(cells, F.col(f"{alias}_col"))["value"].alias(alias) for alias, _ in ID_FIELDS]
    dated = F.transform(
        F.col("dated"),
        lambda d: F.struct(
            d["column_id"].alias("column_id"),
            d["PriceStartDate"].alias("PriceStartDate"),
            cell_at(cells, d["column_id"])["value"].alias("price_text"),
        ),
    )
    return joined.select("sheet_id", "row_id", *id_values, dated.alias("dated"))


def unpivot_dated(catalog: DataFrame, columns: DataFrame, rows: DataFrame) -> DataFrame:
    """One row per price-sheet row and dated column, raw price text and nulls kept."""
    return price_rows(catalog, columns, rows).select(
        "sheet_id",
        "row_id",
        *[alias for alias, _ in ID_FIELDS],
        F.explode("dated").alias("d"),
    ).select(
        "sheet_id",
        "row_id",
        F.col("d.column_id").alias("column_id"),
        "qenel",
        "market_entity",
        "internal_name",
        "plant_code",
        "subplant_text",
        F.col("d.PriceStartDate").alias("PriceStartDate"),
        F.col("d.price_text").alias("price_text"),
    )


SUBPLANT_ERROR = "price sheet row with a missing or non-numeric Subplant"


def subplant_values(catalog: DataFrame, columns: DataFrame, rows: DataFrame) -> DataFrame:
    """Typed subplant of every price-sheet row; a missing or non-numeric one fails the run."""
    return price_rows(catalog, columns, rows).select(
        "sheet_id",
        "row_id",
        "subplant_text",
        truncated_int(F.col("subplant_text"), SUBPLANT_ERROR).alias("Subplant"),
    )


def price_candidates(catalog: DataFrame, columns: DataFrame, rows: DataFrame) -> DataFrame:
    """Typed price candidates; cells without a decimal price give no row.

    The subplant check sits in the generator's input, so it runs on every
    price-sheet row, including rows that yield no candidate.
    """
    return typed_candidates(price_rows(catalog, columns, rows))


def typed_candidates(pr: DataFrame) -> DataFrame:
    """The candidates of ``price_rows``."""
    checked = F.when(is_decimal_text(F.col("subplant_text")), F.col("dated")).otherwise(
        F.raise_error(F.concat(F.lit(SUBPLANT_ERROR + ": "), F.coalesce("subplant_text", F.lit("null"))))
    )
    exploded = pr.select(
        "sheet_id",
        "row_id",
        "internal_name",
        "plant_code",
        decimal_or_null(F.col("subplant_text")).cast("int").alias("Subplant"),
        F.explode(checked).alias("d"),
    )
    price = decimal_or_null(F.col("d.price_text"))
    return exploded.where(price.isNotNull()).select(
        "sheet_id",
        "row_id",
        F.col("d.column_id").alias("column_id"),
        F.col("internal_name").alias("InternalName"),
        F.col("plant_code").alias("GlobalPlantcode"),
        "Subplant",
        F.col("d.PriceStartDate").alias("PriceStartDate"),
        price.alias("EconomicThresholdPrice"),
    )


def _null_safe_on(left: DataFrame, right: DataFrame, keys) -> Column:
    cond = None
    for k in keys:
        c = left[k].eqNullSafe(right[k])
        cond = c if cond is None else cond & c
    return cond


def new_price_keys(candidates: DataFrame, history: DataFrame) -> DataFrame:
    """Candidates whose (plant, subplant, start date) is not stored yet; nulls match nulls."""
    stored = history.select(*HISTORY_KEYS).distinct()
    return candidates.join(stored, _null_safe_on(candidates, stored, HISTORY_KEYS), "left_anti")


def latest_price_per_series(history: DataFrame) -> DataFrame:
    """Latest stored price per (GlobalPlantcode, Subplant).

    Among rows with a price: greatest start date, a null date ranking above all
    dates, ties to the greatest price. Partial aggregation keeps a hot series cheap.
    """
    price = F.col("EconomicThresholdPrice")
    date = F.col("PriceStartDate")
    rank = F.when(price.isNotNull(), F.struct(date.isNull().alias("undated"), date.alias("d"), price.alias("p")))
    return (
        history.where(F.col("GlobalPlantcode").isNotNull() & F.col("Subplant").isNotNull())
        .groupBy(*SERIES_KEYS)
        .agg(
            F.max(date).alias("latest_date"),
            F.max_by(price, rank).alias("latest_price"),
            F.count(F.lit(1)).alias("rows"),
        )
    )


def changed_prices(new_keys: DataFrame, latest: DataFrame, tol: float = PRICE_TOLERANCE) -> DataFrame:
    """New-key candidates whose series has no latest price or moved by more than ``tol``."""
    joined = new_keys.join(latest.select(*SERIES_KEYS, "latest_price"), list(SERIES_KEYS), "left")
    return joined.where(
        F.col("latest_price").isNull() | (F.abs(F.col("EconomicThresholdPrice") - F.col("latest_price")) > tol)
    )


def plant_attributes(history: DataFrame) -> DataFrame:
    """Distinct attribute tuples per plant and how many tuples each plant has."""
    tuples = history.select("GlobalPlantcode", *ATTRIBUTES).distinct()
    per_plant = tuples.groupBy("GlobalPlantcode").agg(F.count(F.lit(1)).alias("tuples"))
    return tuples.join(per_plant, "GlobalPlantcode").select("GlobalPlantcode", *ATTRIBUTES, "tuples")


def enrich_from_history(changed: DataFrame, history: DataFrame) -> DataFrame:
    """One output row per stored attribute tuple of the plant, or one with null attributes."""
    tuples = history.select("GlobalPlantcode", *ATTRIBUTES).distinct().withColumnRenamed("GlobalPlantcode", "_gpc")
    joined = changed.join(tuples, changed["GlobalPlantcode"].eqNullSafe(tuples["_gpc"]), "left")
    return joined.select(
        F.col("ElementCode").cast("string"),
        F.col("PlantName").cast("string"),
        F.col("GlobalPlantcode").cast("string"),
        F.col("PlantCode").cast("string"),
        F.col("Subplant").cast("int"),
        F.col("PriceStartDate").cast("timestamp_ntz"),
        F.col("EconomicThresholdPrice").cast("double"),
    )


def history_for(candidates: DataFrame, history: DataFrame, keys) -> DataFrame:
    """History rows whose key (null-safe) occurs among the candidates.

    The sheet candidates are few while the stored history grows without bound; the
    candidates' distinct keys are broadcast after a size check, so the history is
    filtered where it is read instead of being shuffled whole.
    """
    wanted = candidates.select(*keys).distinct()
    return history.join(wanted, _null_safe_on(history, wanted, keys), "left_semi")


def sync_rows(candidates: DataFrame, history: DataFrame, tol: float = PRICE_TOLERANCE, observe=None) -> DataFrame:
    """Rows to append: new keys whose price moved from the series' latest price, with attributes.

    The candidates (sheet-sized) are stored once, since the key filters and the
    diff all read them.
    """
    candidates = cut_lineage(candidates)
    series_history = history_for(candidates, history, SERIES_KEYS)
    if observe:
        candidates = observe(candidates, "candidates")
    new_keys = new_price_keys(candidates, series_history)
    if observe:
        new_keys = observe(new_keys, "new_keys")
    changed = changed_prices(new_keys, latest_price_per_series(series_history), tol)
    if observe:
        changed = observe(changed, "changed")
    out = enrich_from_history(changed, history_for(candidates, history, ("GlobalPlantcode",)))
    if observe:
        out = observe(out, "appended")
    return out


def append_history(history: DataFrame, new_rows: DataFrame) -> DataFrame:
    """Stored rows plus appended rows, aligned by column name, nothing deduplicated."""
    return history.select(*HISTORY_COLUMNS).unionByName(new_rows.select(*HISTORY_COLUMNS))


def price_history_as_of(candidates: DataFrame, history: DataFrame, tol: float = PRICE_TOLERANCE) -> DataFrame:
    """Each candidate with the stored price of its series in force on its start date.

    The stored prices are first reduced to one per series and date, so the window over a
    series holds at most its distinct dates, however often they are stored.
    """
    candidates = cut_lineage(candidates)
    price, date = F.col("EconomicThresholdPrice"), F.col("PriceStartDate")
    dated = (
        history_for(candidates, history, SERIES_KEYS)
        .where(date.isNotNull() & price.isNotNull() & ~F.isnan(price))
        .groupBy(*HISTORY_KEYS)
        .agg(F.max(price).alias("in_force_price"))
        .withColumn("in_force_since", date)
    )
    wanted = candidates.select(*HISTORY_KEYS).distinct()
    stored = F.when(F.col("in_force_since").isNotNull(), F.struct("in_force_price", "in_force_since"))
    in_force = wanted.join(dated, list(HISTORY_KEYS), "full").select(
        *HISTORY_KEYS, F.last(stored, ignorenulls=True).over(Window.partitionBy(*SERIES_KEYS).orderBy(date)).alias("stored")
    )
    moved = F.col("stored").isNull() | (F.abs(price - F.col("stored.in_force_price")) > tol)
    return candidates.join(in_force, list(HISTORY_KEYS), "left").select(
        "row_id", "column_id", *HISTORY_KEYS, price.alias("EconomicThresholdPrice"), "stored.*", moved.alias("moved")
    )


def price_reconciliation(candidates: DataFrame, history: DataFrame, tol: float = PRICE_TOLERANCE) -> DataFrame:
    """Sheet prices against stored prices, one row per plant, subplant and start date on either side."""
    price = F.col("EconomicThresholdPrice")
    usable = F.when(~F.isnan(price), price)
    nothing = F.lit(None).cast("double")
    sheet = candidates.select(*HISTORY_KEYS, F.lit(True).alias("on_sheet"), usable.alias("sheet"), nothing.alias("stored"))
    stored = history.select(*HISTORY_KEYS, F.lit(False).alias("on_sheet"), nothing.alias("sheet"), usable.alias("stored"))
    sides = (
        sheet.unionByName(stored)
        .groupBy(*HISTORY_KEYS)
        .agg(
            F.count_if("on_sheet").alias("sheet_count"),
            F.count_if(~F.col("on_sheet")).alias("stored_count"),
            F.min("sheet").alias("sheet_min"),
            F.max("sheet").alias("sheet_max"),
            F.min("stored").alias("stored_min"),
            F.max("stored").alias("stored_max"),
        )
    )
    spread = F.greatest("sheet_max", "stored_max") - F.least("sheet_min", "stored_min")
    both_priced = F.col("sheet_min").isNotNull() & F.col("stored_min").isNotNull()
    return sides.withColumn(
        "status",
        F.when(F.col("stored_count") == 0, "sheet_only")
        .when(F.col("sheet_count") == 0, "stored_only")
        .when(both_priced & (spread <= tol), "agrees")
        .otherwise("differs"),
    )


def price_stats(candidates: DataFrame) -> DataFrame:
    """Price range and mean, distinct plants, date range and report labels (one row)."""
    stats = candidates.agg(
        F.count(F.lit(1)).alias("rows"),
        F.min("EconomicThresholdPrice").alias("min_price"),
        F.max("EconomicThresholdPrice").alias("max_price"),
        F.avg("EconomicThresholdPrice").alias("avg_price"),
        F.count_distinct("GlobalPlantcode").alias("plants"),
        F.min("PriceStartDate").alias("first_date"),
        F.max("PriceStartDate").alias("last_date"),
    )
    return stats.select(
        "*",
        labels.money_range(F.col("min_price"), F.col("max_price")).alias("price_range"),
        labels.date_range(F.col("first_date"), F.col("last_date")).alias("date_range"),
    )


def history_line() -> Column:
    """A history row as a JSON object; dates as yyyy-MM-ddTHH:mm:ss, missing values and NaN as null."""
    price = F.col("EconomicThresholdPrice")
    record = F.struct(
        "ElementCode",
        "PlantName",
        "GlobalPlantcode",
        "PlantCode",
        "Subplant",
        F.date_format("PriceStartDate", "yyyy-MM-dd'T'HH:mm:ss").alias("PriceStartDate"),
        F.when(~F.isnan(price), price).alias("EconomicThresholdPrice"),
    )
    return F.to_json(record, {"ignoreNullFields": "false"})


def export_rows(sync_rows: DataFrame) -> DataFrame:
    """Rows to append as JSON lines."""
    return sync_rows.select(history_line().alias("line"))


def price_schedule(history: DataFrame) -> DataFrame:
    """The periods in which each plant and subplant had one price; the last has no end.

    Rows without a plant, subplant, date or price are ignored; of several prices on a date the
    greatest counts; equal prices in a row form one period.
    """
    series, price = ("GlobalPlantcode", "Subplant"), F.col("EconomicThresholdPrice")
    in_time = Window.partitionBy(*series).orderBy("PriceStartDate")
    return (
        history.dropna(subset=[*series, "PriceStartDate", "EconomicThresholdPrice"])
        .where(~F.isnan(price))
        .groupBy(*series, "PriceStartDate")
        .agg(F.max(price).alias("EconomicThresholdPrice"))
        .withColumn("before", F.lag(price).over(in_time))
        .where(F.col("before").isNull() | (F.col("before") != price))
        .select(
            *series,
            F.col("PriceStartDate").alias("valid_from"),
            F.lead("PriceStartDate").over(in_time).alias("valid_to"),
            "EconomicThresholdPrice",
        )
    )
