"""Price sync jobs: from price sheets to the rows appended to the price history.

Each public function takes a session and the folder holding the input tables and
returns a DataFrame; the sync jobs write their outputs first and return them as stored.
"""

from __future__ import annotations

import logging
from datetime import datetime, timezone

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from plantkit.operators import prices as ops
from plantkit.session import fresh_path, shared_path, use_utc
from plantkit.sources import documents as docs
from plantkit.sources import sheets as sheet_src
from plantkit.sources import stage
from plantkit.sources.tables import read_table

log = logging.getLogger(__name__)


def _sheets(spark: SparkSession, base: str):
    use_utc(spark)
    return (
        read_table(spark, base, "sheet_catalog"),
        read_table(spark, base, "sheet_columns"),
        read_table(spark, base, "sheet_rows"),
    )


def _history(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "price_history")


def _now() -> datetime:
    return datetime.now(timezone.utc).replace(microsecond=0, tzinfo=None)


def resolve_sheet_names(spark: SparkSession, base: str, wanted: list[str] | None = None) -> DataFrame:
    """Wanted sheet names to ids; by default every price sheet and the three claim sheets."""
    catalog, _, _ = _sheets(spark, base)
    if wanted is None:
        names = sheet_src.default_wanted_names(catalog)
    else:
        names = spark.createDataFrame([(n,) for n in wanted], "sheet_name string")
    return sheet_src.resolve_sheet_names(catalog, names)


def normalize_date_headers(spark: SparkSession, base: str) -> DataFrame:
    catalog, columns, _ = _sheets(spark, base)
    return ops.normalize_date_headers(catalog, columns).select("sheet_id", "column_id", "title", "new_title")


def parse_date_label(spark: SparkSession, base: str) -> DataFrame:
    catalog, columns, _ = _sheets(spark, base)
    return ops.parse_date_labels(catalog, columns)


def unpivot_dated(spark: SparkSession, base: str) -> DataFrame:
    return ops.unpivot_dated(*_sheets(spark, base))


def subplant_values(spark: SparkSession, base: str) -> DataFrame:
    return ops.subplant_values(*_sheets(spark, base))


def price_candidates(spark: SparkSession, base: str) -> DataFrame:
    return ops.price_candidates(*_sheets(spark, base))


def new_price_keys(spark: SparkSession, base: str) -> DataFrame:
    return ops.new_price_keys(price_candidates(spark, base), _history(spark, base))


def latest_price_per_series(spark: SparkSession, base: str) -> DataFrame:
    use_utc(spark)
    return ops.latest_price_per_series(_history(spark, base))


def changed_prices(spark: SparkSession, base: str, tol: float = ops.PRICE_TOLERANCE) -> DataFrame:
    history = _history(spark, base)
    new_keys = ops.new_price_keys(price_candidates(spark, base), history)
    changed = ops.changed_prices(new_keys, ops.latest_price_per_series(history), tol)
    return changed.select(
        "row_id", "column_id", "GlobalPlantcode", "Subplant", "PriceStartDate", "EconomicThresholdPrice", "latest_price"
    )


def plant_attributes(spark: SparkSession, base: str) -> DataFrame:
    use_utc(spark)
    return ops.plant_attributes(_history(spark, base))


def _sync(candidates: DataFrame, history: DataFrame, tol: float, observe: dict | None = None) -> DataFrame:
    if observe is None:
        return ops.sync_rows(candidates, history, tol)
    return ops.sync_rows(
        candidates, history, tol, lambda df, name: df.observe(observe[name], F.count(F.lit(1)).alias("n"))
    )


def price_sync(spark: SparkSession, base: str, tol: float = ops.PRICE_TOLERANCE) -> DataFrame:
    """Run the sync into a new history snapshot and return the rows it appended."""
    appended = fresh_path(spark, "price_sync_rows")
    run_price_sync(spark, base, fresh_path(spark, "price_history"), tol, appended_out=appended)
    return spark.read.parquet(appended)


def updated_price_history(spark: SparkSession, base: str) -> DataFrame:
    """Run the sync and return the new history snapshot: stored rows plus appended rows."""
    snapshot = fresh_path(spark, "price_history")
    run_price_sync(spark, base, snapshot)
    return spark.read.parquet(snapshot)


def publish_price_documents(spark: SparkSession, base: str, documents: DataFrame, out_dir: str | None = None) -> DataFrame:
    """Run the sync, append its rows to the plants' table documents and return all rows of the written documents.

    ``documents``: the stored ones, by GlobalPlantcode. They are written to a new folder.
    """
    lines = price_sync(spark, base).select("GlobalPlantcode", ops.history_line().alias("line"))
    path = out_dir or fresh_path(spark, "price_documents")
    docs.append_rows(documents, lines, "GlobalPlantcode").write.mode("errorifexists").parquet(path)
    return docs.table_rows(spark.read.parquet(path), ops.HISTORY_SCHEMA)


def price_history_as_of(spark: SparkSession, base: str) -> DataFrame:
    """Sheet prices beside the stored price in force on their start date."""
    return ops.price_history_as_of(price_candidates(spark, base), _history(spark, base))


def price_reconciliation(spark: SparkSession, base: str) -> DataFrame:
    """Where sheets and history disagree: corrections that an append-only sync never applies."""
    return ops.price_reconciliation(price_candidates(spark, base), _history(spark, base))


def price_stats(spark: SparkSession, base: str) -> DataFrame:
    return ops.price_stats(price_candidates(spark, base))


def export_price_rows(spark: SparkSession, base: str, out_dir: str | None = None) -> DataFrame:
    """The rows to append as JSON lines, written to a JSON-lines folder and read back."""
    lines = ops.export_rows(_sync(price_candidates(spark, base), _history(spark, base), ops.PRICE_TOLERANCE))
    path = out_dir or fresh_path(spark, "price_export")
    stage.write_json_lines(lines, path)
    return spark.read.schema("line string").text(path).withColumnRenamed("value", "line")


def price_csv_snapshot(
    spark: SparkSession, base: str, run_ts: datetime | None = None, folder: str | None = None
) -> DataFrame:
    """Stage the price candidates as a timestamped CSV snapshot and read it back."""
    candidates = price_candidates(spark, base)
    path = stage.write_csv_snapshot(candidates, folder or fresh_path(spark, "price_csv"), run_ts or _now())
    return stage.read_csv_snapshot(spark, path, candidates.schema)


def replace_stage_table(spark: SparkSession, base: str, name: str = "price_candidates", root: str | None = None) -> DataFrame:
    """Overwrite the named stage table with the price candidates and read it back."""
    path = f"{(root or shared_path(spark, 'stages')).rstrip('/')}/{name}"
    return stage.replace_table(price_candidates(spark, base), path)


def run_price_sync(
    spark: SparkSession,
    base: str,
    history_out: str,
    tol: float = ops.PRICE_TOLERANCE,
    export_dir: str | None = None,
    appended_out: str | None = None,
) -> dict:
    """Run the price sync and write the updated history as a new snapshot.

    The stored history is read from ``base`` and never rewritten. The appended rows are
    stored once, in ``appended_out``; the snapshot in ``history_out`` and the JSON lines in
    ``export_dir`` are made from them. Logs and returns the candidate, new-key, changed and
    appended counts.
    """
    observe = {n: Observation(n) for n in ("candidates", "new_keys", "changed", "appended")}
    history = _history(spark, base)
    path = appended_out or fresh_path(spark, "price_sync_rows")
    _sync(price_candidates(spark, base), history, tol, observe).write.mode("errorifexists").parquet(path)
    counts = {n: seen.get.get("n", 0) for n, seen in observe.items()}
    appended = spark.read.parquet(path)
    ops.append_history(history, appended).write.mode("errorifexists").parquet(history_out)
    if export_dir:
        stage.write_json_lines(ops.export_rows(appended), export_dir)
    log.info("price sync: %s", counts)
    return counts


def price_schedule(spark: SparkSession, base: str) -> DataFrame:
    """Every plant's threshold prices after the sync, as periods with a start and an end."""
    return ops.price_schedule(updated_price_history(spark, base))
