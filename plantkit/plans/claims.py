"""Claim sync jobs: from outage records and the tracker sheets to a plan of tracker
adds and updates, their cells, the task template under new claims and a report.

``ClaimSync`` reads the inputs once and builds each stage lazily; the module-level
functions are the individual jobs, each taking a session and the input folder.
"""

from __future__ import annotations

from datetime import datetime, timezone
from functools import cached_property
from hashlib import md5

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from plantkit.functions import fields as rules
from plantkit.functions.values import as_text
from plantkit.operators import acknowledgements as ak
from plantkit.operators import claims as cl
from plantkit.operators import hierarchy as hi
from plantkit.operators import metrics as me
from plantkit.operators import outages as ou
from plantkit.operators import tracker as tr
from plantkit.session import cut_lineage, fresh_path, shared_path, use_utc
from plantkit.sources import records as rec
from plantkit.sources import sheets as sh
from plantkit.sources import stage
from plantkit.sources.tables import read_table


# The months of sensor readings set against outages, UTC.
TELEMETRY_START = datetime(2024, 7, 1, tzinfo=timezone.utc)
TELEMETRY_END = datetime(2024, 10, 1, tzinfo=timezone.utc)


def _instant(ts: datetime) -> Column:
    """A run time as a UTC instant, whatever the driver's own time zone; without a zone it counts as UTC."""
    aware = ts if ts.tzinfo else ts.replace(tzinfo=timezone.utc)
    return F.timestamp_micros(F.lit(round(aware.timestamp() * 1_000_000)))


def _now() -> datetime:
    return datetime.now(timezone.utc).replace(microsecond=0, tzinfo=None)


class ClaimSync:
    """The stages of one claim sync over the tables in ``base``.

    ``records``, ``manual`` and ``tracked`` take the place of the stored outage records, of the
    hand-kept list and of the sheets' deduplicated keys; ``added`` holds the ``claim_id`` of claims
    that earlier syncs added and the exported tracker does not show yet.
    """

    def __init__(
        self,
        spark: SparkSession,
        base: str,
        claim_rules: cl.ClaimRules = cl.ClaimRules(),
        records: DataFrame | None = None,
        added: DataFrame | None = None,
        manual: DataFrame | None = None,
        tracked: DataFrame | None = None,
    ):
        use_utc(spark)
        self.spark = spark
        self.base = base
        self.rules = claim_rules
        self.given_records = records
        self.added = added
        self.given_manual = manual
        self.given_tracked = tracked

    def _t(self, name: str) -> DataFrame:
        return read_table(self.spark, self.base, name)

    @cached_property
    def records(self) -> DataFrame:
        return self._t("outage_records") if self.given_records is None else self.given_records

    @cached_property
    def record_fields(self) -> DataFrame:
        return self._t("record_fields")

    @cached_property
    def field_map(self) -> DataFrame:
        return self._t("field_map")

    @cached_property
    def manual(self) -> DataFrame:
        return self._t("manual_claims") if self.given_manual is None else self.given_manual

    @cached_property
    def catalog(self) -> DataFrame:
        return self._t("sheet_catalog")

    @cached_property
    def columns(self) -> DataFrame:
        return self._t("sheet_columns")

    @cached_property
    def rows(self) -> DataFrame:
        return self._t("sheet_rows")

    # -- records -------------------------------------------------------------
    @cached_property
    def current(self) -> DataFrame:
        return rec.current_records(self.records)

    @cached_property
    def eligible(self) -> DataFrame:
        return cl.eligible_claims(self.records, self.record_fields, self.rules)

    @cached_property
    def open_ids(self) -> DataFrame:
        return cl.open_claim_ids(self.eligible, self.manual)

    @cached_property
    def lookup(self) -> DataFrame:
        return cl.lookup_details(self.open_ids, self.current)

    @cached_property
    def found(self) -> DataFrame:
        return cl.found_claims(self.lookup, self.current)

    @cached_property
    def normalized(self) -> DataFrame:
        """Cleaned fields of every found claim, stored once: names, cells and the upsert share them."""
        return cut_lineage(cl.normalize_claim_fields(self.found, self.record_fields, self.field_map))

    @cached_property
    def names(self) -> DataFrame:
        return cl.claim_names(self.found, self.normalized)

    @cached_property
    def mapped(self) -> DataFrame:
        return cl.map_fields(self.found, self.normalized, self.field_map, sh.NAME_TITLE)

    # -- sheets --------------------------------------------------------------
    @cached_property
    def keys(self) -> DataFrame:
        return tr.sheet_keys(self.catalog, self.columns, self.rows, self.field_map)

    @cached_property
    def tracker_rows(self) -> DataFrame:
        tracker = sh.claim_sheets(self.catalog).where(F.col("sheet_type") == "tracker")
        return self.rows.join(tracker, "sheet_id", "left_semi")

    @cached_property
    def deduped(self) -> DataFrame:
        keys = tr.dedupe_keys(self.keys) if self.given_tracked is None else self.given_tracked
        return keys if self.added is None else tr.with_added_claims(keys, self.added)

    @cached_property
    def active(self) -> DataFrame:
        return tr.exclude_archived(self.lookup.where(F.col("status") == "found"), self.deduped)

    @cached_property
    def batched(self) -> DataFrame:
        """The add/update plan with write batches, stored once: every later output reads it."""
        return cut_lineage(tr.assign_batches(tr.plan_upsert(self.active, self.deduped)))

    @cached_property
    def plan(self) -> DataFrame:
        return self.batched.select("claim_id", "record_id", "source", "operation", "sheet_row_id")

    @cached_property
    def matches(self) -> DataFrame:
        return tr.match_columns(self.catalog, self.columns, self.field_map)

    @cached_property
    def update_cells(self) -> DataFrame:
        return tr.update_cells(self.plan, self.mapped, self.matches)

    @cached_property
    def add_cells(self) -> DataFrame:
        return tr.add_cells(self.plan, self.mapped, self.matches)

    # -- template ------------------------------------------------------------
    @cached_property
    def outline(self) -> DataFrame:
        return sh.template_outline(self.rows, self.catalog)

    @cached_property
    def phases(self) -> DataFrame:
        return hi.assign_phase(self.outline)

    @cached_property
    def template_names(self) -> DataFrame:
        template = self.rows.join(self.outline.select("row_id"), "row_id", "left_semi")
        return sh.row_title_text(template, self.columns, sh.NAME_TITLE).withColumnRenamed("name", "task_name")

    @cached_property
    def adds(self) -> DataFrame:
        return self.plan.where(F.col("operation") == "add")

    @cached_property
    def expanded(self) -> DataFrame:
        return hi.expand_template(self.adds, self.phases, self.template_names)

    @cached_property
    def subtasks(self) -> DataFrame:
        return hi.subtask_counts(self.adds, self.expanded)

    # -- outcomes ------------------------------------------------------------
    def outcomes(self, acks: DataFrame) -> DataFrame:
        return tr.reconcile_outcomes(self.batched, acks)

    def summary(self, outcomes: DataFrame) -> DataFrame:
        parents = tr.successful_parents(outcomes)
        return me.sync_summary(self.lookup, self.deduped, self.batched, outcomes, self.subtasks, parents)

    def claim_sync(self) -> DataFrame:
        return self.batched.select(
            "claim_id", "record_id", "source", "operation", "sheet_row_id", F.col("batch_id").cast("int")
        )


# -- per-record field rules ------------------------------------------------------
def _record_report(spark: SparkSession, base: str, labels: dict[str, str], outputs) -> DataFrame:
    job = ClaimSync(spark, base)
    cur = rec.with_label_values(job.current, job.record_fields, labels)
    return cur.select("record_id", *[expr.alias(name) for name, expr in outputs])


def fill_missing(spark: SparkSession, base: str) -> DataFrame:
    return _record_report(
        spark, base, {"v_plant": rules.PLANT_NAME, "v_unit": rules.UNIT_NUMBER},
        [("plant_name", rules.fill_missing(as_text(F.col("v_plant")))),
         ("unit_number", rules.fill_missing(as_text(F.col("v_unit")), rules.MULTIPLE_UNITS))],
    )


def epoch_ms_to_iso(spark: SparkSession, base: str) -> DataFrame:
    return _record_report(
        spark, base, {"v_start": cl.START_DATE, "v_end": cl.END_DATE},
        [("actual_start_date", rules.epoch_ms_to_iso(F.col("v_start"))),
         ("actual_end_date", rules.epoch_ms_to_iso(F.col("v_end")))],
    )


def to_coordinate(spark: SparkSession, base: str) -> DataFrame:
    return _record_report(
        spark, base, {"v_lat": rules.LATITUDE, "v_lon": rules.LONGITUDE},
        [("latitude", rules.to_coordinate(F.col("v_lat"))), ("longitude", rules.to_coordinate(F.col("v_lon")))],
    )


def to_currency(spark: SparkSession, base: str) -> DataFrame:
    return _record_report(spark, base, {"v_cost": rules.COST}, [("cost_text", rules.to_currency(F.col("v_cost")))])


def ms_to_hours(spark: SparkSession, base: str) -> DataFrame:
    return _record_report(
        spark, base, {"v_down": rules.DOWNTIME}, [("downtime_hours", rules.ms_to_hours(F.col("v_down")))]
    )


def rich_text(spark: SparkSession, base: str) -> DataFrame:
    return _record_report(
        spark, base, {"v_desc": rules.DESCRIPTION}, [("description", rules.rich_text(F.col("v_desc"), F.col("v_desc_written")))]
    )


# -- claim selection -------------------------------------------------------------
def eligible_claims(spark: SparkSession, base: str) -> DataFrame:
    return ClaimSync(spark, base).eligible


def open_claim_ids(spark: SparkSession, base: str) -> DataFrame:
    return ClaimSync(spark, base).open_ids


def active_claims(spark: SparkSession, base: str) -> DataFrame:
    job = ClaimSync(spark, base)
    return cl.active_claims(job.eligible, job.manual)


def distinct_claim_ids(spark: SparkSession, base: str) -> DataFrame:
    job = ClaimSync(spark, base)
    return cl.distinct_claim_ids(job.eligible, job.manual)


def field_catalog(spark: SparkSession, base: str) -> DataFrame:
    job = ClaimSync(spark, base)
    return cl.field_catalog(job.record_fields, job.field_map)


def load_field_mapping(spark: SparkSession, base: str) -> DataFrame:
    return cl.load_field_mapping(ClaimSync(spark, base).field_map)


def records_to_table(spark: SparkSession, base: str) -> DataFrame:
    job = ClaimSync(spark, base)
    return cl.records_to_table(job.current, cl.field_catalog(job.record_fields, job.field_map))


def lookup_details(spark: SparkSession, base: str) -> DataFrame:
    return ClaimSync(spark, base).lookup


def claim_lookup_coverage(spark: SparkSession, base: str) -> DataFrame:
    return cl.claim_lookup_coverage(ClaimSync(spark, base).lookup)


def normalize_claim_fields(spark: SparkSession, base: str) -> DataFrame:
    return ClaimSync(spark, base).normalized


def claim_name(spark: SparkSession, base: str) -> DataFrame:
    return ClaimSync(spark, base).names


def map_fields(spark: SparkSession, base: str) -> DataFrame:
    return ClaimSync(spark, base).mapped


def json_safe_claims(spark: SparkSession, base: str) -> DataFrame:
    """Found claims with their current record and display name, rendered JSON-safe."""
    job = ClaimSync(spark, base)
    rows = (
        job.lookup.where(F.col("status") == "found")
        .join(job.current.select("record_id", F.parse_json("fields").alias("fields")), "record_id")
        .join(job.names, "claim_id")
    )
    return stage.json_safe(rows)


def land_raw_records(spark: SparkSession, base: str, run_ts: datetime | None = None, out_dir: str | None = None) -> DataFrame:
    """Land every fetched record with the run time; returns that run's rows as landed."""
    job = ClaimSync(spark, base)
    ts = run_ts or _now()
    path = out_dir or shared_path(spark, "raw_records", md5(base.encode()).hexdigest())
    landed = rec.land_raw_records(job.records, _instant(ts)).withColumns(
        {"landing_date": F.to_date("landed_at"), "landing_run": F.unix_micros("landed_at")}
    )
    stage.append_partition(landed, path, "landing_date", "landing_run")
    return (
        spark.read.parquet(path)
        .where(F.col("landed_at") == _instant(ts))
        .select("record_id", "fetched_at", "fields", "landed_at")
    )


# -- tracker ---------------------------------------------------------------------
def sheet_keys(spark: SparkSession, base: str) -> DataFrame:
    return ClaimSync(spark, base).keys


def dedupe_tracker_keys(spark: SparkSession, base: str) -> DataFrame:
    return ClaimSync(spark, base).deduped


def last_claim_rows(spark: SparkSession, base: str) -> DataFrame:
    return tr.last_claim_rows(ClaimSync(spark, base).keys)


def exclude_archived(spark: SparkSession, base: str) -> DataFrame:
    return ClaimSync(spark, base).active


def plan_upsert(spark: SparkSession, base: str) -> DataFrame:
    return ClaimSync(spark, base).plan.select("claim_id", "record_id", "operation", "sheet_row_id")


def assign_batches(spark: SparkSession, base: str) -> DataFrame:
    return ClaimSync(spark, base).batched.select("claim_id", "operation", "position", "batch_id")


def claim_sync(spark: SparkSession, base: str) -> DataFrame:
    """Run the whole sync into a new folder and return its plan of adds and updates."""
    return spark.read.parquet(run_claim_sync(spark, base, fresh_path(spark, "claim_sync"))["plan"])


def match_columns(spark: SparkSession, base: str) -> DataFrame:
    return ClaimSync(spark, base).matches


def update_cells(spark: SparkSession, base: str) -> DataFrame:
    return ClaimSync(spark, base).update_cells


def add_cells(spark: SparkSession, base: str) -> DataFrame:
    return ClaimSync(spark, base).add_cells


def apply_claim_upsert(spark: SparkSession, base: str, out_dir: str | None = None) -> DataFrame:
    """The tracker's claim rows after the sync, written as a new snapshot and read back."""
    job = ClaimSync(spark, base)
    tracked = tr.keyed_rows(job.catalog, job.columns, job.rows, job.field_map).where(F.col("sheet_type") == "tracker")
    layout = tr.tracker_layout(job.catalog, job.columns)
    result = tr.apply_upsert(tracked, layout, job.update_cells, job.adds, job.add_cells, job.names)
    path = out_dir or fresh_path(spark, "tracker_snapshot")
    result.write.mode("errorifexists").parquet(path)
    return spark.read.parquet(path)


def claim_task_tree(spark: SparkSession, base: str) -> DataFrame:
    job = ClaimSync(spark, base)
    names = sh.row_title_text(job.tracker_rows, job.columns, sh.NAME_TITLE)
    return tr.claim_task_tree(job.keys, job.tracker_rows, names)


def claim_progress(spark: SparkSession, base: str) -> DataFrame:
    """How far each claim in the tracker has come in its task plan, and what is next."""
    job = ClaimSync(spark, base)
    return tr.claim_progress(job.keys, claim_task_tree(spark, base), sh.row_statuses(job.tracker_rows, job.columns))


def claim_audit(spark: SparkSession, base: str) -> DataFrame:
    """Where every claim stands, to find tracker rows that the sync doubles or leaves behind."""
    job = ClaimSync(spark, base)
    plan = tr.plan_upsert(job.active, job.deduped)
    return tr.claim_audit(job.records.select("record_id").distinct(), job.eligible, job.manual, job.keys, plan)


# -- template --------------------------------------------------------------------
def template_outline(spark: SparkSession, base: str) -> DataFrame:
    return ClaimSync(spark, base).outline.select("template_row_index", "row_id", "indent_level", "num_cells")


def assign_phase(spark: SparkSession, base: str) -> DataFrame:
    return ClaimSync(spark, base).phases


def template_cells(spark: SparkSession, base: str) -> DataFrame:
    job = ClaimSync(spark, base)
    return hi.template_cells(job.outline, job.matches)


def expand_template(spark: SparkSession, base: str) -> DataFrame:
    return ClaimSync(spark, base).expanded


def subtask_counts(spark: SparkSession, base: str) -> DataFrame:
    return ClaimSync(spark, base).subtasks


# -- sheets as read --------------------------------------------------------------
def sheet_columns_catalog(spark: SparkSession, base: str) -> DataFrame:
    return sh.column_catalog(ClaimSync(spark, base).columns)


def sheet_cell_values(spark: SparkSession, base: str) -> DataFrame:
    job = ClaimSync(spark, base)
    return sh.sheet_cells(job.rows, job.columns).select(
        "sheet_id", "row_id", "row_number", "parent_id", "indent", "column_id", "title", "cell_text", "formula", "url"
    )


def sheet_to_wide(spark: SparkSession, base: str) -> DataFrame:
    job = ClaimSync(spark, base)
    return sh.sheet_to_wide(job.rows, job.columns)


def land_raw_sheets(spark: SparkSession, base: str, run_ts: datetime | None = None, out_dir: str | None = None) -> DataFrame:
    """Land each sheet row with the run time; returns that run's rows as landed."""
    job = ClaimSync(spark, base)
    ts = run_ts or _now()
    path = out_dir or shared_path(spark, "raw_sheets", md5(base.encode()).hexdigest())
    landed = sh.land_raw_sheets(job.rows, job.catalog, _instant(ts)).withColumns(
        {"extract_date": F.to_date("extracted_at"), "extract_run": F.unix_micros("extracted_at")}
    )
    stage.append_partition(landed, path, "extract_date", "extract_run")
    return spark.read.parquet(path).where(F.col("extracted_at") == _instant(ts)).drop("extract_date", "extract_run")


def sheet_acknowledgements(spark: SparkSession, base: str) -> DataFrame:
    """The sheet service's replies as one acknowledgement per claim sent."""
    use_utc(spark)
    return ak.sheet_acknowledgements(read_table(spark, base, "write_replies"))


def _outcomes(job: ClaimSync) -> DataFrame:
    return job.outcomes(ak.latest_acknowledgements(sheet_acknowledgements(job.spark, job.base)))


def reconcile_outcomes(spark: SparkSession, base: str) -> DataFrame:
    """The outcome of each planned write, by its latest acknowledgement."""
    return _outcomes(ClaimSync(spark, base)).select("claim_id", "operation", "batch_id", "status", "sheet_row_id")


def place_claim_tasks(spark: SparkSession, base: str) -> DataFrame:
    """The task rows to write under every added claim that the sheet service accepted."""
    job = ClaimSync(spark, base)
    return hi.place_tasks(tr.successful_parents(_outcomes(job)), job.phases, hi.template_cells(job.outline, job.matches))


def run_claim_sync(spark: SparkSession, base: str, out_dir: str, run_ts: datetime | None = None) -> dict[str, str]:
    """Run the daily claim sync and write its tables under ``out_dir``.

    Lands the raw records and sheet rows, writes the plan, the cell changes and the
    template expansion, then the outcomes by the replies received so far and the one-row
    summary. Returns the paths written.
    """
    job = ClaimSync(spark, base)
    ts = run_ts or _now()
    root = out_dir.rstrip("/")
    cl.load_field_mapping(job.field_map).count()
    land_raw_records(spark, base, ts, f"{root}/raw_records")
    land_raw_sheets(spark, base, ts, f"{root}/raw_sheets")
    outcomes = _outcomes(job)
    outputs = {
        "plan": job.claim_sync(),
        "update_cells": job.update_cells,
        "add_cells": job.add_cells,
        "template_rows": job.expanded,
        "outcomes": outcomes,
        "summary": job.summary(outcomes),
    }
    paths = {name: f"{root}/{name}/run={stage.run_stamp(ts)}" for name in outputs}
    for name, df in outputs.items():
        df.write.mode("overwrite").parquet(paths[name])
    return paths


# -- outages ---------------------------------------------------------------------
def outage_change_history(spark: SparkSession, base: str) -> DataFrame:
    """Every change of a field between two fetches of an outage record."""
    job = ClaimSync(spark, base)
    return ou.change_history(job.records, job.record_fields)


def outage_telemetry(
    spark: SparkSession, base: str, start: datetime = TELEMETRY_START, end: datetime = TELEMETRY_END
) -> DataFrame:
    """What the sensors of a plant showed during each of its outages."""
    job = ClaimSync(spark, base)
    spans = ou.outage_spans(job.records, job.record_fields, start, end)
    history, catalog, readings = (read_table(spark, base, t) for t in ("price_history", "point_catalog", "sensor_readings"))
    return ou.outage_telemetry(spans, history, catalog, readings, start, end)


def outage_energy(
    spark: SparkSession, base: str, start: datetime = TELEMETRY_START, end: datetime = TELEMETRY_END
) -> DataFrame:
    """Energy recorded during each outage beside what the week before would have given: lost production."""
    job = ClaimSync(spark, base)
    spans = ou.outage_spans(job.records, job.record_fields, start, end)
    history, catalog, readings = (read_table(spark, base, t) for t in ("price_history", "point_catalog", "sensor_readings"))
    return ou.outage_energy(spans, history, catalog, readings, start, end)


def unit_downtime(spark: SparkSession, base: str) -> DataFrame:
    """Hours per month in which each unit was out of service, the basis of availability figures."""
    job = ClaimSync(spark, base)
    return ou.unit_downtime(job.records, job.record_fields)
