"""Claim selection and cleaning: outage records that qualify as insurance claims,
manual claims, record lookup and the field rules that prepare tracker values.
"""

from __future__ import annotations

from dataclasses import dataclass
from datetime import datetime, timezone

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from plantkit.functions import fields as rules
from plantkit.functions import labels
from plantkit.functions.values import as_number, as_text, is_json_object
from plantkit.sources import records as rec

# Labels read per record by the per-field reports.
START_DATE = "Actual Start Date"
END_DATE = "Actual End Date"
RECORD_ID_LABEL = "Record ID#"

# Seeded catalog entry: the longitude field is always requested.
SEED_FIELD_ID = 515
SEED_FIELD_LABEL = rules.LONGITUDE


@dataclass(frozen=True)
class ClaimRules:
    """Which outages qualify as insurance claims."""

    flag_value: str = "yes"
    start_on_or_after: datetime = datetime(2024, 11, 1, tzinfo=timezone.utc)
    min_downtime_hours: float = 720.0
    wind_min_cost: float = 216000.0
    solar_bess_min_cost: float = 160000.0


def record_values(records: DataFrame, record_fields: DataFrame, labels_by_alias: dict[str, str]) -> DataFrame:
    """Current state of each record with the wanted labels' values as VARIANT columns."""
    return rec.with_label_values(rec.current_records(records), record_fields, labels_by_alias)


def judge_fetches(fetches: DataFrame, record_fields: DataFrame, claim_rules: ClaimRules = ClaimRules()) -> DataFrame:
    """Each fetch of an outage record with ``qualifies``: whether it is an insurance claim by its own fields."""
    cur = rec.with_label_values(
        fetches, record_fields, {"v_tech": rules.TECHNOLOGY, "v_cost": rules.COST, "v_downtime": rules.DOWNTIME}
    )
    flag = as_text(rec.field_value(F.col("_fields"), F.lit(rec.CLAIM_FLAG_FIELD)))
    start_ms = as_number(rec.field_value(F.col("_fields"), F.lit(rec.START_FIELD)))
    cutoff_ms = int(claim_rules.start_on_or_after.timestamp() * 1000)
    tech = as_text(F.col("v_tech"))
    cost = as_number(F.col("v_cost"))
    hours = as_number(F.col("v_downtime")) / rules.MS_PER_HOUR
    shaped = cur.select(
        "record_id",
        "fetched_at",
        flag.alias("_flag"),
        start_ms.alias("_start_ms"),
        tech.alias("technology"),
        cost.alias("cost"),
        hours.alias("downtime_hours"),
    )
    qualifies = (
        (F.col("_flag") == claim_rules.flag_value)
        & (F.col("_start_ms") >= cutoff_ms)
        & (
            (F.col("downtime_hours") > claim_rules.min_downtime_hours)
            | ((F.col("technology") == "Wind") & (F.col("cost") > claim_rules.wind_min_cost))
            | (F.col("technology").isin("Solar", "BESS") & (F.col("cost") > claim_rules.solar_bess_min_cost))
        )
    )
    return shaped.withColumn("qualifies", F.coalesce(qualifies, F.lit(False)))


def eligible_claims(records: DataFrame, record_fields: DataFrame, claim_rules: ClaimRules = ClaimRules()) -> DataFrame:
    """Records whose current state qualifies as an insurance claim."""
    return judge_fetches(rec.current_records(records), record_fields, claim_rules).where("qualifies").select(
        "record_id",
        F.col("record_id").cast("string").alias("claim_id"),
        "technology",
        F.timestamp_micros(F.floor(F.col("_start_ms") * 1000).cast("bigint")).alias("start_at"),
        "downtime_hours",
        "cost",
    )


def open_claim_ids(eligible: DataFrame, manual: DataFrame) -> DataFrame:
    """Distinct union of queried and manual claim ids; on overlap 'query' wins."""
    queried = eligible.select("claim_id", F.lit(0).alias("_p"))
    listed = manual.select("claim_id", F.lit(1).alias("_p"))
    return (
        queried.unionByName(listed)
        .groupBy("claim_id")
        .agg(F.min("_p").alias("_p"))
        .select("claim_id", F.when(F.col("_p") == 0, "query").otherwise("manual").alias("source"))
    )


def active_claims(eligible: DataFrame, manual: DataFrame) -> DataFrame:
    """The same ids as ``open_claim_ids``, labelled 'manual' whenever the hand-kept list has the id."""
    entries = eligible.select("claim_id", F.lit(False).alias("listed")).unionByName(
        manual.select("claim_id", F.lit(True).alias("listed"))
    )
    return (
        entries.groupBy("claim_id")
        .agg(F.bool_or("listed").alias("listed"))
        .select("claim_id", F.when(F.col("listed"), "manual").otherwise("qb_query").alias("source"))
    )


def distinct_claim_ids(eligible: DataFrame, manual: DataFrame) -> DataFrame:
    """Occurrences of each claim id across the queried and manual lists."""
    entries = eligible.select("claim_id").unionByName(manual.select("claim_id"))
    return entries.groupBy("claim_id").agg(F.count(F.lit(1)).alias("occurrences")).withColumn(
        "repeated", F.col("occurrences") > 1
    )


def lookup_details(open_ids: DataFrame, current: DataFrame) -> DataFrame:
    """The current record of each open claim id; ids without one are 'failed'.

    Claim ids are text; an id matches only when it is exactly the record id's
    decimal text. The join runs on the numeric id, so the record table keeps the
    partitioning of its current-state aggregate.
    """
    as_id = F.col("claim_id").try_cast("bigint")
    ids = open_ids.withColumn("_rid", F.when(as_id.cast("string") == F.col("claim_id"), as_id))
    cur = current.select(F.col("record_id").alias("_rid"), "record_id", "fetched_at")
    joined = ids.join(cur, "_rid", "left")
    return joined.select(
        "claim_id",
        "source",
        "record_id",
        "fetched_at",
        F.when(F.col("record_id").isNotNull(), "found").otherwise("failed").alias("status"),
    )


def claim_lookup_coverage(lookup: DataFrame) -> DataFrame:
    """Requested, found and failed lookups, success rate and counts by source (one row)."""
    stats = lookup.agg(
        F.count(F.lit(1)).alias("requested"),
        F.count_if(F.col("status") == "found").alias("found"),
        F.count_if(F.col("status") == "failed").alias("failed"),
        F.count_if(F.col("source") == "query").alias("from_query"),
        F.count_if(F.col("source") == "manual").alias("from_manual"),
    )
    return stats.withColumn("success_pct", labels.percent(F.col("found"), F.col("requested")))


def field_catalog(record_fields: DataFrame, field_map: DataFrame) -> DataFrame:
    """Catalogued fields whose label is mapped, plus the seeded longitude field."""
    mapped = record_fields.join(
        field_map.select(F.col("qb_field").alias("label")).distinct(), "label", "left_semi"
    ).select("field_id", "label")
    seed = record_fields.sparkSession.createDataFrame(
        [(SEED_FIELD_ID, SEED_FIELD_LABEL)], "field_id int, seed_label string"
    )
    merged = mapped.join(seed, "field_id", "full")
    label = F.coalesce("label", "seed_label")
    return merged.select(
        F.col("field_id").cast("int"),
        label.alias("label"),
        F.when(label.contains("Longitude"), "coordinate").otherwise("standard").alias("kind"),
    )


def records_to_table(current: DataFrame, catalog: DataFrame) -> DataFrame:
    """One row per record and catalogued field present in it; values unwrapped to text."""
    entries = current.select(
        "record_id",
        rec.written_values(F.col("fields")).alias("_written"),
        F.explode(F.from_json("fields", "map<string, string>")).alias("key", "entry"),
    )
    value = F.try_variant_get(F.try_parse_json("entry"), "$.value", "variant")
    written = F.try_element_at("_written", F.col("key"))
    joined = entries.join(catalog.select(F.col("field_id").cast("string").alias("key"), "field_id", "label"), "key")
    return joined.select(
        "record_id",
        F.col("field_id").cast("int"),
        "label",
        F.when(~F.coalesce(F.is_variant_null(value), F.lit(True)), as_text(value, written)).alias("value_text"),
        F.coalesce(is_json_object(value), F.lit(False)).alias("is_object"),
    )


def found_claims(lookup: DataFrame, current: DataFrame) -> DataFrame:
    """Found lookups with their record's current fields."""
    return (
        lookup.where(F.col("status") == "found")
        .select("claim_id", "source", "record_id")
        .join(current.select("record_id", "fields"), "record_id")
    )


def mapped_labels(record_fields: DataFrame, field_map: DataFrame) -> DataFrame:
    """Distinct mapped source labels with their field id (null when not catalogued)."""
    return (
        field_map.select(F.col("qb_field")).distinct()
        .join(rec.label_ids(record_fields).withColumnRenamed("label", "qb_field"), "qb_field", "left")
    )


def normalize_claim_fields(found: DataFrame, record_fields: DataFrame, field_map: DataFrame) -> DataFrame:
    """Every mapped field of every found claim, cleaned by the formatting rules."""
    labels_df = mapped_labels(record_fields, field_map)
    parsed = found.select(
        "claim_id",
        "record_id",
        rec.parse_fields(F.col("fields")).alias("_fields"),
        rec.written_values(F.col("fields")).alias("_written"),
    )
    rows = parsed.crossJoin(labels_df)
    v = rec.field_value(F.col("_fields"), F.col("field_id"))
    written = F.try_element_at("_written", F.col("field_id").cast("string"))
    value_text, value_num = rules.normalize_field(F.col("qb_field"), v, written)
    return rows.select(
        "claim_id",
        "record_id",
        "qb_field",
        value_text.alias("value_text"),
        value_num.cast("double").alias("value_num"),
    )


def claim_names(found: DataFrame, normalized: DataFrame) -> DataFrame:
    """Each found claim's display name from its cleaned site and description."""
    parts = normalized.groupBy("claim_id").agg(
        F.max(F.when(F.col("qb_field") == rules.PLANT_NAME, F.col("value_text"))).alias("site"),
        F.max(F.when(F.col("qb_field") == rules.DESCRIPTION, F.col("value_text"))).alias("description"),
    )
    return found.select("claim_id", "record_id").join(parts, "claim_id", "left").select(
        "claim_id", rules.claim_name(F.col("record_id"), F.col("site"), F.col("description")).alias("claim_name")
    )


def first_pairs(field_map: DataFrame) -> DataFrame:
    """The pair used for each source label: the lowest pair number."""
    return field_map.groupBy("qb_field").agg(
        F.min("pair_no").alias("pair_no"), F.min_by("ss_field", "pair_no").alias("ss_field")
    )


def load_field_mapping(field_map: DataFrame) -> DataFrame:
    """Every pair with ``first_for_source``; an empty mapping fails the run."""
    firsts = first_pairs(field_map).select("qb_field", F.col("pair_no").alias("_first"))
    listed = field_map.join(firsts, "qb_field").select(
        F.col("pair_no").cast("int"), "qb_field", "ss_field", (F.col("pair_no") == F.col("_first")).alias("first_for_source")
    )
    guard = (
        field_map.agg(F.count(F.lit(1)).alias("n"))
        .where(F.when(F.col("n") == 0, F.raise_error(F.lit("the field mapping is empty"))).otherwise(F.lit(False)))
        .select(
            F.lit(None).cast("int").alias("pair_no"),
            F.lit(None).cast("string").alias("qb_field"),
            F.lit(None).cast("string").alias("ss_field"),
            F.lit(None).cast("boolean").alias("first_for_source"),
        )
    )
    return listed.unionByName(guard)


def map_fields(found: DataFrame, normalized: DataFrame, field_map: DataFrame, name_title: str) -> DataFrame:
    """Cleaned fields renamed to tracker titles, plus an empty claim-name field per claim.

    When several source labels reach one title, the one whose pair comes last wins.
    """
    per_target = (
        first_pairs(field_map)
        .groupBy("ss_field")
        .agg(F.max_by("qb_field", "pair_no").alias("qb_field"))
        .where(F.col("ss_field") != name_title)
    )
    mapped = normalized.join(per_target, "qb_field").select("claim_id", "ss_field", "value_text", "value_num")
    names = found.select(
        "claim_id",
        F.lit(name_title).alias("ss_field"),
        F.lit(None).cast("string").alias("value_text"),
        F.lit(None).cast("double").alias("value_num"),
    )
    return mapped.unionByName(names)
