"""Record-service outage records: JSON text keyed by field id, each entry ``{"value": ...}``."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from plantkit.functions.values import member, null_if_json_null

FIELDS_SCHEMA = "map<string, variant>"
WRITTEN_SCHEMA = "map<string, struct<value: string>>"

# A JSON number and all before it back to the last one: punctuation, words and whole strings.
NUMBER_IN_JSON = r'\G((?:[^"0-9-]++|"(?:[^"\\]++|\\.)*+")*+)(-?[0-9][0-9.eE+-]*+)'
# Marks a number while it is read as a string: a private-use character, which texts don't hold.
NUMBER_MARK = "\uf6e1"

# Fields the claim filter names by id: the claim flag and the outage start (epoch ms).
CLAIM_FLAG_FIELD = "516"
START_FIELD = "440"


def current_records(records: DataFrame) -> DataFrame:
    """Each record's current state: its row with the greatest ``fetched_at``.

    An aggregate rather than a window, so each task pre-aggregates before the
    shuffle and a record fetched many times never becomes one large group.
    """
    latest = records.groupBy("record_id").agg(
        F.max_by(F.struct("fetched_at", "fields"), "fetched_at").alias("cur")
    )
    return latest.select("record_id", "cur.fetched_at", "cur.fields")


def parse_fields(fields: Column) -> Column:
    """The record's fields as a map from field id text to VARIANT entries."""
    return F.from_json(fields, FIELDS_SCHEMA)


def field_value(field_map: Column, field_id: Column) -> Column:
    """The 'value' member under a field id; a missing key or JSON null gives SQL null."""
    entry = F.try_element_at(field_map, field_id.cast("string"))
    return null_if_json_null(member(entry, "$.value"))


def written_values(fields: Column) -> Column:
    """A map from field id text to the text of its 'value' member, with numbers as written.

    Spark renders a JSON number anew when it reads it as a string (``1e3`` becomes ``1000.0``), so
    numbers are turned into marked strings first. Objects and arrays are compact JSON.
    """
    marked = F.regexp_replace(fields, NUMBER_IN_JSON, f'$1"{NUMBER_MARK}$2"')
    entries = F.from_json(marked, WRITTEN_SCHEMA)

    def unmarked(entry: Column) -> Column:
        nested = F.regexp_replace(entry["value"], f'"{NUMBER_MARK}([^"]*)"', "$1")
        return F.replace(nested, F.lit(NUMBER_MARK), F.lit(""))

    return F.transform_values(entries, lambda _, entry: unmarked(entry))


def written_value(fields: Column, field_id: Column) -> Column:
    """The text of the 'value' member under a field id, a number as written."""
    return F.try_element_at(written_values(fields), field_id.cast("string"))


def label_ids(record_fields: DataFrame) -> DataFrame:
    """Label to field id, lowest id when a label repeats."""
    return record_fields.groupBy("label").agg(F.min("field_id").alias("field_id"))


def label_id_row(record_fields: DataFrame, labels: dict[str, str]) -> DataFrame:
    """One row holding the field id of each wanted label (null when not catalogued)."""
    ids = label_ids(record_fields)
    return ids.agg(
        *[F.max(F.when(F.col("label") == label, F.col("field_id"))).alias(alias) for alias, label in labels.items()]
    )


def with_label_values(current: DataFrame, record_fields: DataFrame, labels: dict[str, str]) -> DataFrame:
    """Add each wanted label's value as VARIANT, and read as a string in ``<alias>_written``.

    The catalog is folded into a single row first, so the lookup is a one-row
    broadcast and the record table is never shuffled for it.
    """
    ids = label_id_row(record_fields, labels)
    parsed = current.withColumn("_fields", parse_fields(F.col("fields")))
    joined = parsed.crossJoin(F.broadcast(ids))
    return joined.select(
        *current.columns,
        "_fields",
        *[field_value(F.col("_fields"), F.col(alias)).alias(alias) for alias in labels],
        *[written_value(F.col("fields"), F.col(alias)).alias(f"{alias}_written") for alias in labels],
    )


def land_raw_records(records: DataFrame, run_ts: Column) -> DataFrame:
    """Every fetched record unchanged, stamped with the run's landing time."""
    return records.select("record_id", "fetched_at", "fields", run_ts.cast("timestamp").alias("landed_at"))
