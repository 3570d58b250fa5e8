"""Table documents of the history service: ``{"Columns": ..., "Rows": [{...}, ...]}``, one JSON text per table.

Frames of documents have a key column and the column ``document``. A document is one value, so it is
read in one task, as the service keeps it; different documents are spread over all tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, StringType, StructField, StructType, TimestampNTZType, TimestampType

PARTS = "struct<Columns: string, Rows: array<string>>"
# Text that is not a JSON document fails the run; read leniently, it would count as a document without rows.
STRICT = {"mode": "FAILFAST"}


def table_rows(documents: DataFrame, schema: str) -> DataFrame:
    """One row per element of ``Rows``, with the columns of ``schema``, such as ``name string, price double``.

    A missing member or JSON null is null. A document without ``Rows``, with empty ``Rows`` or that
    is null gives no row. Dates and times are read from text; a zone in text that is read without
    one is ignored.
    """
    fields = StructType.fromDDL(schema).fields
    dated = (DateType, TimestampType, TimestampNTZType)
    written = StructType([StructField(f.name, StringType() if isinstance(f.dataType, dated) else f.dataType) for f in fields])
    whole = F.from_json("document", f"struct<Rows: array<{written.simpleString()}>>", STRICT)
    rows = documents.select(F.explode(whole["Rows"]).alias("row"))
    return rows.select(*(F.col("row").getField(f.name).cast(f.dataType).alias(f.name) for f in fields))


def append_rows(documents: DataFrame, lines: DataFrame, key: str) -> DataFrame:
    """The documents with new rows at the end of their ``Rows``.

    ``lines`` holds one JSON object per row in ``line``, with the ``key`` of its document; null is a
    key like any other. ``Columns`` and the rows already there stay as they are. A key without a
    document gets one whose ``Columns`` is empty. Only the new rows are grouped; where they are few,
    Spark sends them to the documents instead of shuffling these.
    """
    new = lines.groupBy(F.col(key).alias("new_key")).agg(F.collect_list("line").alias("new_rows"))
    same = F.col(key).eqNullSafe(F.col("new_key"))
    stored = documents.select(key, F.from_json("document", PARTS, STRICT).alias("parts"))
    updated = stored.join(new, same, "left").select(key, "parts", "new_rows")
    created = new.join(documents.select(key), same, "left_anti").select(
        F.col("new_key").alias(key), F.lit(None).cast(PARTS).alias("parts"), "new_rows"
    )
    nothing = F.array().cast("array<string>")
    kept = F.transform(F.coalesce("parts.Rows", nothing), lambda row: F.coalesce(row, F.lit("null")))
    rows = F.array_join(F.concat(kept, F.coalesce("new_rows", nothing)), ",")
    columns = F.coalesce("parts.Columns", F.lit("{}"))
    document = F.concat(F.lit('{"Columns":'), columns, F.lit(',"Rows":['), rows, F.lit("]}"))
    return updated.unionByName(created).select(key, document.alias("document"))
