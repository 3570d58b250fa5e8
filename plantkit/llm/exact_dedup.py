"""Exact de-duplication that stays even when one text makes up much of the corpus.

Copies are combined in three steps, and each step groups by the digest *and* the full
normalized text, so a digest collision can never merge different texts:

1. inside each input task (Spark's partial aggregation),
2. per digest and salt, so the copies of one hot text spread over many tasks,
3. across the salts: one winner per salt, hence a bounded number of rows per text.

Only hot texts, those that make up a thousandth of all rows or more, have several salts; the
others are complete after step 2.

The ids travel in the salted groups and are joined to the global result by their salt
winner, so no task ever sees all members of a hot text.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from plantkit.llm.text import ascii_lower
from plantkit.sources.tables import read_table

# Rows with neighbouring ids tend to lie in the same file: sharing a salt lets step 1 combine them.
IDS_PER_SALT_RUN = 256
# A text is hot if it fills one in so many rows; there can be no more hot texts than that.
HOT_TEXTS = 1000


def duplicate_groups(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", salts: int | None = None) -> DataFrame:
    """One row per input row: which row of its group of equal texts stays.

    Texts are equal when identical after lower-casing A-Z. The greatest id stays.
    Columns: the id, ``keep_id``, ``group_size``, ``kept``, ``text_sha256``.
    A null text counts as empty; a null id ranks below all others; of repeated rows with
    the same id and text exactly one is kept; other columns of ``docs`` are ignored; an
    empty input gives an empty result.
    """
    salts = salts or max(64, int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions")))
    texts = docs.select(F.col(id_col).alias("id"), ascii_lower(F.col(text_col)).alias("norm"))
    code = F.xxhash64("norm")
    total = docs.count()
    hot = [
        r["code"]
        for r in texts.groupBy(code.alias("code")).count().where((F.col("count") > 1) & (F.col("count") * HOT_TEXTS >= total)).collect()
    ]
    run = F.floor(F.col("id").cast("double") / IDS_PER_SALT_RUN)
    salted = (
        texts.select(
            "id",
            "norm",
            F.sha2("norm", 256).alias("digest"),
            F.when(code.isin(hot), F.pmod(F.xxhash64(run), F.lit(salts))).otherwise(-1).alias("salt"),
        )
        .groupBy("digest", "salt", "norm")
        .agg(F.collect_list(F.struct("id")).alias("members"))
        .withColumn("winner", F.array_max("members"))
    )
    whole = salted.where("salt < 0").select(
        "digest", F.col("winner").alias("keep"), F.size("members").cast("long").alias("group_size"), "members"
    )
    parts = salted.where("salt >= 0")
    groups = (
        parts.groupBy("digest", "norm")
        .agg(
            F.collect_list("winner").alias("winners"),
            F.max("winner").alias("keep"),
            F.sum(F.size("members")).alias("group_size"),
        )
        .select("digest", "keep", "group_size", F.explode("winners").alias("winner"))
    )
    joined = parts.alias("l").join(
        groups.alias("r"),
        (F.col("l.digest") == F.col("r.digest")) & F.col("l.winner.id").eqNullSafe(F.col("r.winner.id")),
    )
    rows = whole.unionByName(joined.select("l.digest", "r.keep", "r.group_size", "l.members")).select(
        "digest", "keep", "group_size", F.array_position("members", F.col("keep")).alias("at"), F.posexplode("members")
    )
    return rows.select(
        F.col("col.id").alias(id_col),
        F.col("keep.id").alias("keep_id"),
        F.col("group_size").cast("long").alias("group_size"),
        (F.col("pos") + 1 == F.col("at")).alias("kept"),
        F.col("digest").alias("text_sha256"),
    )


def drop_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The rows of ``docs`` that stay, with all their columns; see ``duplicate_groups``."""
    kept = duplicate_groups(docs, id_col, text_col).where("kept").select(
        F.col(id_col).alias("kept_id"), F.col("text_sha256").alias("kept_digest")
    )
    whole = docs.select(
        F.struct("*").alias("doc"), F.col(id_col).alias("id"), F.sha2(ascii_lower(F.col(text_col)), 256).alias("digest")
    )
    staying = whole.join(
        kept, F.col("id").eqNullSafe(F.col("kept_id")) & (F.col("digest") == F.col("kept_digest")), "left_semi"
    )
    return staying.dropDuplicates(["id", "digest"]).select("doc.*")


def document_copies(spark: SparkSession, base: str) -> DataFrame:
    """Groups of equal texts over the whole ``documents`` table."""
    return duplicate_groups(read_table(spark, base, "documents"))
