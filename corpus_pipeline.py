"""The corpus pipeline: from raw documents to packed training sequences.

Each stage takes (spark, documents, folder of the input tables) and returns what it keeps,
with the columns it was given; the last returns the packed pieces.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from plantkit.llm.decontaminate import drop_contaminated
from plantkit.llm.exact_dedup import drop_duplicates
from plantkit.llm.near_dedup import drop_near_duplicates
from plantkit.llm.packing import pack_documents, read_tokenizer
from plantkit.llm.toxicity import drop_toxic
from plantkit.session import fresh_path
from plantkit.sources.tables import read_table


def remove_toxic(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    return drop_toxic(docs, read_table(spark, base, "labels"))


def remove_copies(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    return drop_duplicates(docs)


def remove_near_duplicates(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    return drop_near_duplicates(docs)


def remove_benchmark_passages(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    return drop_contaminated(docs, read_table(spark, base, "benchmark"))


def pack(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    return pack_documents(docs, read_tokenizer())


STAGES = [
    ("toxicity", remove_toxic),
    ("exact_dedup", remove_copies),
    ("near_dedup", remove_near_duplicates),
    ("decontamination", remove_benchmark_passages),
    ("packing", pack),
]


def run(spark: SparkSession, base: str) -> DataFrame:
    """Apply all stages to ``documents``; each result is stored as Parquet before the next stage reads it."""
    docs = read_table(spark, base, "documents")
    for name, stage in STAGES:
        path = fresh_path(spark, "corpus", name)
        stage(spark, docs, base).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
