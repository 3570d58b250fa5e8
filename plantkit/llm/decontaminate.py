"""Benchmark decontamination: find passages of evaluation items in training documents.

Texts are lower-cased (A-Z) and cut into words of digits, a-z and non-ASCII characters.
A benchmark window is 13 consecutive words of an item, or the whole item if it is shorter.
The windows form a broadcast hash set keyed by the hashes of the word grams inside them;
documents are looked up in it inside the scan, and every hit is verified word by word.
Only hits and one row per document are shuffled.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from plantkit.llm.text import ascii_lower
from plantkit.sources.tables import read_table

WINDOW_WORDS = 13
SEPARATORS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
# A window takes about 2 KB under its seven grams; beyond this bound the lookup is a shuffled join.
MAX_BROADCAST_WINDOWS = 100_000


def _words(text):
    return F.array_remove(F.split(ascii_lower(text), SEPARATORS), "")


def _gram_words(size: int) -> int:
    """Words per lookup gram: of any ``size`` consecutive words, some whole gram starts at a multiple of this."""
    return (size + 1) // 2


def _gram(words: str, at: Column, size: int) -> Column:
    return F.xxhash64(*[F.get(words, at + k) for k in range(_gram_words(size))])


def _aligned_grams(size: int) -> Column:
    """The grams of ``words`` at every multiple of their length, for windows of ``size`` words."""
    step = _gram_words(size)
    starts = F.sequence(F.lit(0), F.size("words") - step, F.lit(step))
    grams = F.transform(starts, lambda i: F.struct(_gram("words", i, size).alias("code"), i.alias("shift")))
    return F.when(F.size("words") >= size, grams).otherwise(F.array().cast("array<struct<code:bigint,shift:int>>"))


def benchmark_windows(benchmark: DataFrame, item_col: str = "item_id", text_col: str = "text") -> DataFrame:
    """Distinct windows with the items they occur in: ``window, items``."""
    size = F.least(F.size("words"), F.lit(WINDOW_WORDS))
    return (
        benchmark.select(F.col(item_col).cast("string").alias("item"), _words(F.col(text_col)).alias("words"))
        .where(F.size("words") > 0)
        .select(
            "item",
            F.explode(
                F.transform(F.sequence(F.lit(1), F.size("words") - size + 1), lambda i: F.slice("words", i, size))
            ).alias("window"),
        )
        .groupBy("window")
        .agg(F.collect_set("item").alias("items"))
    )


def contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    max_broadcast_windows: int = MAX_BROADCAST_WINDOWS,
) -> DataFrame:
    """One row per document: its words, those inside benchmark windows, and the items hit.

    Columns: the id, ``n_words``, ``n_hit``, ``items`` (sorted array of ids as text),
    ``spans`` (sorted array of hit word ranges ``{pos, size}``), ``contaminated`` (hit
    words make up at least a twentieth of all).
    Null or empty texts have no words and are never contaminated; items without words are
    ignored and a null item id is not listed; repeated rows each get their own result; an
    empty benchmark hits nothing; other columns are ignored.
    """
    windows = benchmark_windows(benchmark)
    known = windows.agg(F.count(F.lit(1)).alias("n"), F.collect_set(F.size("window")).alias("sizes")).first()
    sizes = sorted(known["sizes"])

    # Each window is filed under every gram inside it; the empty window is found once in every
    # document, so that documents without hits stay in the result.
    nothing = F.struct(F.lit(0).cast("long").alias("code"), F.lit(0).alias("shift"))
    filed = F.lit(None)
    for n in sizes:
        grams = F.array(
            *[
                F.struct(_gram("window", F.lit(s), n).alias("code"), F.lit(s).alias("shift"))
                for s in range(n - _gram_words(n) + 1)
            ]
        )
        filed = F.when(F.size("window") == n, grams).otherwise(filed)
    no_words = F.array().cast("array<string>")
    lookup = docs.sparkSession.range(1).select(nothing.alias("g"), no_words.alias("window"), no_words.alias("items"))
    if sizes:
        lookup = lookup.unionByName(windows.select(F.explode(filed).alias("g"), "window", "items"))
    lookup = lookup.select("g.*", "window", F.size("window").alias("window_size"), "items")
    if known["n"] <= max_broadcast_windows:
        lookup = F.broadcast(lookup)

    # Documents are looked up at every whole gram only: a window that occurs holds exactly one.
    rows = docs.select(
        F.col(id_col).alias("id"), F.xxhash64(text_col).alias("version"), _words(F.col(text_col)).alias("words")
    )
    looked_up = [F.array(nothing)]
    looked_up += [_aligned_grams(n) for n in sizes]
    scanned = rows.select("id", "version", "words", F.concat(*looked_up).alias("grams")).select(
        # The outer form keeps Spark from adding a filter that would compute the grams twice.
        "id", "version", "words", F.inline_outer("grams").alias("doc_code", "at")
    )
    start = F.col("at") - F.col("shift")
    # Stated as a range, the word-by-word check runs on hits only instead of becoming a join key.
    same_words = F.slice("words", F.greatest(start + 1, F.lit(1)), F.col("window_size")).between(
        F.col("window"), F.col("window")
    )
    hits = scanned.join(lookup, (F.col("doc_code") == F.col("code")) & (start >= 0) & same_words).select(
        "id",
        "version",
        F.size("words").cast("long").alias("n_words"),
        F.struct(start.alias("pos"), F.col("window_size").alias("size")).alias("span"),
        "items",
    )
    per_doc = hits.groupBy("id", "version", "n_words").agg(
        F.count_if(F.col("span.size") == 0).alias("copies"),
        F.sort_array(F.collect_set(F.when(F.col("span.size") > 0, F.col("span")))).alias("spans"),
        F.sort_array(F.array_distinct(F.flatten(F.collect_set("items")))).alias("items"),
    )
    covered = F.aggregate(
        "spans",
        F.struct(F.lit(0).alias("n"), F.lit(0).alias("upto")),
        lambda acc, s: F.struct(
            (acc["n"] + F.greatest(F.lit(0), s["pos"] + s["size"] - F.greatest(acc["upto"], s["pos"]))).alias("n"),
            F.greatest(acc["upto"], s["pos"] + s["size"]).alias("upto"),
        ),
        lambda acc: acc["n"].cast("long"),
    )
    return per_doc.select("*", covered.alias("n_hit"), F.explode(F.sequence(F.lit(1).cast("long"), "copies"))).select(
        F.col("id").alias(id_col),
        "n_words",
        "n_hit",
        "items",
        "spans",
        ((F.col("n_hit") > 0) & (20 * F.col("n_hit") >= F.col("n_words"))).alias("contaminated"),
    )


def drop_contaminated(docs: DataFrame, benchmark: DataFrame, text_col: str = "text") -> DataFrame:
    """The rows of ``docs`` that are not contaminated, with all their columns.

    Only a row's text decides, so null and repeated ids do no harm; null and empty texts stay.
    """
    digest = F.sha2(F.col(text_col), 256)
    texts = docs.select(digest.alias("digest"), F.col(text_col).alias("text")).where("text is not null")
    bad = contamination(texts, benchmark, "digest", "text").where("contaminated").select(F.col("digest").alias("bad"))
    whole = docs.select(F.struct("*").alias("doc"), digest.alias("digest"))
    return whole.join(bad, F.col("digest") == F.col("bad"), "left_anti").select("doc.*")


def document_contamination(spark: SparkSession, base: str) -> DataFrame:
    """Benchmark passages in the whole ``documents`` table, the item list as a digest."""
    found = contamination(read_table(spark, base, "documents"), read_table(spark, base, "benchmark"))
    return found.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
        "contaminated",
    )
