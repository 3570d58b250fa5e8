"""Near-duplicate groups from compressed MinHash registers (HyperMinHash).

1. Each text's distinct word shingles are hashed once per register; a register keeps only
   the leading-zero count and the first mantissa bits of its smallest hash: 16 bits.
2. Texts with equal shingle sets are merged; one of each goes on.
3. Bands of registers are bucket keys. A pair of texts in one bucket is a candidate when its
   Jaccard estimate, corrected for accidental register collisions, is not clearly below the
   threshold; candidates are confirmed on their full shingle sets.
4. First, each bucket is sorted by further registers and every text is paired only with its
   most similar nearby predecessors. Repeated joins turn the confirmed links into connected
   components, which settles nearly all of a large group of near copies.
5. Then the candidates between different components are confirmed as well, however many a
   bucket holds, so that no link that could change a component is left out. A bitmap of each
   set gives an upper bound of what two sets share, which rules most of them out at once.

With 32 bands of 4 registers, two texts at similarity 0.75 share no bucket once in 200,000
cases and ten buckets on average.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from plantkit.llm.words import shingle_sets
from plantkit.session import cut_lineage
from plantkit.sources.tables import read_table

BANDS, BAND_REGISTERS = 32, 4
REGISTERS = BANDS * BAND_REGISTERS
MANTISSA_BITS = 11
# Registers compared inside a bucket, four bits each: sixteen to a 64-bit word.
COMPARED = 64
WORDS = [f"word_{k}" for k in range(COMPARED // 16)]
# Predecessors that the first search looks at, and how many of them it keeps.
NEIGHBOURS, KEPT_NEIGHBOURS = 8, 2
THRESHOLD_PERCENT = 75
# More than four standard deviations of an estimate from 64 registers.
ESTIMATE_MARGIN = 0.25
_LOWEST_BITS = 0x1111111111111111
BITMAP_WORDS = 16

_SEEDS = np.random.default_rng(22)
_FACTORS = (_SEEDS.integers(0, 2**32, (REGISTERS, 1), dtype=np.uint32) | np.uint32(1)).astype(np.uint32)
_MASKS = _SEEDS.integers(0, 2**32, (REGISTERS, 1), dtype=np.uint32)


def _smallest(shingles: np.ndarray) -> np.ndarray:
    """The smallest hash of the set for every register."""
    low = np.full(REGISTERS, 2**32 - 1, np.uint32)
    folded = (shingles >> np.uint64(32)).astype(np.uint32)
    for k in range(0, len(folded), 2048):
        hashed = (folded[k : k + 2048] ^ _MASKS) * _FACTORS
        np.minimum(low, (hashed ^ (hashed >> np.uint32(15))).min(axis=1), out=low)
    return low


def compress(smallest: np.ndarray) -> np.ndarray:
    """32-bit minima as leading-zero count (5 bits) and mantissa (11 bits)."""
    mantissa, exponent = np.frexp(smallest.astype(np.float64) + 1)
    zeros = np.clip(32 - exponent, 0, 31).astype(np.uint16)
    fraction = ((mantissa * 2 - 1) * (1 << MANTISSA_BITS)).astype(np.uint16)
    return (zeros << np.uint16(MANTISSA_BITS)) | fraction


def estimated_jaccard(agreeing: np.ndarray, compared: int = COMPARED, bits: int = 4) -> np.ndarray:
    """Similarity from the number of agreeing registers, less those that agree by accident."""
    accident = 2.0**-bits
    return (agreeing / compared - accident) / (1 - accident)


def bitmap(shingles: np.ndarray) -> np.ndarray:
    """Whether an odd number of the set's shingles falls on each bit, as 64-bit words.

    The bitmaps of two sets differ in at most as many bits as there are shingles in only one of them.
    """
    places = shingles & np.uint64(64 * BITMAP_WORDS - 1)
    return np.packbits(np.bincount(places.astype(np.int64), minlength=64 * BITMAP_WORDS) & 1).view(np.int64)


def _sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    import xxhash

    for batch in batches:
        sizes, digests, registers, bitmaps = [], [], [], []
        for shingles in shingle_sets(batch.column(1)):
            sizes.append(len(shingles))
            digests.append(xxhash.xxh3_128_digest(shingles.tobytes()) if len(shingles) else None)
            registers.append(compress(_smallest(shingles)).tobytes() if len(shingles) else None)
            bitmaps.append(bitmap(shingles) if len(shingles) else None)
        columns = {
            "id": batch.column(0),
            "n_shingles": pa.array(sizes, pa.int64()),
            "digest": pa.array(digests, pa.binary()),
            "registers": pa.array(registers, pa.binary()),
            "bitmap": pa.array(bitmaps, pa.list_(pa.int64())),
        }
        yield pa.RecordBatch.from_pydict(columns)


def _bands(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """A row for each band: the bucket, the registers to compare there, and all columns but the first."""
    for batch in batches:
        if not batch.num_rows:
            continue
        registers = np.frombuffer(b"".join(batch.column(0).to_pylist()), np.uint16).reshape(-1, REGISTERS)
        for band in range(BANDS):
            rolled = np.roll(registers, -band * BAND_REGISTERS, axis=1)
            key = np.ascontiguousarray(rolled[:, :BAND_REGISTERS]).view(np.uint64)[:, 0]
            key = (key * np.uint64(0x9E3779B97F4A7C15) + np.uint64(band)) * np.uint64(0xD6E8FEB86659FD93)
            bits = (rolled[:, BAND_REGISTERS : BAND_REGISTERS + COMPARED] & 15).astype(np.uint8)
            words = np.ascontiguousarray((bits[:, ::2] << 4) | bits[:, 1::2]).view(np.int64)
            yield pa.RecordBatch.from_arrays(
                [pa.array(key.view(np.int64)), *(pa.array(word) for word in words.T.copy()), *batch.columns[1:]],
                names=["bucket", *WORDS, *batch.schema.names[1:]],
            )


def _neighbours(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each text's most similar predecessors among rows sorted by bucket and further registers."""
    bucket, words, ids = np.zeros(0, np.int64), np.zeros((0, len(WORDS)), np.int64), np.zeros(0, np.int64)
    floor = THRESHOLD_PERCENT / 100 - ESTIMATE_MARGIN
    for batch in batches:
        if not batch.num_rows:
            continue
        old = len(ids)
        bucket = np.concatenate([bucket, batch.column(0).to_numpy()])
        words = np.concatenate([words, np.stack([batch.column(w).to_numpy() for w in WORDS], axis=1)])
        ids = np.concatenate([ids, batch.column("id").to_numpy()])
        estimates = np.full((NEIGHBOURS, len(ids)), -1.0)
        for k in range(1, min(NEIGHBOURS, len(ids) - 1) + 1):
            at = np.flatnonzero(bucket[k:] == bucket[:-k]) + k
            at = at[at >= old]
            unlike = words[at] ^ words[at - k]
            unlike |= unlike >> 1
            unlike |= unlike >> 2
            estimates[k - 1, at] = estimated_jaccard(COMPARED - np.bitwise_count(unlike & _LOWEST_BITS).sum(axis=1))
        best = np.sort(estimates, axis=0)[-KEPT_NEIGHBOURS]
        step, at = np.nonzero((estimates >= floor) & (estimates >= best))
        a, b = ids[at], ids[at - step - 1]
        yield pa.RecordBatch.from_arrays([pa.array(np.minimum(a, b)), pa.array(np.maximum(a, b))], names=["a", "b"])
        bucket, words, ids = (x[-NEIGHBOURS:] for x in (bucket, words, ids))


def _pairs_between_components(rows: DataFrame, sets: DataFrame) -> DataFrame:
    """Pairs ``a, b`` of possible near-duplicates that share a bucket but not a component.

    Only the texts outside a bucket's largest component look for partners, so a group that is
    already connected is never paired with itself.
    """
    mixed = rows.groupBy("bucket").agg(F.min("component").alias("low"), F.max("component").alias("high")).where("low < high")
    sizes = sets.select(F.col("first_id").alias("id"), "n_shingles", "bitmap")
    rows = cut_lineage(rows.join(mixed, "bucket", "left_semi").join(sizes, "id"))
    largest = (
        rows.groupBy("bucket", "component")
        .agg(F.count("*").alias("n"))
        .groupBy("bucket")
        .agg(F.max_by("component", F.struct("n", "component")).alias("largest"))
    )
    outside = rows.join(largest, "bucket").where("component != largest").alias("x")
    unlike = F.lit(0)
    for word in WORDS:
        bits = F.col(f"x.{word}").bitwiseXOR(F.col(f"y.{word}"))
        bits = bits.bitwiseOR(F.shiftright(bits, 1))
        bits = bits.bitwiseOR(F.shiftright(bits, 2))
        unlike += F.bit_count(bits.bitwiseAND(F.lit(_LOWEST_BITS)))
    in_one = F.lit(0)
    for k in range(BITMAP_WORDS):
        in_one += F.bit_count(F.col("x.bitmap")[k].bitwiseXOR(F.col("y.bitmap")[k]))
    both_sizes = F.col("x.n_shingles") + F.col("y.n_shingles")
    # Twice what the sets share is at most both sizes less the differing bits.
    possible = (100 + THRESHOLD_PERCENT) * (both_sizes - in_one) >= 2 * THRESHOLD_PERCENT * both_sizes
    found = outside.join(
        rows.alias("y"),
        (F.col("x.bucket") == F.col("y.bucket"))
        & ((F.col("y.component") == F.col("x.largest")) | (F.col("x.component") < F.col("y.component")))
        & (F.col("x.component") != F.col("y.component"))
        & possible
        & (estimated_jaccard(COMPARED - unlike) >= THRESHOLD_PERCENT / 100 - ESTIMATE_MARGIN),
    )
    return found.select(F.least("x.id", "y.id").alias("a"), F.greatest("x.id", "y.id").alias("b")).distinct()


def _confirm(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Pairs whose full shingle sets reach the threshold."""
    for batch in batches:
        similar = [
            100 * (common := len(np.intersect1d(x, y, assume_unique=True))) >= THRESHOLD_PERCENT * (len(x) + len(y) - common)
            for x, y in zip(shingle_sets(batch.column(2)), shingle_sets(batch.column(3)))
        ]
        yield batch.select([0, 1]).filter(pa.array(similar, pa.bool_()))


def connected_components(links: DataFrame) -> DataFrame:
    """``id, component``: the smallest id reachable from each id in ``links`` (columns ``a, b``).

    Alternates between pointing every node's greater and smaller neighbours to its smallest
    one until all nodes point straight to their component's smallest id.
    """
    edges = cut_lineage(links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a != b").distinct())
    while True:
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        lowest = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("low"))
        greater = edges.select(F.col("b").alias("a"), F.col("a").alias("v")).join(lowest, "a")
        large = greater.select(F.col("v").alias("a"), F.col("low").alias("b")).distinct()
        smallest = large.groupBy("a").agg(F.min("b").alias("low"))
        small = large.join(smallest, "a").select(F.greatest("b", "low").alias("a"), F.col("low").alias("b"))
        pointed = small.where("a != b").unionByName(smallest.select("a", F.col("low").alias("b"))).distinct()
        pointed = cut_lineage(pointed)
        changed = pointed.join(edges, ["a", "b"], "left_anti").limit(1).count() or (
            edges.join(pointed, ["a", "b"], "left_anti").limit(1).count()
        )
        edges = pointed
        if not changed:
            return edges.select(F.col("a").alias("id"), F.col("b").alias("component"))


def near_duplicate_groups(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per input row: the id, ``n_shingles``, ``component_id`` and ``kept``.

    Texts are linked when the Jaccard similarity of their sets of distinct five-word
    shingles is at least 0.75. A component's id is its smallest id, and that row is kept.
    Null and empty texts have no shingles and stay alone; rows with a null id are never
    linked and are kept; repeated rows share their id's component; other columns are
    ignored; an empty input gives an empty result. Ids are 64-bit integers.
    """
    texts = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    sketches = cut_lineage(
        texts.mapInArrow(_sketch, "id long, n_shingles long, digest binary, registers binary, bitmap array<long>")
    )
    sets = (
        sketches.where("id is not null and digest is not null")
        .groupBy("digest")
        .agg(F.min("id").alias("first_id"), *(F.first(c).alias(c) for c in ("registers", "n_shingles", "bitmap")))
    )
    known = texts.where("id is not null").dropDuplicates(["id"])

    def confirmed(pairs: DataFrame) -> DataFrame:
        return (
            pairs.join(known.select(F.col("id").alias("a"), F.col("text").alias("text_a")), "a")
            .join(known.select(F.col("id").alias("b"), F.col("text").alias("text_b")), "b")
            .select("a", "b", "text_a", "text_b")
            .mapInArrow(_confirm, "a long, b long")
        )

    bucket_columns = ", ".join(f"{name} long" for name in ["bucket", *WORDS, "id"])
    near = cut_lineage(
        sets.select("registers", F.col("first_id").alias("id"))
        .mapInArrow(_bands, bucket_columns)
        .repartitionByRange("bucket", *WORDS)
        .sortWithinPartitions("bucket", *WORDS, "id")
        .mapInArrow(_neighbours, "a long, b long")
        .distinct()
    )
    linked = connected_components(confirmed(near))
    placed = (
        sets.select("registers", F.col("first_id").alias("id"))
        .join(linked, "id", "left")
        .select("registers", "id", F.coalesce("component", "id").alias("component"))
        .mapInArrow(_bands, bucket_columns + ", component long")
    )
    others = _pairs_between_components(placed, sets).join(near, ["a", "b"], "left_anti")
    links = linked.select(F.col("id").alias("a"), F.col("component").alias("b")).unionByName(confirmed(others))
    components = connected_components(links).withColumnRenamed("id", "first_id")
    grouped = sets.select("digest", "first_id").join(components, "first_id", "left").select(
        "digest", F.coalesce("component", "first_id").alias("component")
    )
    component = F.when(F.col("id").isNotNull(), F.coalesce("component", "id"))
    return (
        sketches.select("id", "n_shingles", "digest")
        .join(grouped, "digest", "left")
        .select(
            F.col("id").alias(id_col),
            "n_shingles",
            component.alias("component_id"),
            component.eqNullSafe(F.col("id")).alias("kept"),
        )
    )


def drop_near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The rows of ``docs`` that are kept, with all their columns; see ``near_duplicate_groups``."""
    dropped = near_duplicate_groups(docs, id_col, text_col).where("not kept").select(F.col(id_col).alias("dropped_id"))
    whole = docs.select(F.struct("*").alias("doc"), F.col(id_col).cast("long").alias("id"))
    return whole.join(dropped, F.col("id") == F.col("dropped_id"), "left_anti").select("doc.*")


def document_near_duplicates(spark: SparkSession, base: str) -> DataFrame:
    """Near-duplicate groups of the whole ``documents`` table."""
    return near_duplicate_groups(read_table(spark, base, "documents"))
