"""Hard negatives for training embedding models: unlike rows that score just below a positive.

Scores are exact integer inner products. They are computed in a residue number system: the
vectors are reduced modulo several small primes, each pair of residue matrices is multiplied in
float32, where all sums stay exact, and Chinese remaindering puts the signed scores together.

Anchors and rows are dealt into blocks, and each pair of blocks is one group: its size is bounded
whatever the number of rows, labels or anchors. A group returns only its best rows for each
anchor. The first pass finds the positives, the second the negatives in each positive's window.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from plantkit.session import cut_lineage

# Residues below 512 in size: the products of 64 components sum up exactly in float32.
PRIMES = (1021, 1019, 1013, 1009, 997, 991, 983)
EXACT_STEP = 64
# Scores times 100 must fit into 64 bits.
LARGEST_SCORE = 2**63 // 100
ANCHOR_BLOCK, ROW_BLOCK = 1 << 16, 1 << 16
# Blocks are not made smaller than this to keep more tasks busy.
LEAST_ROWS = 2048
TILE = (512, 4096)


def _centred(x: np.ndarray, prime: int) -> np.ndarray:
    """The residue of smallest size."""
    return x - np.float32(prime) * np.rint(x / np.float32(prime))


def residues(vectors: np.ndarray, primes: tuple[int, ...]) -> list[np.ndarray]:
    """Integer vectors modulo each prime, as float32 values around zero."""
    return [_centred((vectors % p).astype(np.float32), p) for p in primes]


def exact_products(left: list[np.ndarray], right: list[np.ndarray], primes: tuple[int, ...]) -> np.ndarray:
    """All inner products of the vectors whose residues are given, as 64-bit integers.

    They are exact as long as the product of the primes exceeds four times the largest one.
    """
    digits, weights, weight = [], [], 1
    for a, b, p in zip(left, right, primes):
        rest = np.zeros((len(a), len(b)), np.float32)
        for k in range(0, a.shape[1], EXACT_STEP):
            rest += _centred(a[:, k : k + EXACT_STEP] @ b[:, k : k + EXACT_STEP].T, p)
        # The digit of the score at this prime's place, from what the places before leave over.
        for digit, place in zip(digits, weights):
            rest -= digit * np.float32(math.remainder(place, p))
        inverse = math.remainder(pow(weight, -1, p), p) if weight > 1 else 1
        digits.append(_centred(_centred(rest, p) * np.float32(inverse), p))
        weights.append(weight)
        weight *= p
    return sum(digit.astype(np.int64) * place for digit, place in zip(digits, weights))


def needed_primes(largest: float) -> tuple[int, ...]:
    """Enough primes for scores up to ``largest`` in size."""
    count, product = 1, PRIMES[0]
    while product <= 4 * largest + PRIMES[0]:
        product *= PRIMES[count]
        count += 1
    return PRIMES[:count]


def _first(group: np.ndarray, score: np.ndarray, ids: np.ndarray, count: int) -> np.ndarray:
    """Positions of each group's first ``count`` entries: higher scores first, ties by smaller id."""
    order = np.lexsort((ids, -score, group))
    sorted_group = group[order]
    start = np.searchsorted(sorted_group, sorted_group)
    return order[np.arange(len(order)) - start < count]


def _vectors(table: pa.Table) -> np.ndarray:
    flat = table.column("vector").combine_chunks().flatten().to_numpy()
    return flat.reshape(table.num_rows, len(flat) // max(1, table.num_rows)).astype(np.int64)


def _tiles(n: int, m: int) -> Iterator[tuple[slice, slice]]:
    for i in range(0, n, TILE[0]):
        for j in range(0, m, TILE[1]):
            yield slice(i, i + TILE[0]), slice(j, j + TILE[1])


def _positives_in_block(primes: tuple[int, ...], count: int):
    """The best other rows of each anchor's label."""

    def search(anchors: pa.Table, rows: pa.Table) -> pa.Table:
        ids, others = anchors.column("id").to_numpy(), rows.column("id").to_numpy()
        own, theirs = anchors.column("label").to_numpy(), rows.column("label").to_numpy()
        left, right = residues(_vectors(anchors), primes), residues(_vectors(rows), primes)
        by_label = np.argsort(theirs, kind="stable")
        found = [(ids[:0], ids[:0], ids[:0])]
        for label in np.unique(own):
            a = np.flatnonzero(own == label)
            r = by_label[np.searchsorted(theirs, label, "left", by_label) : np.searchsorted(theirs, label, "right", by_label)]
            for i, j in _tiles(len(a), len(r)):
                some, few = a[i], r[j]
                score = exact_products([x[some] for x in left], [x[few] for x in right], primes)
                other = ids[some, None] != others[few]
                lowest = np.where(other, score, -LARGEST_SCORE)
                if len(few) > count:
                    bar = np.partition(lowest, len(few) - count, axis=1)[:, len(few) - count]
                    other &= score >= bar[:, None]
                x, y = np.nonzero(other)
                best = _first(x, score[x, y], others[few[y]], count)
                found.append((some[x[best]], score[x[best], y[best]], others[few[y[best]]]))
        anchor, score, other = (np.concatenate(part) for part in zip(*found))
        best = _first(anchor, score, other, count)
        return pa.table({"anchor_id": ids[anchor[best]], "positive_id": other[best], "positive_score": score[best]})

    return search


def _negatives_in_block(primes: tuple[int, ...], count: int, window: tuple[int, int]):
    """The best rows of other labels in the window below each positive's score."""

    def search(anchors: pa.Table, rows: pa.Table) -> pa.Table:
        ids, others = anchors.column("id").to_numpy(), rows.column("id").to_numpy()
        own, theirs = anchors.column("label").to_numpy(), rows.column("label").to_numpy()
        left, right = residues(_vectors(anchors), primes), residues(_vectors(rows), primes)
        scores = anchors.column("positive_scores").to_pylist()
        slots = max(map(len, scores), default=0)
        # Bounds of the windows; a missing positive has an empty one. The lower ones rise as rows are found.
        low = np.full((len(ids), slots), LARGEST_SCORE)
        high = np.full((len(ids), slots), -LARGEST_SCORE)
        for k, given in enumerate(scores):
            low[k, : len(given)] = [-(-window[0] * s // 100) for s in given]
            high[k, : len(given)] = [window[1] * s // 100 for s in given]
        kept = [(ids[:0], ids[:0], ids[:0])] * slots
        for i, j in _tiles(len(ids), len(others)):
            score = exact_products([x[i] for x in left], [x[j] for x in right], primes)
            x, y = np.nonzero((score >= low[i].min(axis=1)[:, None]) & (score <= high[i].max(axis=1)[:, None]))
            unlike = own[i][x] != theirs[j][y]
            x, y = x[unlike], y[unlike]
            value, anchor, other = score[x, y], x + i.start, others[j][y]
            for slot in range(slots):
                inside = (value >= low[anchor, slot]) & (value <= high[anchor, slot])
                new = (anchor[inside], value[inside], other[inside])
                merged = [np.concatenate(part) for part in zip(kept[slot], new)]
                best = _first(*merged, count)
                kept[slot] = at, reached, _ = tuple(part[best] for part in merged)
                full = np.bincount(at, minlength=len(ids)) == count
                last = np.flatnonzero(full[at] & (np.append(at[1:], -1) != at))
                low[at[last], slot] = reached[last]
        columns = [np.concatenate(part) for part in zip(*kept)] if slots else [ids[:0]] * 3
        rank = np.repeat(np.arange(1, slots + 1, dtype=np.int32), [len(k[0]) for k in kept])
        return pa.table(
            {"anchor_id": ids[columns[0]], "positive_rank": rank, "negative_id": columns[2], "negative_score": columns[1]}
        )

    return search


def _paired_blocks(anchors: DataFrame, rows: DataFrame, n_anchors: int, n_rows: int, search, schema: str) -> DataFrame:
    """Apply ``search`` to every pair of a block of anchors and a block of rows."""
    tasks = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    down = -(-n_anchors // ANCHOR_BLOCK) or 1
    across = max(-(-n_rows // ROW_BLOCK), min(tasks // down, n_rows // LEAST_ROWS)) or 1

    def dealt(df: DataFrame, own: str, own_blocks: int, other: str, other_blocks: int) -> DataFrame:
        # Fresh names keep the two sides apart, as both come from the same rows.
        placed = df.select(*(F.col(c).alias(c) for c in df.columns), F.floor(F.rand(12) * own_blocks).cast("int").alias(own))
        return placed.withColumn(other, F.explode(F.sequence(F.lit(0), F.lit(other_blocks - 1))))

    left = dealt(anchors, "down", down, "across", across).groupBy("down", "across")
    right = dealt(rows, "across", across, "down", down).groupBy("down", "across")
    return left.cogroup(right).applyInArrow(search, schema)


def hard_negatives(
    vectors: DataFrame,
    is_anchor: Column,
    id_col: str = "vec_id",
    label_col: str = "label",
    vector_col: str = "embedding",
    scale: int = 256,
    positives: int = 5,
    negatives: int = 3,
    window: tuple[int, int] = (50, 95),
) -> DataFrame:
    """Hard negatives of the rows of ``vectors`` for which ``is_anchor`` holds.

    Components are rounded down to multiples of 1/``scale``; the score of two rows is the inner
    product of these integers. An anchor's positives are its best other rows with the same label;
    for each, the negatives are the best rows of other labels that score between ``window``
    percent of the positive's score. Higher scores come first, ties go to the smaller id.

    Columns: ``anchor_id, positive_id, rank`` (from 1), ``negative_id, positive_score,
    negative_score``. Rows with a null id, label, vector or component, or with a component that is
    not finite, take no part. Shorter vectors count as filled up with zeros. A repeated row can be
    a positive or negative as often as it occurs, but is one anchor, and rows with the anchor's id
    are never its positives. Other columns are ignored; an empty input gives no rows. Scores beyond
    9e16 fail the run. Ids and labels are integers.
    """
    parts = F.transform(F.col(vector_col), lambda x: x.cast("double"))
    usable = F.forall(parts, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    rows = vectors.where(
        usable & F.col(id_col).isNotNull() & F.col(label_col).isNotNull() & F.col(vector_col).isNotNull()
    ).select(
        F.col(id_col).cast("long").alias("id"),
        F.col(label_col).cast("long").alias("label"),
        F.transform(parts, lambda x: F.floor(x * scale)).alias("vector"),
        F.coalesce(is_anchor, F.lit(False)).alias("is_anchor"),
    )
    squares = F.aggregate("vector", F.lit(0.0), lambda total, x: total + x.cast("double") * x)
    facts = rows.agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if("is_anchor").alias("anchors"),
        F.coalesce(F.max(F.size("vector")), F.lit(0)).alias("width"),
        F.coalesce(F.max(squares), F.lit(0.0)).alias("largest"),
    ).first()
    if facts["largest"] >= LARGEST_SCORE:
        raise ValueError(f"scores of up to {facts['largest']:.3g} do not fit; use a smaller scale")
    kind = "smallint" if facts["largest"] < 2**30 else "bigint"
    filled = F.concat("vector", F.array_repeat(F.lit(0).cast("bigint"), F.lit(facts["width"]) - F.size("vector")))
    rows = rows.withColumn("vector", filled.cast(f"array<{kind}>"))
    anchors = rows.where("is_anchor").drop("is_anchor").dropDuplicates(["id"])
    rows = rows.drop("is_anchor")
    primes = needed_primes(facts["largest"])

    def ranked(df: DataFrame, groups: list[str], kind: str, count: int) -> DataFrame:
        order = Window.partitionBy(*groups).orderBy(F.desc(f"{kind}_score"), f"{kind}_id")
        return df.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= count)

    found = _paired_blocks(
        anchors, rows, facts["anchors"], facts["rows"], _positives_in_block(primes, positives),
        "anchor_id long, positive_id long, positive_score long",
    )
    best = cut_lineage(ranked(found, ["anchor_id"], "positive", positives).withColumnRenamed("rank", "positive_rank"))
    scores = best.groupBy(F.col("anchor_id").alias("id")).agg(
        F.transform(F.array_sort(F.collect_list(F.struct("positive_rank", "positive_score"))), lambda s: s["positive_score"]).alias(
            "positive_scores"
        )
    )
    below = _paired_blocks(
        anchors.join(scores, "id"), rows, facts["anchors"], facts["rows"], _negatives_in_block(primes, negatives, window),
        "anchor_id long, positive_rank int, negative_id long, negative_score long",
    )
    return ranked(below, ["anchor_id", "positive_rank"], "negative", negatives).join(
        best, ["anchor_id", "positive_rank"]
    ).select("anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score")
