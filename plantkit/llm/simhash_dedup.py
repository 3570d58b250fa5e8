"""Near-duplicate groups from 64-bit SimHash fingerprints, searched with vantage-point trees.

Two fingerprints that differ in at most three bits differ in at most one bit of either their
left or their right half. So there are two trees, one for each half. A node splits its points by
their Hamming distance to a vantage point; the triangle bound says which points beyond the
split can still have a partner inside it, and only these are looked up on that side as well.

1. A bounded sample shapes the two shared trees. Their leaves are the shards: every fingerprint
   lies in one shard of each tree and visits those whose bounds it overlaps.
2. Each shard goes on splitting in its own task, by trees of its own points, without copying rows.
3. In the last leaves all pairs are compared exactly, and only links that join something are kept.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from plantkit.llm.near_dedup import connected_components
from plantkit.session import cut_lineage
from plantkit.sources.tables import read_table

SHINGLE_WORDS = 3
HASH_SEED = 42
# Fingerprints are linked when they differ in so many bits or fewer; then one half differs in at most one.
MAX_BITS, MAX_HALF_BITS = 3, 1
HALVES = (0xFFFFFFFF00000000, 0x00000000FFFFFFFF)
WHOLE = 0xFFFFFFFFFFFFFFFF
# Shards aim at SHARD_POINTS fingerprints, up to 2**MAX_DEPTH of them; SAMPLED points shape each.
SHARD_POINTS, MAX_DEPTH, SAMPLED = 4096, 16, 16
LEAF_POINTS = 128
BLOCK_SHINGLES = 1 << 16
BLOCK_PAIRS = 1 << 22


def fingerprint(text: bytes) -> int:
    """The SimHash of a text: each bit is the majority of that bit over its shingles' hashes."""
    import xxhash

    digest = xxhash.xxh64_intdigest
    words = text.lower().split()
    if not words:
        return 0
    parts = [words[k:] for k in range(SHINGLE_WORDS)] if len(words) >= SHINGLE_WORDS else [[word] for word in words]
    ones, total = np.zeros(64, np.int64), len(parts[-1])
    for k in range(0, total, BLOCK_SHINGLES):
        some = zip(*(part[k : k + BLOCK_SHINGLES] for part in parts))
        hashes = np.array([digest(b" ".join(shingle), HASH_SEED) for shingle in some], "<u8")
        ones += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1).sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > total).view("<u8")[0])


def _fingerprints(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        texts = pc.fill_null(batch.column(1), "").cast(pa.large_binary())
        codes = np.fromiter((fingerprint(text.as_py()) for text in texts), np.uint64, len(texts))
        yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(codes.view(np.int64))], names=["id", "code"])


class VantageTree:
    """A tree over fingerprints for one of their halves; node k has the children 2k and 2k+1.

    Points up to ``radius`` from ``vantage`` lie in the first child. Where all points agree in
    their half, the distance between whole fingerprints splits them instead.
    """

    def __init__(self, points: np.ndarray, half: int, leaf_points: int, max_depth: int = 48):
        self.nodes: dict[int, tuple[np.uint64, np.uint64, int, int]] = {}
        todo = [(1, points)]
        while todo:
            node, some = todo.pop()
            if len(some) <= leaf_points or node >> max_depth:
                continue
            for mask, reach in ((HALVES[half], MAX_HALF_BITS), (WHOLE, MAX_BITS)):
                mask = np.uint64(mask)
                # Of a few candidates, the one whose distances are spread most.
                vantage = max(some[:: len(some) // 4 + 1], key=lambda v: np.bitwise_count((some ^ v) & mask).std())
                distance = np.bitwise_count((some ^ vantage) & mask)
                if distance.min() < distance.max():
                    radius = min(int(np.median(distance)), int(distance.max()) - 1)
                    self.nodes[node] = vantage, mask, radius, reach
                    todo += [(2 * node, some[distance <= radius]), (2 * node + 1, some[distance > radius])]
                    break

    def leaves(self, points: np.ndarray, visiting: np.ndarray) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        """Each leaf with the positions of the points in it and of those that may have partners there.

        Across a split, the points outside look for partners inside, not the other way round.
        """
        todo = [(1, np.flatnonzero(~visiting), np.flatnonzero(visiting))]
        while todo:
            node, lying, guests = todo.pop()
            if not len(lying):
                continue
            if node not in self.nodes:
                yield node, lying, guests
                continue
            vantage, mask, radius, reach = self.nodes[node]
            own = np.bitwise_count((points[lying] ^ vantage) & mask).astype(np.int16)
            other = np.bitwise_count((points[guests] ^ vantage) & mask).astype(np.int16)
            inside = own <= radius
            near = lying[~inside & (own <= radius + reach)]
            todo.append((2 * node, lying[inside], np.concatenate([near, guests[other <= radius + reach]])))
            todo.append((2 * node + 1, lying[~inside], guests[other > radius - reach]))


def _merge(labels: np.ndarray, a: np.ndarray, b: np.ndarray) -> None:
    """Give all points that the pairs connect the smallest of their labels."""
    while True:
        low, high = np.minimum(labels[a], labels[b]), np.maximum(labels[a], labels[b])
        apart = low < high
        if not apart.any():
            return
        np.minimum.at(labels, high[apart], low[apart])
        while (labels != labels[labels]).any():
            labels[:] = labels[labels]


def _leaf_links(codes: np.ndarray, lying: int) -> tuple[np.ndarray, np.ndarray]:
    """Links that connect all points within MAX_BITS of one of the first ``lying`` points: a forest, not all pairs."""
    labels = np.arange(len(codes))
    step = max(1, BLOCK_PAIRS // lying)
    for k in range(0, len(codes), step):
        rows, columns = np.arange(k, min(k + step, len(codes))), np.arange(lying)
        if k:
            # What is already connected to the largest group is not compared with it again.
            largest = np.bincount(labels[:lying]).argmax()
            member = labels[rows] == largest
            blocks = [(rows[member], columns[labels[:lying] != largest]), (rows[~member], columns)]
        else:
            blocks = [(rows, columns)]
        for some, others in blocks:
            a, b = np.nonzero(np.bitwise_count(codes[some, None] ^ codes[others]) <= MAX_BITS)
            _merge(labels, some[a], others[b])
    linked = np.flatnonzero(labels != np.arange(len(codes)))
    return linked, labels[linked]


def _shard_links(shard: pa.Table) -> pa.Table:
    half = shard.column("tree")[0].as_py()
    ids, codes = shard.column("id").to_numpy(), shard.column("code").to_numpy().view(np.uint64)
    visiting = shard.column("visiting").to_numpy()
    found = [(ids[:0], ids[:0])]
    for _, lying, guests in VantageTree(codes[~visiting], half, LEAF_POINTS).leaves(codes, visiting):
        at = np.concatenate([lying, guests])
        a, b = _leaf_links(codes[at], len(lying))
        found.append((ids[at[a]], ids[at[b]]))
    a, b = (np.concatenate(side) for side in zip(*found))
    return pa.table({"a": a, "b": b})


def similar_fingerprints(points: DataFrame) -> DataFrame:
    """Links ``a, b`` that connect the ids of all fingerprints within MAX_BITS of each other.

    ``points`` holds distinct fingerprints in ``code`` with one ``id`` each, both 64-bit integers.
    """
    count = points.count()
    depth = min(MAX_DEPTH, max(0, count // SHARD_POINTS).bit_length())
    one_in = max(1, count // (SAMPLED << depth))
    sampled = points.where(F.pmod(F.xxhash64("code"), F.lit(one_in)) == 0).select("code").toArrow()
    sample = np.sort(sampled.column(0).to_numpy()).view(np.uint64)
    np.random.default_rng(11).shuffle(sample)
    trees = [VantageTree(sample, half, SAMPLED // 2, depth) for half in (0, 1)]

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            codes = batch.column("code").to_numpy().view(np.uint64)
            none = np.zeros(len(codes), bool)
            for half, tree in enumerate(trees):
                for leaf, lying, guests in tree.leaves(codes, none):
                    part = batch.take(pa.array(np.concatenate([lying, guests])))
                    visiting = np.arange(len(part)) >= len(lying)
                    columns = [np.full(len(part), half, np.int32), np.full(len(part), leaf, np.int32), visiting]
                    yield pa.RecordBatch.from_arrays(
                        [*map(pa.array, columns), *part.columns], names=["tree", "leaf", "visiting", "id", "code"]
                    )

    shards = points.select("id", "code").mapInArrow(assign, "tree int, leaf int, visiting boolean, id long, code long")
    return shards.groupBy("tree", "leaf").applyInArrow(_shard_links, "a long, b long")


def similar_groups(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per input row: the id, its ``fingerprint`` (16 hex digits) and ``component_id``.

    Texts are linked when the fingerprints of their three-word shingles differ in at most three
    bits; a component's id is the smallest id in it. Null and empty texts have the fingerprint
    zero and are linked like any other; rows with a null id are linked with nothing and have no
    component; repeated rows share their component; other columns are ignored; an empty input
    gives an empty result. Ids are 64-bit integers.
    """
    texts = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    coded = cut_lineage(texts.mapInArrow(_fingerprints, "id long, code long"))
    points = cut_lineage(coded.where("id is not null").groupBy("code").agg(F.min("id").alias("id")))
    components = connected_components(similar_fingerprints(points))
    placed = points.join(components, "id", "left").select("code", F.coalesce("component", "id").alias("component"))
    return coded.join(placed, "code", "left").select(
        F.col("id").alias(id_col),
        F.lower(F.lpad(F.hex("code"), 16, "0")).alias("fingerprint"),
        F.when(F.col("id").isNotNull(), F.col("component")).alias("component_id"),
    )


def document_similar_groups(spark: SparkSession, base: str) -> DataFrame:
    """Groups of similar fingerprints over the whole ``documents`` table."""
    return similar_groups(read_table(spark, base, "documents"))
