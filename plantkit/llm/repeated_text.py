"""Find byte strings of a given length that occur more than once in the corpus, by sorting suffixes.

1. Anchors: in every run of ``LENGTH`` bytes the ``ANCHOR_BYTES`` with the smallest hash are
   chosen, so equal runs choose the same place. Only suffixes at anchors are sorted: one in
   about 170. Anchors whose bytes occur once in the corpus are dropped.
2. The others travel with their surroundings, grouped by their bytes. Equal surroundings are
   merged before they travel, and very frequent anchors are grouped by more of the bytes
   around them, so that periodic texts and common lines make no large group. Each group's suffixes,
   and likewise the reversed texts before the anchors, are ordered deep-shallow: a multikey
   sort by the first bytes, then blind tries for those that share long prefixes.
3. Common prefix lengths in both orders tell which runs around an anchor occur again.

Equal texts are handled as one text with a count.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from plantkit.llm.words import mix, powers, text_blocks
from plantkit.session import cut_lineage
from plantkit.sources.tables import read_table

LENGTH = 400
ANCHOR_BYTES = 64
SHALLOW_BYTES = 16
# Rows whose suffixes are ordered together; a group is never split.
ROWS_AT_ONCE = 8192
# Runs around anchors found more often than this are grouped by how far before the anchor they
# start, and then by all the bytes that runs starting between two of these steps share.
FREQUENT = 1000
STEPS = (0, 32, 128, LENGTH - ANCHOR_BYTES + 1)
_VALUES = np.random.default_rng(50).integers(1, 2**63, 256, dtype=np.uint64)


def _anchor_places(codes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The leftmost smallest code of every window of ``LENGTH`` bytes, each place once.

    Also how many bytes before it the first window that chose it starts.
    """
    window = LENGTH - ANCHOR_BYTES + 1
    keys = (codes >> np.uint64(32) << np.uint64(32)) | np.arange(len(codes), dtype=np.uint64)
    padded = np.full(-(-len(keys) // window) * window, np.uint64(2**64 - 1))
    padded[: len(keys)] = keys
    rows = padded.reshape(-1, window)
    ahead = np.minimum.accumulate(rows, axis=1).ravel()
    behind = np.minimum.accumulate(rows[:, ::-1], axis=1)[:, ::-1].ravel()
    n = len(keys) - window + 1
    least = np.minimum(behind[:n], ahead[window - 1 : window - 1 + n])
    first = np.flatnonzero(np.r_[True, least[1:] != least[:-1]])
    places = (least[first] & np.uint64(2**32 - 1)).astype(np.int64)
    return places, places - first


def _anchors(texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Each text's anchors: codes of their bytes, places, and how far before them runs that chose them start."""
    none = np.zeros(0, np.int64)
    for _, data, offsets in text_blocks(texts):
        total = np.zeros(len(data) + 1, np.uint64)
        up, down = powers(len(data) + 1)
        np.cumsum(_VALUES[data] * up[: len(data)], out=total[1:])
        grams = mix((total[ANCHOR_BYTES:] - total[:-ANCHOR_BYTES]) * down[: max(0, len(data) + 1 - ANCHOR_BYTES)])
        for a, b in zip(offsets[:-1].tolist(), offsets[1:].tolist()):
            at, reach = _anchor_places(grams[a : b - ANCHOR_BYTES + 1]) if b - a >= LENGTH else (none, none)
            yield grams[a:b][at].view(np.int64), at, reach


def _find_anchors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        codes = pa.array([codes for codes, _, _ in _anchors(batch.column(1))], pa.list_(pa.int64()))
        yield pa.RecordBatch.from_arrays([batch.column(0), codes], names=["digest", "codes"])


def _join_runs(digests: pa.Array, row: np.ndarray, start: np.ndarray, end: np.ndarray) -> pa.RecordBatch:
    """``digest, start, end`` of runs in the texts of the given rows; those of a text that touch are joined."""
    names = digests.dictionary_encode()
    text = names.indices.to_numpy()[row].astype(np.int64)
    by = np.lexsort([start, text])
    # Texts lie so far apart that runs of different ones never touch.
    start, end = start[by] + (text[by] << 32), end[by] + (text[by] << 32)
    upto = np.maximum.accumulate(end) if len(end) else end
    first = np.flatnonzero(np.r_[True, start[1:] > upto[:-1]][: len(start)])
    last = np.r_[first[1:] - 1, len(start) - 1][: len(first)]
    text = start[first] >> 32
    return pa.RecordBatch.from_arrays(
        [names.dictionary.take(pa.array(text)), pa.array(start[first] - (text << 32)), pa.array(upto[last] - (text << 32))],
        names=["digest", "start", "end"],
    )


def _reachable(data: bytes, code: int, place: int, reach: int, frequent: bool) -> Iterator[tuple[int, bytes, bytes]]:
    """The bytes before and behind an anchor that the runs choosing it cover, with the group to compare them in."""
    import xxhash

    if not frequent:
        yield code, data[place - reach : place], data[place : place + LENGTH]
        return
    for low, high in pairwise(STEPS):
        shared = data[place - low : place + LENGTH - high + 1] if reach >= low else b""
        if len(shared) > low + LENGTH - high:
            yield xxhash.xxh3_64_intdigest(shared) - 2**63, data[place - min(reach, high - 1) : place], data[place : place + LENGTH - low]


def _surroundings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each anchor whose code occurs again, with the bytes that runs around it can reach, and their checksum.

    Surroundings that a batch holds more than once are repeated whatever other batches hold:
    their runs are returned with an ``end``, and one row without a text stands for them all.
    """
    import xxhash

    kinds = (pa.int64(), pa.binary(), pa.int64(), pa.int64(), pa.binary(), pa.binary(), pa.binary())
    for batch in batches:
        digests = batch.column(0).to_pylist()
        found: dict[bytes, tuple[int, bytes, bytes]] = {}
        places: dict[bytes, list[tuple[int, int]]] = {}
        texts = zip(batch.column(1).to_pylist(), batch.column(2).to_pylist(), _anchors(batch.column(1)))
        for row, (text, again, anchors) in enumerate(texts):
            data = text.encode()
            frequent = {x["code"]: x["frequent"] for x in again}
            for code, place, reach in zip(*(x.tolist() for x in anchors)):
                for group, before, after in _reachable(data, code, place, reach, frequent[code]) if code in frequent else ():
                    around = xxhash.xxh3_128_digest(len(before).to_bytes(2) + before + after)
                    found.setdefault(around, (group, before, after))
                    places.setdefault(around, []).append((row, place))
        rows: list[tuple] = []
        settled: list[tuple[int, int, int]] = []
        for around, (code, before, after) in found.items():
            (row, place), *others = places[around]
            if others:
                rows.append((code, None, None, None, around, before, after))
                if len(before) + len(after) >= LENGTH:
                    settled += [(r, p - len(before), p + len(after)) for r, p in places[around]]
            else:
                rows.append((code, digests[row], place, None, around, before, after))
        runs = _join_runs(batch.column(0), *np.array(settled, np.int64).reshape(-1, 3).T)
        for digest, start, end in zip(*(c.to_pylist() for c in runs.columns)):
            rows.append((int.from_bytes(digest[:8], signed=True), digest, start, end, None, None, None))
        for k in range(0, len(rows), ROWS_AT_ONCE):
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, t) for c, t in zip(zip(*rows[k : k + ROWS_AT_ONCE]), kinds)],
                names=["code", "digest", "place", "end", "around", "before", "after"],
            )


def _blind_trie(strings: list[int], size: int) -> tuple[list[int], list[int]]:
    """Order equally long strings, given as integers; also each one's common prefix with the one before.

    Inner nodes hold only the position where their strings part. A new string follows the
    bytes at these positions to some leaf, is compared with that leaf once, and branches off
    where the two differ.
    """

    def byte(x: int, at: int) -> int:
        return x >> 8 * (size - 1 - at) & 255

    root: list = [0]  # a leaf is a list of equal strings' indexes; a node is (position, {byte: child})
    for k in range(1, len(strings)):
        x, node = strings[k], root
        while isinstance(node, tuple):
            node = node[1].get(byte(x, node[0])) or next(iter(node[1].values()))
        apart = x ^ strings[node[0]]
        if not apart:
            node.append(k)
            continue
        split = size - (apart.bit_length() + 7) // 8
        other, parent, node = byte(strings[node[0]], split), None, root
        while isinstance(node, tuple) and node[0] < split:
            parent, node = node, node[1][byte(x, node[0])]
        if isinstance(node, tuple) and node[0] == split:
            node[1][byte(x, split)] = [k]
            continue
        branch = (split, {other: node, byte(x, split): [k]})
        if parent is None:
            root = branch
        else:
            parent[1][byte(x, parent[0])] = branch

    order: list[int] = []
    common: list[int] = []
    waiting: list = [(root, 0)]
    while waiting:
        node, shared = waiting.pop()
        if isinstance(node, tuple):
            children = [node[1][b] for b in sorted(node[1])]
            waiting += [(child, node[0] if n else shared) for n, child in reversed(list(enumerate(children)))]
        else:
            order += node
            common += [shared] + [size] * (len(node) - 1)
    return order, common


def order_suffixes(groups: np.ndarray, strings: list[bytes], size: int) -> tuple[np.ndarray, np.ndarray]:
    """Deep-shallow order of ``strings`` (zero-padded to ``size``) within their groups.

    Returns the order and, for each in it, the common prefix with the string before, -1 where
    a group begins.
    """
    padded = [s.ljust(size, b"\0") for s in strings]
    shallow = np.frombuffer(b"".join(s[:SHALLOW_BYTES] for s in padded), ">u8").reshape(len(strings), -1).astype(np.uint64)
    order = np.lexsort([*shallow.T[::-1], groups])
    keys = np.column_stack([groups[order].view(np.uint64), shallow[order]])
    unlike = keys[1:] != keys[:-1]
    starts = np.r_[0, np.flatnonzero(unlike.any(axis=1)) + 1, len(order)]
    common = np.zeros(len(order), np.int64)
    for a, b in zip(starts[:-1].tolist(), starts[1:].tolist()):
        if b - a > 1:
            deep, shared = _blind_trie([int.from_bytes(padded[i]) for i in order[a:b]], size)
            order[a:b] = order[a:b][deep]
            common[a:b] = shared
        if a and groups[order[a]] == groups[order[a - 1]]:
            x, y = padded[order[a]], padded[order[a - 1]]
            common[a] = next(k for k in range(SHALLOW_BYTES) if x[k] != y[k])
        else:
            common[a] = -1
    return order, common


def _repeated_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """``digest, start, end`` of repeated runs, from rows sorted by code."""

    def search(rows: pa.Table) -> pa.RecordBatch:
        # Equal surroundings are looked at once, and count as repeated if they are.
        names = rows["around"].combine_chunks().dictionary_encode()
        which = names.indices.to_numpy()
        chosen = np.zeros(len(names.dictionary), np.int64)
        chosen[which] = np.arange(len(which))
        several = np.bincount(which) > 1
        some = rows.take(pa.array(chosen))
        codes, before, after = some["code"].to_numpy(), some["before"].to_pylist(), some["after"].to_pylist()
        reach = LENGTH - ANCHOR_BYTES
        right, right_common = order_suffixes(codes, after, LENGTH)
        left, left_common = order_suffixes(codes, [x[::-1] for x in before], reach)
        room_left, room_right = np.array([len(x) for x in before]), np.array([len(x) for x in after])
        repeated = np.zeros((len(codes), reach + 2), bool)
        same_left, same_right = np.empty(len(codes), np.int64), np.empty(len(codes), np.int64)
        for d in range(reach + 1):
            # Strings that agree in the d bytes before the anchor and in the rest of the run behind it.
            same_left[left] = np.cumsum(left_common < d)
            same_right[right] = np.cumsum(right_common < LENGTH - d)
            fits = np.flatnonzero((room_left >= d) & (room_right >= LENGTH - d))
            both = same_left[fits] * (len(codes) + 1) + same_right[fits]
            by = np.argsort(both, kind="stable")
            equal = both[by][1:] == both[by][:-1]
            repeated[fits[by], d] = np.r_[equal, False] | np.r_[False, equal] | several[fits[by]]
        edges = np.diff(repeated.astype(np.int8), axis=1, prepend=0)
        row, low = np.nonzero(edges == 1)
        high = np.nonzero(edges == -1)[1]

        # Back to all anchors that name a text: every stretch of each one's surroundings.
        named = rows["digest"].is_valid()
        rows, which = rows.filter(named), which[named.to_numpy()]
        stretches = np.bincount(row, minlength=len(codes))
        begin = np.cumsum(stretches) - stretches
        times = stretches[which]
        anchor = np.repeat(np.arange(len(which)), times)
        stretch = np.repeat(begin[which] - (np.cumsum(times) - times), times) + np.arange(times.sum())
        place = rows["place"].to_numpy()[anchor]
        return _join_runs(rows["digest"].combine_chunks(), anchor, place - high[stretch] + 1, place - low[stretch] + LENGTH)

    held: list[pa.RecordBatch] = []
    count = 0
    for batch in batches:
        settled = batch.column("end").is_valid()
        yield batch.filter(settled).select(["digest", "place", "end"]).rename_columns(["digest", "start", "end"])
        held.append(batch.filter(pc.invert(settled)))
        count += held[-1].num_rows
        if count >= ROWS_AT_ONCE:
            rows = pa.Table.from_batches(held)
            codes = rows["code"].to_numpy()
            whole = int(np.searchsorted(codes, codes[-1]))  # the last group may go on
            if whole:
                yield search(rows.slice(0, whole))
            held, count = rows.slice(whole).to_batches(), count - whole
    if count:
        yield search(pa.Table.from_batches(held))


def _cut_out(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Merge each text's repeated runs and take the checksum of what is left."""
    for batch in batches:
        sizes, spans, left = [], [], []
        for text, copies, runs in zip(*(batch.column(k).to_pylist() for k in (1, 2, 3))):
            data = text.encode()
            merged: list[list[int]] = []
            if copies > 1 and len(data) >= LENGTH:
                merged = [[0, len(data)]]
            for run in sorted((x["start"], x["end"]) for x in (runs or ()) if not merged or copies == 1):
                if merged and run[0] <= merged[-1][1]:
                    merged[-1][1] = max(merged[-1][1], run[1])
                else:
                    merged.append(list(run))
            rest = hashlib.sha256()
            at = 0
            for start, end in [*merged, [len(data), len(data)]]:
                rest.update(data[at:start])
                at = end
            sizes.append(len(data))
            spans.append([{"start": a, "end": b} for a, b in merged])
            left.append(rest.hexdigest())
        yield pa.RecordBatch.from_arrays(
            [
                batch.column(0),
                pa.array(sizes, pa.int64()),
                pa.array(spans, pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))),
                pa.array(left, pa.string()),
            ],
            names=["digest", "n_bytes", "spans", "kept_sha256"],
        )


def repeated_spans(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per input row: the id, ``n_bytes``, ``spans`` and ``kept_sha256``.

    ``spans`` are the byte ranges ``{start, end}`` of the UTF-8 text covered by strings of
    ``LENGTH`` bytes that also start elsewhere, in the same text or another; ``kept_sha256``
    is the checksum of the bytes outside them.
    Null counts as empty text; texts shorter than ``LENGTH`` repeat nothing; repeated rows are
    copies of each other; null ids are kept; other columns are ignored.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    rows = docs.select(F.col(id_col).alias("id"), text.alias("text"), F.unhex(F.sha2(text, 256)).alias("digest"))
    texts = rows.groupBy("digest").agg(F.first("text").alias("text"), F.count(F.lit(1)).alias("copies"))
    anchors = cut_lineage(
        rows.select("digest", "text")
        .mapInArrow(_find_anchors, "digest binary, codes array<long>")
        .where(F.size("codes") > 0)
        .dropDuplicates(["digest"])
    )
    again = anchors.select(F.explode("codes").alias("code")).groupBy("code").count().where("count > 1")
    candidates = (
        anchors.select("digest", F.explode(F.array_distinct("codes")).alias("code"))
        .join(again.select("code", (F.col("count") > FREQUENT).alias("frequent")), "code")
        .groupBy("digest")
        .agg(F.collect_list(F.struct("code", "frequent")).alias("again"))
    )
    runs = (
        texts.join(candidates, "digest")
        .select("digest", "text", "again")
        .mapInArrow(_surroundings, "code long, digest binary, place long, end long, around binary, before binary, after binary")
        .repartition("code")
        .sortWithinPartitions("code")
        .mapInArrow(_repeated_runs, "digest binary, start long, end long")
        .groupBy("digest")
        .agg(F.collect_list(F.struct("start", "end")).alias("runs"))
    )
    found = (
        texts.join(runs, "digest", "left")
        .select("digest", "text", "copies", "runs")
        .mapInArrow(_cut_out, "digest binary, n_bytes long, spans array<struct<start:long,end:long>>, kept_sha256 string")
    )
    return rows.select("id", "digest").join(found, "digest").select(F.col("id").alias(id_col), "n_bytes", "spans", "kept_sha256")


def document_repeats(spark: SparkSession, base: str) -> DataFrame:
    """How much of every document occurs elsewhere in the ``documents`` table."""
    removed = F.aggregate("spans", F.lit(0).cast("long"), lambda n, s: n + s["end"] - s["start"])
    return repeated_spans(read_table(spark, base, "documents")).select(
        "doc_id", "n_bytes", removed.alias("n_removed"), F.size("spans").cast("long").alias("n_spans"), "kept_sha256"
    )
