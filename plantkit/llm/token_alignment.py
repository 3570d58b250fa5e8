"""Align the tokens that two tokenizers give for the same texts.

One is a byte-level BPE, the other a SentencePiece model. Tokens are byte ranges of the text with a
space before it. An as-of join of the token starts, keyed by document, finds for each token the
other side's token that covers its first byte; both directions together give all overlapping
pairs. Pairs that also end together close a group: the smallest stretches of text that both sides
cut out alike.

Tokens of one group are linked. To count in how many documents of the corpus a pair of token ids is
linked, documents are handled in chunks: only the distinct pairs of a chunk are shuffled, and the
corpus counts come back to each chunk once.
"""

from __future__ import annotations

import hashlib
import json
import os
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property, lru_cache

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from plantkit.llm.packing import byte_letters
from plantkit.session import fresh_path
from plantkit.sources.tables import read_table

BYTE_BPE, PIECE_BPE = "byte_bpe_50k.json", "piece_bpe_32k.model"
# How byte-level BPE splits a text before it merges bytes: contractions, letters, digits, signs, white space.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
BLOCK_BYTES = 1 << 20
CHUNK_BYTES = 1 << 24
PIECE_SPACE = "▁"


def byte_vocabulary(tokenizer_json: str) -> dict[bytes, int]:
    """The bytes and id of each token; ids must follow the order of the merges."""
    as_byte = byte_letters()
    file = json.loads(tokenizer_json)
    special = {token["content"] for token in file["added_tokens"]}
    vocabulary = {t: i for t, i in file["model"]["vocab"].items() if t not in special}
    merged = [vocabulary["".join(m.split(" ") if isinstance(m, str) else m)] for m in file["model"]["merges"]]
    if merged != sorted(merged):
        raise ValueError("the tokenizer's ids do not follow its merges")
    return {bytes(map(as_byte.__getitem__, token)): i for token, i in vocabulary.items()}


class Encoders:
    """Both tokenizers, with the bytes of every token."""

    def __init__(self, tokenizer_json: str, piece_model: bytes):
        import tiktoken
        from sentencepiece import SentencePieceProcessor

        self.tokenizer_json = tokenizer_json
        ranks = byte_vocabulary(tokenizer_json)
        self.bytes_model = tiktoken.Encoding("bytes", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={})
        self.pieces_model = SentencePieceProcessor(model_proto=piece_model)
        count = self.pieces_model.get_piece_size()
        pieces = map(self.pieces_model.id_to_piece, range(count))
        self.pieces = [
            bytes([int(piece[3:-1], 16)]) if self.pieces_model.is_byte(i) else piece.replace(PIECE_SPACE, " ").encode()
            for i, piece in enumerate(pieces)
        ]
        self.sizes = np.zeros(max(ranks.values()) + 1, np.int64), np.array([len(p) for p in self.pieces])
        for token, i in ranks.items():
            self.sizes[0][i] = len(token)

    @cached_property
    def slow_bytes_model(self):
        """The same byte-level BPE without a limit on white space; it takes several times as long."""
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        tokenizer = Tokenizer.from_str(self.tokenizer_json)
        tokenizer.encode_special_tokens = True
        return tokenizer

    def byte_tokens(self, text: str) -> np.ndarray:
        try:
            return np.array(self.bytes_model.encode_ordinary(text), np.uint32)
        except ValueError:  # about a million white-space characters in a row
            return np.array(self.slow_bytes_model.encode(text, add_special_tokens=False).ids, np.uint32)

    def encode(self, text: str | None) -> tuple[np.ndarray, np.ndarray]:
        """Ids of both sides; none if the text is missing or a side does not give its bytes back."""
        if text:
            a = self.byte_tokens(" " + text)
            b = self.pieces_model.encode(text)
            if b"".join(map(self.pieces.__getitem__, b)) == b" " + text.encode():
                return a, np.array(b, np.uint32)
        return np.zeros(0, np.uint32), np.zeros(0, np.uint32)


@lru_cache(maxsize=1)
def _encoders(tokenizer_json: str, piece_model: bytes) -> Encoders:
    return Encoders(tokenizer_json, piece_model)


@dataclass
class Side:
    """The tokens that one tokenizer gives for a block of documents."""

    doc: np.ndarray
    token: np.ndarray
    start: np.ndarray
    end: np.ndarray
    group: np.ndarray | None = None

    def close_groups(self, last: np.ndarray) -> None:
        """Number the groups through, given each one's last token."""
        closes = np.zeros(len(self.doc) + 1, np.int64)
        closes[last + 1] = 1
        self.group = np.cumsum(closes)[:-1]


def _side(tokens: list[np.ndarray], sizes: np.ndarray) -> Side:
    ids = np.concatenate(tokens).astype(np.int64)
    ends = np.cumsum(sizes[ids])
    return Side(np.repeat(np.arange(len(tokens)), [len(t) for t in tokens]), ids, ends - sizes[ids], ends)


def overlaps(a: Side, b: Side) -> tuple[np.ndarray, np.ndarray]:
    """Positions of all pairs of tokens that share a byte."""
    left = pd.DataFrame({"doc": a.doc, "start": a.start, "a": np.arange(len(a.doc))})
    right = pd.DataFrame({"doc": b.doc, "start": b.start, "b": np.arange(len(b.doc))})
    covers_a = pd.merge_asof(left, right, on="start", by="doc")
    covers_b = pd.merge_asof(right, left, on="start", by="doc")
    # Pairs that start together were found from the other side already.
    new = a.start[covers_b["a"].to_numpy()] != b.start
    return (
        np.concatenate([covers_a["a"].to_numpy(), covers_b["a"].to_numpy()[new]]),
        np.concatenate([covers_a["b"].to_numpy(), covers_b["b"].to_numpy()[new]]),
    )


def align(a: Side, b: Side) -> tuple[np.ndarray, np.ndarray]:
    """Set both sides' groups; returns the overlapping pairs."""
    x, y = overlaps(a, b)
    together = a.end[x] == b.end[y]
    a.close_groups(x[together])
    b.close_groups(y[together])
    return x, y


def _blocks(batches: Iterator[pa.RecordBatch], encoders: Encoders) -> Iterator[tuple[pa.Array, Side, Side, int]]:
    """Runs of documents of about BLOCK_BYTES, tokenized: their ids, both sides and their bytes."""
    ids, pairs, size = [], [], 0
    kind = pa.int64()
    for batch in batches:
        kind = batch.column(0).type
        for name, text in zip(batch.column(0), batch.column(1)):
            ids.append(name.as_py())
            pairs.append(encoders.encode(text.as_py()))
            size += int(encoders.sizes[1][pairs[-1][1]].sum())
            if size >= BLOCK_BYTES:
                yield pa.array(ids, kind), *(_side(list(t), s) for t, s in zip(zip(*pairs), encoders.sizes)), size
                ids, pairs, size = [], [], 0
    if ids:
        yield pa.array(ids, kind), *(_side(list(t), s) for t, s in zip(zip(*pairs), encoders.sizes)), size


@lru_cache(maxsize=1)
def _written_ids(count: int) -> list[str]:
    """Every id as text with each of the marks that can follow it."""
    return [f"{i}{mark}" for mark in ",|;" for i in range(count)]


def group_texts(a: Side, b: Side, docs: int) -> Iterator[str]:
    """Each document's groups, written as ``a1,a2|b1;a3|b2,b3``."""
    count = 1 << int(max(a.token.max(initial=1), b.token.max(initial=1))).bit_length()
    written = np.empty(len(a.token) + len(b.token), np.int64)
    groups = a.group.max(initial=-1) + 1
    before_a, before_b = (np.append(0, np.cumsum(np.bincount(side.group, minlength=groups))) for side in (a, b))
    for side, before, mark in ((a, before_b[a.group], 1), (b, before_a[b.group + 1], 2)):
        closes = np.append(side.group[1:], -1) != side.group
        written[np.arange(len(side.token)) + before] = side.token + closes * (mark * count)
    words = list(map(_written_ids(count).__getitem__, written.tolist()))
    bounds = np.searchsorted(a.doc, np.arange(docs + 1)) + np.searchsorted(b.doc, np.arange(docs + 1))
    for start, end in zip(bounds[:-1].tolist(), bounds[1:].tolist()):
        yield "".join(words[start:end])[:-1]


def _distinct(keys: np.ndarray, weights: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray]:
    """Distinct keys in order, with the sum of their weights or their number."""
    if weights is None:
        return np.unique(keys, return_counts=True)
    order = np.argsort(keys)
    keys = keys[order]
    first = np.flatnonzero(np.append(True, keys[1:] != keys[:-1])[: len(keys)])
    return keys[first], np.add.reduceat(weights[order], first) if len(first) else weights[:0]


def linked_pairs(a: Side, b: Side, width: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Per document, the distinct linked id pairs (``a * width + b``) and how often each occurs."""
    # Equal tokens of a group are counted first, so long runs of one sign stay small.
    (ka, na), (kb, nb) = (_distinct((side.group << 24) | side.token) for side in (a, b))
    groups = a.group.max(initial=-1) + 1
    size = np.bincount(kb >> 24, minlength=groups)
    partners = size[ka >> 24]
    left = np.repeat(np.arange(len(ka)), partners)
    right = np.arange(len(left)) + np.repeat((np.cumsum(size) - size)[ka >> 24] - np.cumsum(partners) + partners, partners)
    doc_of_group = np.zeros(groups, np.int64)
    doc_of_group[a.group] = a.doc
    mask = (1 << 24) - 1
    span = (int(a.token.max(initial=0)) + 1) * width
    key = doc_of_group[ka[left] >> 24] * span + (ka[left] & mask) * width + (kb[right] & mask)
    key, weight = _distinct(key, na[left] * nb[right])
    return key // span, key % span, weight


def read_encoders(folder: str | None = None) -> tuple[str, bytes]:
    """Both tokenizers' files; the folder defaults to the one that TOKENIZER_DIR names."""
    folder = folder or os.environ["TOKENIZER_DIR"]
    with open(os.path.join(folder, BYTE_BPE), encoding="utf-8") as a, open(os.path.join(folder, PIECE_BPE), "rb") as b:
        return a.read(), b.read()


def token_groups(docs: DataFrame, files: tuple[str, bytes], id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Each document's aligned token groups as text: ``a1,a2|b1;a3|b2,b3``, decimal ids in order.

    Texts that are null or empty, or that a tokenizer does not give back byte by byte, have empty
    ``groups``. Repeated rows and null ids are handled like any other; other columns are ignored; an
    empty input gives an empty result.
    """

    def groups(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for ids, a, b, _ in _blocks(batches, _encoders(*files)):
            align(a, b)
            yield pa.RecordBatch.from_arrays([ids, pa.array(group_texts(a, b, len(ids)), pa.string())], names=["id", "groups"])

    kind = docs.schema[id_col].dataType.simpleString()
    found = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).mapInArrow(groups, f"id {kind}, groups string")
    return found.withColumnRenamed("id", id_col)


COUNTS = ["n_a", "n_b", "n_groups", "n_links", "n_overlaps"]


def _link_rows(files: tuple[str, bytes], width: int):
    """A row for each document with its linked pairs, and one for each chunk with its distinct pairs."""

    def links(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = ["chunk", "id", "groups_sha256", *COUNTS, "pairs", "counts"]
        chunk, size = TaskContext.get().partitionId() << 32, 0
        seen: list[tuple[np.ndarray, np.ndarray]] = []

        def totals() -> pa.RecordBatch:
            pairs, docs = _distinct(*map(np.concatenate, zip(*seen)))
            nothing = [pa.nulls(1, kind), pa.nulls(1, pa.string()), *([pa.nulls(1, pa.int64())] * len(COUNTS))]
            lists = [pa.array([x], pa.list_(pa.int64())) for x in (pairs, docs)]
            return pa.RecordBatch.from_arrays([pa.array([chunk]), *nothing, *lists], names=names)

        for ids, a, b, block in _blocks(batches, _encoders(*files)):
            kind, n = ids.type, len(ids)
            x, _ = align(a, b)
            doc, pairs, weights = linked_pairs(a, b, width)
            bounds = np.searchsorted(doc, np.arange(n + 1))
            last_groups = np.flatnonzero(np.append(a.group[1:], -1) != a.group)
            digests = [hashlib.sha256(text.encode()).hexdigest() if text else "" for text in group_texts(a, b, n)]
            counts = [
                np.bincount(a.doc, minlength=n),
                np.bincount(b.doc, minlength=n),
                np.bincount(a.doc[last_groups], minlength=n),
                np.diff(np.append(0, np.cumsum(weights))[bounds]),
                np.bincount(a.doc[x], minlength=n),
            ]
            lists = [pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), pa.array(values)) for values in (pairs, weights)]
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.full(n, chunk)), ids, pa.array(digests, pa.string()), *map(pa.array, counts), *lists], names=names
            )
            seen.append(_distinct(pairs))
            size += block
            if size >= CHUNK_BYTES:
                yield totals()
                chunk, size, seen = chunk + 1, 0, []
        if seen:
            yield totals()

    return links


def _rate(docs: pa.Table, known: pa.Table) -> pa.Table:
    """Each document's links rated by the corpus counts of their pairs."""
    pair = known.column("pair").to_numpy()
    order = np.argsort(pair)
    lists = docs.column("pairs").combine_chunks()
    at = order[np.searchsorted(pair, lists.flatten().to_numpy(), sorter=order)]
    weights = docs.column("counts").combine_chunks().flatten().to_numpy()
    bounds = np.append(0, np.cumsum(lists.value_lengths().to_numpy()))

    def total(values: np.ndarray) -> np.ndarray:
        return np.diff(np.append(0, np.cumsum(values))[bounds])

    rated = docs.select(["id", *COUNTS, "groups_sha256"])
    rated = rated.append_column("n_best", pa.array(total(weights * known.column("best").to_numpy()[at])))
    return rated.append_column("count_sum", pa.array(total(weights * known.column("docs").to_numpy()[at])))


def token_alignment(docs: DataFrame, files: tuple[str, bytes], id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: how its tokens align and how common its links are in the corpus.

    Columns: the id; ``n_a`` and ``n_b`` (tokens of either side); ``n_groups``; ``n_links`` (pairs
    of tokens that share a group); ``n_best`` (links whose pair of ids is linked in as many documents
    as any pair with the same first id); ``count_sum`` (the documents that hold each link's pair,
    added up); ``n_overlaps`` (pairs that share a byte); ``groups_sha256`` (of the text that
    ``token_groups`` gives). Odd texts and rows are treated as there: without tokens all counts are
    zero and the digest is empty. A repeated row counts as another document.
    """
    spark = docs.sparkSession
    from sentencepiece import SentencePieceProcessor

    width = SentencePieceProcessor(model_proto=files[1]).get_piece_size()
    kind = docs.schema[id_col].dataType.simpleString()
    whole = ", ".join(f"{name} long" for name in COUNTS)
    path = fresh_path(spark, "token_links")
    docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).mapInArrow(
        _link_rows(files, width),
        f"chunk long, id {kind}, groups_sha256 string, {whole}, pairs array<long>, counts array<long>",
    ).write.parquet(path)
    chunks = spark.read.parquet(path).where("groups_sha256 is null").select("chunk", F.explode(F.arrays_zip("pairs", "counts")).alias("p"))
    chunks = chunks.select("chunk", F.col("p.pairs").alias("pair"), F.col("p.counts").alias("docs"))
    first_id = F.floor(F.col("pair") / width)
    corpus = chunks.groupBy("pair").agg(F.sum("docs").alias("docs")).withColumn("a", first_id)
    highest = corpus.groupBy("a").agg(F.max("docs").alias("highest"))
    rated = corpus.join(highest, "a").select("pair", "docs", (F.col("docs") == F.col("highest")).cast("long").alias("best"))
    known = chunks.select("chunk", "pair").join(rated, "pair")
    texts = spark.read.parquet(path).where("groups_sha256 is not null")
    counted = texts.groupBy("chunk").cogroup(known.groupBy("chunk")).applyInArrow(
        _rate, f"id {kind}, {whole}, groups_sha256 string, n_best long, count_sum long"
    )
    return counted.withColumnRenamed("id", id_col)


def document_alignment(spark: SparkSession, base: str) -> DataFrame:
    """The alignment of two tokenizers over the whole ``documents`` table."""
    return token_alignment(read_table(spark, base, "documents"), read_encoders())
