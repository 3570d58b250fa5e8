"""Language-model scores from a hidden Markov model trained over the whole corpus.

Frequent words are symbols of their own; rarer ones emit a spelling class, within which a
word's share follows from its count. Baum-Welch counts are summed inside the tasks and then
across partitions. Scores are exact: texts of any length are cut into short runs, each run
becomes a scaled transfer matrix, and a text multiplies the matrices of its runs.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from plantkit.llm.language_id import held_out
from plantkit.llm.words import text_blocks, word_bounds, word_hashes
from plantkit.session import cut_lineage
from plantkit.sources.tables import read_table

STATES = 8
ADDED = 0.1
# Words that make up at least this share of the corpus are symbols: at most 50,000.
FREQUENT_SHARE = 1 / 50_000
SPELLING_CLASSES, SUFFIX_BYTES = 1024, 3
RUN = 64
# The first estimate comes from about so many texts; the model itself from all of them.
START_TEXTS, START_ROUNDS, ROUNDS = 1_500, 12, 2
END = 0


def _tokens(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Word hashes and spelling classes with an end token behind each text, and the texts' offsets."""
    starts, ends, first = word_bounds(data, offsets)
    n = len(first) - 1
    place = np.arange(len(starts)) + np.repeat(np.arange(n), np.diff(first))
    words = np.full(len(starts) + n, END, np.int64)
    spelling = np.zeros(len(words), np.int64)
    words[place] = word_hashes(data, starts, ends).view(np.int64)
    suffix = word_hashes(data, np.maximum(starts, ends - SUFFIX_BYTES), ends)
    spelling[place] = suffix % np.uint64(SPELLING_CLASSES)
    return words, spelling, first + np.arange(n + 1)


def count_words(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """``word, spelling, n`` over all texts, words as hashes; summed up inside the tasks first."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            parts = [_tokens(data, offsets)[:2] for _, data, offsets in text_blocks(batch.column(0))]
            if parts:
                words, spelling = (np.concatenate(x) for x in zip(*parts))
                found, at, n = np.unique(words, return_index=True, return_counts=True)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(found), pa.array(spelling[at]), pa.array(n)], names=["word", "spelling", "n"]
                )

    return (
        docs.select(text_col).mapInArrow(count, "word long, spelling long, n long").groupBy("word", "spelling").agg(F.sum("n").alias("n"))
    )


@dataclass
class Vocabulary:
    """Frequent words (sorted hashes) with counts, and what the rarer ones of each class add up to."""

    words: np.ndarray
    counts: np.ndarray
    tokens: int
    types: int
    class_log: np.ndarray

    def symbols(self, words: np.ndarray, spelling: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Each token's symbol, and whether it is a frequent word."""
        at = np.minimum(np.searchsorted(self.words, words), len(self.words) - 1)
        frequent = self.words[at] == words
        return np.where(frequent, at, len(self.words) + spelling), frequent


@dataclass
class HiddenMarkovModel:
    start: np.ndarray  # state of the first token
    moves: np.ndarray  # state by following state
    emits: np.ndarray  # symbol by state

    def expected_counts(self, symbols: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Baum-Welch counts (first states, moves, emissions) of texts, taken run by run."""
        begin, size, first = _runs(offsets)
        usual = self.emits.sum(axis=0) / self.emits.sum()
        prior = np.where(first[:, None], self.start, usual @ self.moves)
        ahead = np.zeros((RUN, len(begin), STATES))
        active = np.searchsorted(-size, -np.arange(RUN), "left")  # runs longer than t, as runs come longest first
        for t, m in enumerate(active):
            state = (prior[:m] if t == 0 else ahead[t - 1, :m] @ self.moves) * self.emits[symbols[begin[:m] + t]]
            ahead[t, :m] = state / state.sum(axis=1, keepdims=True)
        emitted = np.zeros((len(self.emits), STATES))
        moved = np.zeros((STATES, STATES))
        back = np.ones((len(begin), STATES))
        seen, weights = [], []
        for t in range(RUN - 1, -1, -1):
            m = active[t]
            share = ahead[t, :m] * back[:m]
            share /= share.sum(axis=1, keepdims=True)
            seen.append(symbols[begin[:m] + t])
            weights.append(share)
            if t:
                later = back[:m] * self.emits[seen[-1]]
                reach = later @ self.moves.T
                moved += (ahead[t - 1, :m] / (ahead[t - 1, :m] * reach).sum(axis=1, keepdims=True)).T @ later
                back[:m] = reach / reach.sum(axis=1, keepdims=True)
        seen, shares = np.concatenate(seen), np.concatenate(weights)
        for k in range(STATES):
            emitted[:, k] = np.bincount(seen, shares[:, k], len(self.emits))
        return weights[-1][first].sum(axis=0), moved * self.moves, emitted

    def log10_likelihood(self, symbols: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """The exact log10 probability of each text."""
        begin, size, _ = _runs(offsets)
        through = np.tile(np.eye(STATES), (len(begin), 1, 1))
        scale = np.zeros(len(begin))
        for t, m in enumerate(np.searchsorted(-size, -np.arange(RUN), "left")):
            step = through[:m] * self.emits[symbols[begin[:m] + t]][:, None, :]
            through[:m] = (step.reshape(-1, STATES) @ self.moves).reshape(step.shape)
            if t % 8 == 7:
                total = through[:m].sum(axis=(1, 2))
                through[:m] /= total[:, None, None]
                scale[:m] += np.log10(total)
        runs = -(-np.diff(offsets) // RUN)
        order = np.argsort(begin)  # runs in text order
        nth = np.cumsum(runs) - runs
        state = np.tile(self.start, (len(runs), 1))
        found = np.zeros(len(runs))
        for k in range(runs.max(initial=0)):
            texts = np.flatnonzero(runs > k)
            run = order[nth[texts] + k]
            state[texts] = np.einsum("ts,tsu->tu", state[texts], through[run])
            total = state[texts].sum(axis=1)
            state[texts] /= total[:, None]
            found[texts] += np.log10(total) + scale[run]
        return found

    @staticmethod
    def from_counts(first: np.ndarray, moved: np.ndarray, emitted: np.ndarray) -> HiddenMarkovModel:
        """Normalized counts; each state borrows a little from the words' overall shares."""
        overall = emitted.sum(axis=1, keepdims=True) + ADDED
        emitted = emitted + overall / overall.sum() * max(1.0, 0.001 * emitted.sum() / STATES)
        return HiddenMarkovModel(
            (first + 1) / (first + 1).sum(), (moved + 1) / (moved + 1).sum(axis=1, keepdims=True), emitted / emitted.sum(axis=0)
        )

    @staticmethod
    def first_estimate(symbols: np.ndarray, offsets: np.ndarray, size: int, seed: int = 40) -> HiddenMarkovModel:
        """Sort sample texts into clusters by their words, then let each cluster's words start a state."""
        member = np.random.default_rng(seed).dirichlet(np.full(STATES, 0.3), len(offsets) - 1)
        lengths = np.diff(offsets)
        for _ in range(25):
            each = np.repeat(member, lengths, axis=0)
            emitted = np.stack([np.bincount(symbols, each[:, k], size) for k in range(STATES)], axis=1)
            model = HiddenMarkovModel.from_counts(member.sum(axis=0), np.eye(STATES) * len(symbols) / STATES, emitted)
            fit = np.add.reduceat(np.log(model.emits)[symbols], offsets[:-1], axis=0) + np.log(model.start)
            member = np.exp(fit - fit.max(axis=1, keepdims=True))
            member /= member.sum(axis=1, keepdims=True)
        model.moves = np.full((STATES, STATES), 0.05 / STATES) + 0.95 * np.eye(STATES)
        for _ in range(START_ROUNDS):
            model = HiddenMarkovModel.from_counts(*model.expected_counts(symbols, offsets))
        return model


def _runs(offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Cut texts into runs of at most ``RUN`` tokens: begin, size, whether it starts a text; longest first."""
    lengths = np.diff(offsets)
    runs = -(-lengths // RUN)
    nth = np.arange(runs.sum()) - np.repeat(np.cumsum(runs) - runs, runs)
    size = np.minimum(np.repeat(lengths, runs) - nth * RUN, RUN)
    order = np.argsort(-size, kind="stable")
    return (np.repeat(offsets[:-1], runs) + nth * RUN)[order], size[order], (nth == 0)[order]


def read_vocabulary(counts: DataFrame) -> Vocabulary:
    """Gather the frequent words (a bounded number) and the sums of the others by spelling class."""
    tokens, types = (int(x or 0) for x in counts.agg(F.sum("n"), F.count("n")).first())
    is_frequent = (F.col("n") >= FREQUENT_SHARE * tokens) | (F.col("word") == END)
    frequent = counts.where(is_frequent).select("word", "n").toArrow().sort_by("word")
    rare = counts.where(~is_frequent).groupBy("spelling").agg(F.sum("n").alias("n"), F.count("n").alias("types")).toArrow()
    total = np.full(SPELLING_CLASSES, ADDED)
    total[rare["spelling"].to_numpy()] += rare["n"].to_numpy() + ADDED * rare["types"].to_numpy()
    words, n = frequent["word"].to_numpy(), frequent["n"].to_numpy()
    if not len(words):
        words, n = np.array([END]), np.array([0])
    return Vocabulary(words, n, tokens, types, np.log10(total))


def train_model(docs: DataFrame, vocabulary: Vocabulary, id_col: str = "doc_id", text_col: str = "text") -> HiddenMarkovModel:
    """Baum-Welch over all texts, from a first estimate on a bounded sample of them."""
    size = len(vocabulary.words) + SPELLING_CLASSES
    share = min(1.0, START_TEXTS / max(1, docs.count()))
    drawn = docs.where(F.pmod(F.xxhash64(id_col), F.lit(1 << 20)) < int(share * (1 << 20))).select(id_col, text_col)
    sample = drawn.toArrow().sort_by(id_col)[text_col].combine_chunks()
    parts = [_tokens(data, offsets) for _, data, offsets in text_blocks(sample)]
    if not parts:
        return HiddenMarkovModel.from_counts(np.zeros(STATES), np.zeros((STATES, STATES)), np.zeros((size, STATES)))
    symbols = np.concatenate([vocabulary.symbols(words, spelling)[0] for words, spelling, _ in parts])
    offsets = np.r_[0, np.cumsum(np.concatenate([np.diff(at) for _, _, at in parts]))]
    model = HiddenMarkovModel.first_estimate(symbols, offsets, size)

    for _ in range(ROUNDS):
        shared = docs.sparkSession.sparkContext.broadcast((vocabulary, model))

        def expect(batches: Iterator[pa.RecordBatch], shared=shared) -> Iterator[pa.RecordBatch]:
            words_known, now = shared.value
            total = np.zeros((1 + STATES + size, STATES))
            for batch in batches:
                for _, data, offsets in text_blocks(batch.column(0)):
                    words, spelling, at = _tokens(data, offsets)
                    first, moved, emitted = now.expected_counts(words_known.symbols(words, spelling)[0], at)
                    total += np.vstack([first, moved, emitted])
            rows = np.flatnonzero(total.any(axis=1))
            yield pa.RecordBatch.from_arrays(
                [pa.array(rows), *(pa.array(total[rows, k]) for k in range(STATES))],
                names=["row", *(f"s{k}" for k in range(STATES))],
            )

        columns = ", ".join(f"s{k} double" for k in range(STATES))
        summed = (
            docs.select(text_col)
            .mapInArrow(expect, f"row long, {columns}")
            .groupBy("row")
            .agg(*[F.sum(f"s{k}").alias(f"s{k}") for k in range(STATES)])
            .toArrow()
        )
        total = np.zeros((1 + STATES + size, STATES))
        total[summed["row"].to_numpy()] = np.stack([summed[f"s{k}"].to_numpy() for k in range(STATES)], axis=1)
        model = HiddenMarkovModel.from_counts(total[0], total[1 : 1 + STATES], total[1 + STATES :])
    return model


def score_texts(
    docs: DataFrame, training: Column, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Score every row by a model learned from the rows where ``training`` holds.

    Columns: the id, ``n_tokens`` (words and one end), ``n_known`` (tokens seen in training),
    ``train_tokens``, ``base_score`` (a smoothed unigram model) and ``score`` (the hidden
    Markov model), both log10 probabilities of the text.
    Null and empty texts are an end alone; repeated rows are scored alike; without training
    rows nothing is known and all words count as new; other columns are ignored.
    """
    known = docs.where(training)
    counts = cut_lineage(count_words(known, text_col))
    vocabulary = read_vocabulary(counts)
    model = train_model(known, vocabulary, id_col, text_col)
    shared = docs.sparkSession.sparkContext.broadcast((vocabulary, model))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words_known, trained = shared.value
        frequent_log = np.log10(words_known.counts + ADDED)
        row = TaskContext.get().partitionId() << 40
        for batch in batches:
            for begin, data, offsets in text_blocks(batch.column(1)):
                words, spelling, at = _tokens(data, offsets)
                symbols, frequent = words_known.symbols(words, spelling)
                texts, lengths = len(at) - 1, np.diff(at)
                rows = np.arange(row, row + texts)
                row += texts
                within = np.where(frequent, 0.0, -words_known.class_log[spelling])
                base = np.where(frequent, frequent_log[np.where(frequent, symbols, 0)], 0.0)
                seen = frequent & (words_known.counts[np.where(frequent, symbols, 0)] > 0)
                # One row per text carries its sums; its word is any value, and counts zero times.
                ids = batch.column(0).slice(begin, texts)
                of_text = np.repeat(np.arange(texts), lengths)[~frequent]
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.concat_arrays([ids, ids.take(pa.array(of_text))]),
                        pa.array(np.r_[rows, rows[of_text]]),
                        pa.array(np.r_[rows * 0x9E3779B1, words[~frequent]]),
                        pa.array(np.r_[np.zeros(texts, np.int64), np.ones(len(of_text), np.int64)]),
                        pa.array(np.r_[lengths, np.zeros(len(of_text), np.int64)]),
                        pa.array(np.r_[np.add.reduceat(seen, at[:-1], dtype=np.int64), np.zeros(len(of_text), np.int64)]),
                        pa.array(np.r_[np.add.reduceat(base, at[:-1]), np.zeros(len(of_text))]),
                        pa.array(
                            np.r_[trained.log10_likelihood(symbols, at) + np.add.reduceat(within, at[:-1]), np.zeros(len(of_text))]
                        ),
                    ],
                    names=["id", "row", "word", "times", "n_tokens", "n_known", "base", "model"],
                )

    kind = docs.schema[id_col].dataType.simpleString()
    parts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).mapInArrow(
        score, f"id {kind}, row long, word long, times long, n_tokens long, n_known long, base double, model double"
    )
    rare = F.col("times") * F.log10(F.coalesce("n", F.lit(0)) + ADDED)
    return (
        parts.join(counts.select("word", "n"), "word", "left")
        .groupBy("row", "id")
        .agg(
            F.sum("n_tokens").alias("n_tokens"),
            F.sum(F.col("n_known") + F.when(F.col("n").isNotNull(), F.col("times")).otherwise(0)).alias("n_known"),
            F.sum(F.col("base") + rare).alias("base"),
            F.sum(F.col("model") + rare).alias("score"),
        )
        .select(
            F.col("id").alias(id_col),
            "n_tokens",
            "n_known",
            F.lit(vocabulary.tokens).cast("long").alias("train_tokens"),
            (F.col("base") - F.col("n_tokens") * F.log10(F.lit(vocabulary.tokens + ADDED * (vocabulary.types + 1)))).alias("base_score"),
            "score",
        )
    )


def document_scores(spark: SparkSession, base: str) -> DataFrame:
    """Scores of all documents; a tenth of them is held out from training."""
    aside = held_out("doc_id", 10, 0)
    scored = score_texts(read_table(spark, base, "documents"), ~aside)
    return scored.select("doc_id", aside.alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")
