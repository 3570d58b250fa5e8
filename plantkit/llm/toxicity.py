"""Toxicity scores from a small convolutional network over hashed words.

A word is embedded as the sum of two hashed vectors, one for the word and one for its first
letters, so that inflected forms share what is learned. Words that few labelled texts hold
count as blanks: they could only be learned by heart. Filters over one, two and three
words slide over the whole text, and the strongest response of each decides. The decision
threshold is calibrated for each language, which is told from the text itself. The network is
fitted on a sample; words are counted and thresholds set over all labelled texts.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from plantkit.llm.language_id import LETTERS, LanguageFilter, held_out
from plantkit.llm.words import text_blocks, word_bounds, word_hashes
from plantkit.sources.tables import read_table

# The network is fitted on a sample of about so many labelled rows, drawn by a hash of the id.
MAX_TRAINING_ROWS = 8_000
BUCKETS, WIDTH, FILTERS = 1 << 17, 8, 8
SPANS = (1, 2, 3)
PREFIX_BYTES = 4
# A word or word beginning is learned when so many labelled texts hold it.
MIN_TEXTS = 3
TRAINING_VISITS, BATCH, RATE = 50_000, 32, 0.1
# Languages with fewer toxic rows share one threshold.
MIN_CALIBRATION = 10
# Scores are counted in so many steps a unit.
STEPS = 64
# Labels are sent to the texts up to so many; beyond, the join is left to Spark.
MAX_BROADCAST_LABELS = 1_000_000
_PAD = max(SPANS)


def _words(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Buckets of each word (row 0) and of its first letters (row 1), and the texts' offsets.

    Each text is followed by blanks, where the buckets are -1.
    """
    letters = LETTERS[data]
    starts, ends, first = word_bounds(letters, offsets)
    shift = np.uint64(64 - BUCKETS.bit_length() + 1)
    place = np.arange(len(starts)) + _PAD * np.repeat(np.arange(len(first) - 1), np.diff(first))
    buckets = np.full((2, len(starts) + _PAD * (len(first) - 1)), -1, np.int64)
    buckets[0, place] = word_hashes(letters, starts, ends) >> shift
    buckets[1, place] = word_hashes(letters, starts, np.minimum(ends, starts + PREFIX_BYTES)) >> shift
    return buckets, first + _PAD * np.arange(len(first))


@dataclass
class ToxicityModel:
    """Embeddings (the last row is the blank), filters by span, output weights, thresholds."""

    vectors: np.ndarray
    filters: list[np.ndarray]
    output: np.ndarray
    bias: float = 0.0
    languages: LanguageFilter | None = None
    thresholds: np.ndarray = field(default_factory=lambda: np.zeros(1))

    @staticmethod
    def start(seed: int = 30) -> ToxicityModel:
        rng = np.random.default_rng(seed)
        vectors = rng.normal(0, 0.1, (BUCKETS + 1, WIDTH)).astype(np.float32)
        vectors[-1] = 0
        filters = [rng.normal(0, 0.3, (span, WIDTH, FILTERS)).astype(np.float32) for span in SPANS]
        return ToxicityModel(vectors, filters, rng.normal(0, 0.3, len(SPANS) * FILTERS).astype(np.float32))

    def responses(self, buckets: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, list[np.ndarray]]:
        """The embedded words, and each filter's response at every position of the texts."""
        embedded = self.vectors[buckets[0]] + self.vectors[buckets[1]]
        inside = []
        for kernel in self.filters:
            out = embedded @ kernel[0]
            for k in range(1, len(kernel)):
                out[:-k] += (embedded @ kernel[k])[k:]
            # Windows may begin at a text's first blank (response 0), but not reach into the next text.
            for k in range(1, _PAD):
                out[offsets[1:] - k] = -np.inf
            inside.append(out)
        return embedded, inside

    def logits(self, texts: pa.Array) -> np.ndarray:
        found = np.zeros(len(texts))
        for row, data, offsets in text_blocks(texts):
            buckets, at = _words(data, offsets)
            _, inside = self.responses(buckets, at)
            pooled = np.hstack([np.maximum.reduceat(x, at[:-1], axis=0) for x in inside])
            found[row : row + len(pooled)] = pooled @ self.output + self.bias
        return found

    def score(self, texts: pa.Array) -> np.ndarray:
        """Probability-like scores; 0.5 is the threshold of the text's language."""
        threshold = self.thresholds[-1]
        if self.languages is not None and self.languages.languages:
            threshold = self.thresholds[self.languages.matches(texts).argmax(axis=1)]
        return 1 / (1 + np.exp(-np.clip(self.logits(texts) - threshold, -50, 50)))

    def fit(self, texts: pa.Array, toxic: np.ndarray, holding: np.ndarray, seed: int = 31) -> None:
        """Gradient descent with per-parameter rates; only the strongest windows carry gradients.

        ``holding`` tells for each bucket how many labelled texts hold it.
        """
        rng = np.random.default_rng(seed)
        blocks = []
        for _, data, offsets in text_blocks(texts):
            buckets, at = _words(data, offsets)
            blocks.append((buckets.astype(np.int32), at))
        rare = np.append(holding < MIN_TEXTS, True)
        # What the sample lacks has nothing to learn from and must not add noise either.
        absent = np.ones(BUCKETS + 1, bool)
        for buckets, _ in blocks:
            absent[buckets] = False
        self.vectors[rare | absent] = 0
        docs = []
        for buckets, at in blocks:
            buckets[rare[buckets]] = -1
            docs += [buckets[:, a:b] for a, b in zip(at[:-1], at[1:])]
        weight = np.where(toxic == 1, np.sqrt((toxic == 0).sum() / max(1, (toxic == 1).sum())), 1.0)
        squares = [np.full(x.shape, 1e-2, np.float32) for x in (self.vectors, *self.filters, self.output)]

        def step(param: np.ndarray, square: np.ndarray, gradient: np.ndarray, at=...) -> None:
            square[at] += gradient**2
            param[at] -= RATE * gradient / np.sqrt(square[at])

        for _ in range(max(1, TRAINING_VISITS // len(docs))):
            order = rng.permutation(len(docs))
            for k in range(0, len(order), BATCH):
                some = order[k : k + BATCH]
                offsets = np.r_[0, np.cumsum([docs[i].shape[1] for i in some])]
                buckets = np.concatenate([docs[i] for i in some], axis=1)
                embedded, inside = self.responses(buckets, offsets)
                best = [np.array([x[a:b].argmax(axis=0) + a for a, b in zip(offsets[:-1], offsets[1:])]) for x in inside]
                pooled = np.hstack([np.take_along_axis(x, at, axis=0) for x, at in zip(inside, best)])
                chance = 1 / (1 + np.exp(-np.clip(pooled @ self.output + self.bias, -50, 50)))
                error = ((chance - toxic[some]) * weight[some] / len(some)).astype(np.float32)
                back = error[:, None] * self.output
                touched, pushes = [], []
                for s, (kernel, at) in enumerate(zip(self.filters, best)):
                    push = back[:, s * FILTERS : (s + 1) * FILTERS]
                    gradient = np.zeros_like(kernel)
                    for j in range(len(kernel)):
                        where = np.minimum(at + j, len(embedded) - 1)
                        gradient[j] = np.einsum("df,dfw->wf", push, embedded[where])
                        vector = push[:, :, None] * kernel[j].T[None]
                        for half in buckets:
                            touched.append(half[where].ravel())
                            pushes.append(vector.reshape(-1, WIDTH))
                    step(kernel, squares[1 + s], gradient)
                step(self.output, squares[-1], pooled.T @ error)
                self.bias -= RATE * float(error.sum())
                rows, inverse = np.unique(np.concatenate(touched), return_inverse=True)
                total = np.zeros((len(rows), WIDTH), np.float32)
                np.add.at(total, inverse, np.concatenate(pushes))
                total[rows < 0] = 0
                step(self.vectors, squares[0], total, rows)

    def calibrate(self, counts: pa.Table) -> None:
        """For each language, the threshold with the fewest errors, halfway between scores.

        ``counts`` has the rows ``n`` and the toxic ones by ``language``, ``fitted`` and step of
        the score, with the lowest and highest score. Texts the network was fitted on only help
        where the others hold too few toxic ones.
        """
        language, fitted, step, n, toxic, low, high = (
            counts[x].to_numpy() for x in ("language", "fitted", "step", "n", "toxic", "low", "high")
        )

        def best(where: np.ndarray) -> float | None:
            for part in (where & ~fitted, where):
                if toxic[part].sum() >= MIN_CALIBRATION:
                    break
            else:
                return None
            return cut(part)

        def cut(where: np.ndarray) -> float:
            _, at = np.unique(step[where], return_inverse=True)
            y, x = np.bincount(at, toxic[where]), np.bincount(at, (n - toxic)[where])
            lowest, highest = np.full(len(y), np.inf), np.full(len(y), -np.inf)
            np.minimum.at(lowest, at, low[where])
            np.maximum.at(highest, at, high[where])
            errors = np.r_[0, np.cumsum(y)] + np.r_[np.cumsum(x[::-1])[::-1], 0]
            cuts = np.r_[lowest[:1] - 1, (lowest[1:] + highest[:-1]) / 2, highest[-1:] + 1]
            least = np.flatnonzero(errors == errors.min())
            return float(cuts[least[len(least) // 2]])

        everywhere = np.ones(len(n), bool)
        shared = best(everywhere)
        if shared is None:
            shared = cut(everywhere) if toxic.sum() else 0.0
        own = [best(language == k) for k in range(max(1, len(self.languages.languages)))]
        self.thresholds = np.array([shared if x is None else x for x in own])


def count_holding(texts: DataFrame) -> np.ndarray:
    """In how many texts of the only column each bucket occurs, as a word or as its first letters."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        holding = np.zeros(BUCKETS, np.int64)
        for batch in batches:
            for _, data, offsets in text_blocks(batch.column(0)):
                buckets, at = _words(data, offsets)
                places = np.repeat(np.arange(len(at) - 1), np.diff(at)) * BUCKETS + buckets
                holding += np.bincount(np.unique(places[buckets >= 0]) % BUCKETS, minlength=BUCKETS)
        found = np.flatnonzero(holding)
        yield pa.RecordBatch.from_arrays([pa.array(found), pa.array(holding[found])], names=["bucket", "n"])

    counts = texts.mapInArrow(count, "bucket long, n long").groupBy("bucket").agg(F.sum("n").alias("n")).toArrow()
    holding = np.zeros(BUCKETS, np.int64)
    holding[counts["bucket"].to_numpy()] = counts["n"].to_numpy()
    return holding


def count_scores(rows: DataFrame, model: ToxicityModel) -> pa.Table:
    """The counts that ``calibrate`` takes, from ``_text``, ``_toxic`` and ``_fitted``."""
    shared = rows.sparkSession.sparkContext.broadcast(model)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts, model = batch.column(0), shared.value
            langs = model.languages.matches(texts).argmax(axis=1) if model.languages.languages else np.zeros(len(texts), int)
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[1:], pa.array(langs, pa.int64()), pa.array(model.logits(texts), pa.float64())],
                names=["toxic", "fitted", "language", "logit"],
            )

    scored = rows.select("_text", "_toxic", "_fitted").mapInArrow(score, "toxic double, fitted boolean, language long, logit double")
    return (
        scored.groupBy("language", "fitted", F.floor(F.col("logit") * STEPS).alias("step"))
        .agg(F.count("*").alias("n"), F.sum("toxic").alias("toxic"), F.min("logit").alias("low"), F.max("logit").alias("high"))
        .toArrow()
    )


def train_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    lang_col: str = "lang",
    toxic_col: str = "toxic",
    max_rows: int = MAX_TRAINING_ROWS,
) -> ToxicityModel | None:
    """Fit the network on a sample of the labelled rows; None if no row is labelled.

    ``max_rows`` bounds the texts that the driver receives. A quarter of the sample is not fitted
    on; it calibrates, as do all labelled rows outside the sample.
    """
    labelled = labels.where(F.col(toxic_col).isNotNull()).select(
        F.col(id_col).alias("_id"), F.col(toxic_col).cast("double").alias("_toxic")
    )
    n_labels = labelled.count()
    share = min(1.0, max_rows / max(1, n_labels))
    drawn = F.pmod(F.xxhash64("_id"), F.lit(1 << 20)) < int(share * (1 << 20))
    fitted = drawn & (F.pmod(F.xxhash64("_id", F.lit("aside")), F.lit(4)) != 3)
    labelled = labelled.select("*", drawn.alias("_drawn"), F.coalesce(fitted, F.lit(False)).alias("_fitted"))
    read = docs.select(F.col(id_col).alias("_id"), F.col(text_col).alias("_text"), F.col(lang_col).alias("_lang"))
    sample = read.join(F.broadcast(labelled.where("_drawn")), "_id").toArrow().sort_by("_id").combine_chunks()
    if not sample.num_rows:
        return None
    known = read.join(F.broadcast(labelled) if n_labels <= MAX_BROADCAST_LABELS else labelled, "_id")
    texts, toxic = sample["_text"].combine_chunks(), sample["_toxic"].to_numpy()
    model = ToxicityModel.start()
    model.languages = LanguageFilter.of_texts(texts, sample["_lang"].to_pylist())
    part = sample["_fitted"].to_numpy()
    if not part.any():
        part = np.ones(len(part), bool)
    model.fit(texts.filter(pa.array(part)), toxic[part], count_holding(known.select("_text")))
    model.calibrate(count_scores(known, model))
    return model


def score_toxicity(
    docs: DataFrame, model: ToxicityModel | None, keep: list[Column | str], text_col: str = "text"
) -> DataFrame:
    """The columns ``keep`` of every row and ``score``, from 0 to 1; 0.5 and more means toxic.

    Only the text counts. Null and empty texts are scored as texts without words; without a
    model every score is 0; repeated rows are scored alike.
    """
    if model is None:
        return docs.select(*keep, F.lit(0.0).alias("score"))
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = shared.value.score(batch.column(batch.num_columns - 1))
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[:-1], pa.array(found, pa.float64())], names=[*batch.schema.names[:-1], "score"]
            )

    chosen = docs.select(*keep, F.col(text_col).alias("_text"))
    return chosen.mapInArrow(score, chosen.drop("_text").schema.add("score", "double"))


def drop_toxic(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id") -> DataFrame:
    """The rows of ``docs`` scored below 0.5, with all their columns."""
    whole = docs.select(F.struct("*").alias("doc"), F.col("text").alias("text"))
    scored = score_toxicity(whole, train_toxicity(docs, labels, id_col), ["doc"])
    return scored.where("score < 0.5").select("doc.*")


def document_toxicity(spark: SparkSession, base: str) -> DataFrame:
    """Toxicity of every document, learned from four fifths of the labels."""
    docs, labels = read_table(spark, base, "documents"), read_table(spark, base, "labels")
    aside = held_out("doc_id", 5, 0)
    model = train_toxicity(docs, labels.where(~aside))
    return score_toxicity(docs, model, ["doc_id", aside.alias("held_out")]).withColumn(
        "predicted", (F.col("score") >= 0.5).cast("int")
    )
