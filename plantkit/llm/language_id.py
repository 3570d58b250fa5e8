"""Language identification with a bit-sliced Bloom filter of letter n-grams.

Every slot of the filter holds one bit per language, so a single lookup tells for all
languages at once whether they use an n-gram. A text's language is the one with most
n-grams of the text, after subtracting those it would match by accident.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from plantkit.llm.words import text_blocks
from plantkit.sources.tables import read_table

UNKNOWN = "und"
MAX_LANGUAGES = 64
# N-grams of four bytes are known by codes of so many bits.
CODE_BITS, FILTER_BITS = 22, 22
# An n-gram belongs to the languages that use it at least half as often as the one using it most.
SHARE_OF_HIGHEST_RATE = 0.5
_COUNTED_AT_ONCE = 1 << 22

# Letters, lower-cased; every other ASCII byte is a blank.
LETTERS = np.arange(256, dtype=np.uint8)
LETTERS[65:91] += 32
LETTERS[[b for b in range(128) if not chr(b).isalpha()]] = 32


def ngram_codes(column: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Codes of the four-byte n-grams of each text, by blocks of texts.

    Yields the first row, the codes, and the offsets of the texts; n-grams that begin with
    two blanks say nothing and have code 0.
    """
    padded = pc.binary_join_element_wise(" ", pc.fill_null(column, "").cast(pa.string()), "   ", "")
    for row, data, offsets in text_blocks(padded):
        letters = np.concatenate([LETTERS[data], np.full(3, 32, np.uint8)]).astype(np.uint32)
        code = letters[:-3] | letters[1:-2] << np.uint32(8) | letters[2:-1] << np.uint32(16) | letters[3:] << np.uint32(24)
        blank = (code & np.uint32(0xFFFF)) == 0x2020
        code *= np.uint32(0x9E3779B1)
        code ^= code >> np.uint32(15)
        code *= np.uint32(0x85EBCA77)
        code >>= np.uint32(32 - CODE_BITS)
        code[blank] = 0
        yield row, code, offsets


def _slots(codes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    size = np.uint32(32 - FILTER_BITS)
    return (codes * np.uint32(0xC2B2AE3D)) >> size, (codes * np.uint32(0x27D4EB2F) + np.uint32(0x165667B1)) >> size


@dataclass
class LanguageFilter:
    """``slots`` holds a bit per language; ``accident`` is each language's false-positive rate."""

    languages: list[str]
    slots: np.ndarray
    accident: np.ndarray

    @staticmethod
    def build(languages: list[str], counts: np.ndarray) -> LanguageFilter:
        """From the n-gram counts by language (row) and code; languages come most frequent first."""
        kind = np.uint8 if len(languages) <= 8 else np.uint64
        totals = np.maximum(counts.sum(axis=1), 1)
        # One language at a time: the table of counts is large, and so is every copy of it.
        highest = np.zeros(counts.shape[1], (counts[:0] / totals[:0, None]).dtype)
        for row, total in zip(counts, totals):
            np.maximum(highest, row / total, out=highest)
        highest *= SHARE_OF_HIGHEST_RATE
        slots = np.zeros(1 << FILTER_BITS, kind)
        for k in range(len(languages)):
            member = (counts[k] > 0) & (counts[k] / totals[k] >= highest)
            for at in _slots(np.flatnonzero(member).astype(np.uint32)):
                slots[at] |= kind(1 << k)
        filled = np.array([np.count_nonzero(slots & kind(1 << k)) for k in range(len(languages))]) / len(slots)
        return LanguageFilter(languages, slots, filled**2)

    @staticmethod
    def of_texts(texts: pa.Array, langs: list[str | None]) -> LanguageFilter:
        """Learn from texts in memory; those without a language are ignored."""
        languages = [lang for lang, _ in Counter(sorted(x for x in langs if x is not None)).most_common(MAX_LANGUAGES)]
        counts = np.zeros((len(languages), 1 << CODE_BITS), np.float32)
        for row, codes, offsets in ngram_codes(texts):
            for k in range(len(offsets) - 1):
                if langs[row + k] is not None:
                    np.add.at(counts[languages.index(langs[row + k])], codes[offsets[k] : offsets[k + 1]], np.float32(1))
        counts[:, 0] = 0
        return LanguageFilter.build(languages, counts)

    def matches(self, column: pa.Array) -> np.ndarray:
        """For each text (row) and language, the n-grams it has beyond accidental matches."""
        found = np.zeros((len(column), len(self.languages)))
        for row, codes, offsets in ngram_codes(column):
            first, second = _slots(codes)
            known = self.slots[first] & self.slots[second]
            known[codes == 0] = 0
            total = np.add.reduceat(codes != 0, offsets[:-1], dtype=np.int64)
            for k in range(len(self.languages)):
                hits = np.add.reduceat((known >> known.dtype.type(k)) & known.dtype.type(1), offsets[:-1], dtype=np.int64)
                found[row : row + len(hits), k] = (hits - total * self.accident[k]) / (1 - self.accident[k])
        return np.maximum(found, 0)


def count_ngrams(docs: DataFrame, text_col: str, lang_col: str) -> DataFrame:
    """``lang, code, n``: how often each language uses each n-gram; summed up inside the tasks first."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting: dict[str, list[np.ndarray]] = {}

        def summed(lang: str) -> pa.RecordBatch:
            n = np.bincount(np.concatenate(waiting.pop(lang)), minlength=1)
            n[0] = 0
            codes = np.flatnonzero(n)
            return pa.RecordBatch.from_arrays(
                [pa.array([lang] * len(codes), pa.string()), pa.array(codes, pa.int32()), pa.array(n[codes], pa.int64())],
                names=["lang", "code", "n"],
            )

        for batch in batches:
            langs = batch.column(1).to_pylist()
            for row, codes, offsets in ngram_codes(batch.column(0)):
                for k in range(len(offsets) - 1):
                    waiting.setdefault(langs[row + k], []).append(codes[offsets[k] : offsets[k + 1]])
            for lang in [x for x, parts in waiting.items() if sum(map(len, parts)) >= _COUNTED_AT_ONCE]:
                yield summed(lang)
        for lang in list(waiting):
            yield summed(lang)

    known = docs.where(F.col(lang_col).isNotNull()).select(F.col(text_col), F.col(lang_col))
    return known.mapInArrow(count, "lang string, code int, n long").groupBy("lang", "code").agg(F.sum("n").alias("n"))


def train_filter(docs: DataFrame, text_col: str = "text", lang_col: str = "lang") -> LanguageFilter:
    """Learn the filter from all rows with a language.

    The driver receives at most one count per language and n-gram code, whatever the input.
    """
    counts = count_ngrams(docs, text_col, lang_col).toArrow()
    totals = {x["lang"]: x["n_sum"] for x in counts.group_by("lang").aggregate([("n", "sum")]).to_pylist()}
    languages = sorted(totals, key=lambda x: (-totals[x], x))
    if len(languages) > MAX_LANGUAGES:
        raise ValueError(f"{len(languages)} languages; a filter slot holds {MAX_LANGUAGES}")
    table = np.zeros((len(languages), 1 << CODE_BITS), np.float32)
    place = pc.index_in(counts["lang"], pa.array(languages, pa.string())).to_numpy()
    table[place, counts["code"].to_numpy()] = counts["n"].to_numpy()
    return LanguageFilter.build(languages, table)


def identify_languages(
    docs: DataFrame, trained: LanguageFilter, keep: list[Column | str], text_col: str = "text"
) -> DataFrame:
    """The columns ``keep`` of every row, ``lang_pred``, and ``score``: the language's share of all matches.

    Null texts and texts without a letter get ``und`` and score 0; so does every text when
    nothing was learned. Texts whose n-grams are all new get the most frequent language with
    score 0, and of equal languages the more frequent one wins.
    """
    shared = docs.sparkSession.sparkContext.broadcast(trained)

    def identify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        languages = np.array([*shared.value.languages, UNKNOWN], object)
        for batch in batches:
            texts = batch.column(batch.num_columns - 1)
            found = shared.value.matches(texts)
            lettered = pc.fill_null(pc.match_substring_regex(texts, r"\p{L}"), False).to_numpy(zero_copy_only=False)
            lettered &= len(languages) > 1
            best = found.argmax(axis=1) if len(languages) > 1 else np.zeros(len(texts), int)
            top = found.max(axis=1, initial=0)
            score = np.where(lettered, top / np.maximum(found.sum(axis=1), 1e-9), 0.0)
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[:-1], pa.array(languages[np.where(lettered, best, -1)], pa.string()), pa.array(score)],
                names=[*batch.schema.names[:-1], "lang_pred", "score"],
            )

    chosen = docs.select(*keep, F.col(text_col).alias("_text"))
    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in chosen.schema[:-1])
    return chosen.mapInArrow(identify, f"{schema}, lang_pred string, score double")


def held_out(id_col: str, parts: int, part: int) -> Column:
    """Whether a row belongs to the given part of the corpus, split by a checksum of its id."""
    return F.coalesce(F.crc32(F.col(id_col).cast("string").cast("binary")) % parts == part, F.lit(False))


def document_languages(spark: SparkSession, base: str) -> DataFrame:
    """The language of every document, learned from three quarters of them."""
    docs = read_table(spark, base, "documents")
    aside = held_out("doc_id", 4, 2)
    return identify_languages(docs, train_filter(docs.where(~aside)), ["doc_id", aside.alias("held_out")])
