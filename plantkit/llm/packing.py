"""Pack tokenized documents, in order, into training sequences of a fixed size.

Where to cut is chosen by dynamic programming over the ends of documents and sentences:
the cost of a sequence is its padding plus a penalty for what its end truncates. As the
cost separates into a part for either end, a monotone queue gives each cut its best
predecessor within one sequence length in constant time.
Every input partition is packed on its own, so nothing is shuffled; only the last, unfilled
sequence of a partition is split into lengths that are powers of two, which need no padding.
"""

from __future__ import annotations

import json
import os
from collections import deque
from collections.abc import Callable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from plantkit.sources.tables import read_table

SEQUENCE_TOKENS = 2048
END_OF_DOCUMENT = 1
# Truncation penalties, in tokens of padding they are worth.
SENTENCE_PENALTY, WORD_PENALTY = 4, 32
# Long sentences may also be cut inside, once in so many tokens.
WORD_CUT_STEP = 128
BLOCK_TOKENS = 1 << 20
# A task remembers this many words that it used last, and up to as many from before them.
REMEMBERED_WORDS = 100_000
# How the special tokens begin.
SPECIAL = b"<|"
TEXTS_AT_ONCE = 500
# Printable Latin and Cyrillic characters, whose lower case and class are the same everywhere.
COMMON_LETTERS = r"[!-~¡-ɏЀ-ҁҊ-ԯ]+"

PACKED = "id {id_type}, start long, length long, ids binary, doc_tokens long, sequence_id long, offset long"


def byte_letters() -> dict[str, int]:
    """The character that stands for each byte in the vocabulary of a byte-level tokenizer.

    A printable byte is its Latin-1 character; the others, in order, are the characters from 256 on.
    """
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in printable]
    return {chr(b): b for b in printable} | {chr(256 + k): b for k, b in enumerate(others)}


@lru_cache(maxsize=1)
def word_tokenizer(tokenizer_json: str) -> tuple[Callable[[bytes], bytes], np.ndarray]:
    """A function from words to their ids as little-endian 32-bit bytes, and a mask of sentence-ending ids.

    For tokenizers that lower-case, drop white space, split words into parts and mark the end of a
    part in its last token. Parts of common letters are encoded by merge ranks, with a zero byte as
    that mark; other words take the tokenizer's own, much slower way.
    """
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    import regex
    import tiktoken
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_str(tokenizer_json)
    file = json.loads(tokenizer_json)
    special = {token["content"] for token in file["added_tokens"]}
    vocabulary = {token: i for token, i in file["model"]["vocab"].items() if token not in special}
    end, letters = file["model"]["end_of_word_suffix"], byte_letters()
    ranks = {
        bytes(map(letters.__getitem__, token.removesuffix(end))) + b"\0" * token.endswith(end): i for token, i in vocabulary.items()
    }
    merge = tiktoken.Encoding("words", pat_str=r"[^\x00]+\x00", mergeable_ranks=ranks, special_tokens={}).encode_ordinary
    parts = regex.compile(file["pre_tokenizer"]["pretokenizers"][0]["pattern"]["Regex"] + r"|\n").findall
    common = regex.compile(COMMON_LETTERS).fullmatch
    opens_special = SPECIAL.decode()
    line_end = ranks[b"\n\0"]
    ends_sentence = np.zeros(tokenizer.get_vocab_size(), bool)
    ends_sentence[[i for token, i in vocabulary.items() if token.removesuffix(end)[-1:] in (".", "!", "?")]] = True

    def encode(words: list[bytes]) -> dict[bytes, bytes]:
        texts = {word: word.decode() for word in words}
        usual = [
            word
            for word, text in texts.items()
            if (text.isascii() and text.isprintable() and " " not in text or common(text)) and opens_special not in text
        ]
        # All at once, one to a line: the token of the line end parts their ids again.
        lines = "".join(texts[word] + "\n" for word in usual).lower()
        ids = np.array(merge("\0".join([*parts(lines), ""])), "<u4")
        ends = (4 * np.flatnonzero(ids == line_end)).tolist()
        data = ids.tobytes()
        found = {word: data[start:stop] for word, start, stop in zip(usual, [0, *(e + 4 for e in ends)], ends)}
        for word in texts.keys() - found.keys():
            found[word] = np.array(tokenizer.encode(texts[word], add_special_tokens=False).ids, "<u4").tobytes()
        return found

    return encode, ends_sentence


class TextEncoder:
    """Encodes texts word by word and remembers the ids of the words used last."""

    def __init__(self, encode_words: Callable[[list[bytes]], dict[bytes, bytes]]):
        self.encode_words = encode_words
        self.recent: dict[bytes, bytes] = {}
        self.older: dict[bytes, bytes] = {}

    def encode(self, texts: pa.Array) -> Iterator[bytes]:
        """Each text's ids as bytes; null counts as empty."""
        for k in range(0, len(texts), TEXTS_AT_ONCE):
            some = pc.fill_null(texts[k : k + TEXTS_AT_ONCE], "").cast(pa.large_binary()).to_pylist()
            # Special tokens are told apart by case and may hold signs: such texts are encoded whole.
            split = [[text] if SPECIAL in text else text.lower().split() for text in some]
            self._remember(set().union(*split).difference(self.recent))
            for words in split:
                yield b"".join(map(self.recent.__getitem__, words))
            if len(self.recent) > REMEMBERED_WORDS:
                self.older, self.recent = self.recent, {}

    def _remember(self, words: set[bytes]) -> None:
        again = words & self.older.keys()
        self.recent.update((word, self.older[word]) for word in again)
        self.recent.update(self.encode_words(list(words - again)))


def choose_cuts(positions: np.ndarray, penalties: np.ndarray, size: int = SEQUENCE_TOKENS) -> list[int]:
    """The cheapest cuts from the first to the last position, at most ``size`` tokens apart.

    ``positions`` are the allowed cuts in ascending order, ``penalties`` what each truncates.
    The last sequence is not charged for padding, as more documents may follow.
    """
    where, penalty = positions.tolist(), penalties.tolist()
    last = len(where) - 1
    before = [0] * len(where)
    queue: deque[tuple[int, int]] = deque([(where[0], 0)])  # cost so far plus position, and the cut
    for j in range(1, len(where)):
        at = where[j]
        while where[queue[0][1]] < at - size:
            queue.popleft()
        cost, before[j] = queue[0]
        cost += (size if j < last else at) + penalty[j]  # = cost of the predecessor + padding + penalty + at
        while queue and queue[-1][0] >= cost:
            queue.pop()
        queue.append((cost, j))
    cuts = [last]
    while cuts[-1]:
        cuts.append(before[cuts[-1]])
    return [where[k] for k in reversed(cuts)]


def _allowed_cuts(ids: np.ndarray, doc_ends: np.ndarray, ends_sentence: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    allowed = np.zeros(len(ids) + 1, bool)
    allowed[1:] = ends_sentence[ids]
    allowed[doc_ends] = allowed[0] = True
    whole = np.flatnonzero(allowed)
    gaps = np.diff(whole)
    more = (gaps - 1) // WORD_CUT_STEP
    nth = np.arange(more.sum()) - np.repeat(np.cumsum(more) - more, more) + 1
    allowed[np.repeat(whole[:-1], more) + nth * WORD_CUT_STEP] = True
    penalties = np.full(len(allowed), WORD_PENALTY)
    penalties[whole] = SENTENCE_PENALTY
    penalties[doc_ends] = 0
    return np.flatnonzero(allowed), penalties[allowed]


def _binary_lengths(start: int, end: int) -> list[int]:
    """Cuts that split a range into lengths that are powers of two, longest first."""
    cuts = []
    while start < end:
        start += 1 << ((end - start).bit_length() - 1)
        cuts.append(start)
    return cuts


def pack_documents(docs: DataFrame, tokenizer_json: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per piece of a document inside a sequence.

    Columns: the id, ``start`` (tokens of the document before the piece), ``length``, ``ids``
    (its token ids as little-endian unsigned 32-bit integers), ``doc_tokens``,
    ``sequence_id`` and ``offset`` (where in the sequence it lies). Each document ends with
    ``END_OF_DOCUMENT``. Null and empty texts have that id alone; repeated rows and null ids
    are packed like any other; other columns are ignored; no documents give no rows.
    """
    id_type = docs.schema[id_col].dataType.simpleString()

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode_words, ends_sentence = word_tokenizer(tokenizer_json)
        encode = TextEncoder(encode_words).encode
        end_mark = np.array([END_OF_DOCUMENT], "<u4").tobytes()
        sequence = TaskContext.get().partitionId() << 40
        id_kind = None
        # Waiting documents: id, tokens already packed, all tokens; and the waiting token bytes.
        waiting: list[tuple[object, int, int]] = []
        held: list[bytes] = []
        tokens = 0

        def flush(finish: bool) -> pa.RecordBatch:
            nonlocal sequence, waiting, held, tokens
            data = b"".join(held)
            ids = np.frombuffer(data, "<u4")
            left = np.array([total - done for _, done, total in waiting])
            ends = np.cumsum(left)
            cuts = choose_cuts(*_allowed_cuts(ids, ends, ends_sentence))
            last = cuts[-2]
            cuts = cuts[:-1] + (_binary_lengths(last, len(ids)) if finish else [])
            bounds = np.union1d(cuts, ends[ends < cuts[-1]]).astype(np.int64)
            begin, size = bounds[:-1], np.diff(bounds)
            doc = np.searchsorted(ends, begin, "right")
            place = np.searchsorted(cuts, begin, "right") - 1
            done = np.array([d for _, d, _ in waiting])
            columns = [
                pa.array([waiting[k][0] for k in doc.tolist()], id_kind),
                pa.array(done[doc] + begin - (ends - left)[doc]),
                pa.array(size),
                pa.array([data[4 * a : 4 * (a + n)] for a, n in zip(begin.tolist(), size.tolist())], pa.binary()),
                pa.array([waiting[k][2] for k in doc.tolist()], pa.int64()),
                pa.array(sequence + place),
                pa.array(begin - np.array(cuts)[place]),
            ]
            sequence += len(cuts) - 1
            if finish:
                waiting, held, tokens = [], [], 0
            else:
                first = int(np.searchsorted(ends, last, "right"))
                name, before, total = waiting[first]
                packed = before + last - int(ends[first] - left[first])
                waiting = [(name, packed, total), *waiting[first + 1 :]]
                held, tokens = [data[4 * last :]], len(ids) - last
            return pa.RecordBatch.from_arrays(
                columns, names=["id", "start", "length", "ids", "doc_tokens", "sequence_id", "offset"]
            )

        for batch in batches:
            id_kind = batch.column(0).type
            for name, data in zip(batch.column(0).to_pylist(), encode(batch.column(1))):
                waiting.append((name, 0, len(data) // 4 + 1))
                held += (data, end_mark)
                tokens += len(data) // 4 + 1
                if tokens >= BLOCK_TOKENS:
                    yield flush(False)
        if waiting:
            yield flush(True)

    packed = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).mapInArrow(
        pack, PACKED.format(id_type=id_type)
    )
    return packed.withColumnRenamed("id", id_col)


def read_tokenizer(folder: str | None = None, name: str = "word_bpe_49k.json") -> str:
    """A tokenizer's JSON text; the folder defaults to the one that TOKENIZER_DIR names."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), encoding="utf-8") as file:
        return file.read()


def packed_pieces(docs: DataFrame) -> DataFrame:
    """Where each piece of each document lies, its ids as a checksum."""
    return pack_documents(docs, read_tokenizer()).select(
        "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset"
    )


def document_packing(spark: SparkSession, base: str) -> DataFrame:
    """The whole ``documents`` table packed into sequences."""
    return packed_pieces(read_table(spark, base, "documents"))
