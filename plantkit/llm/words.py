"""Words and word shingles of Arrow text columns as 64-bit hashes, computed with numpy.

A word is a run of bytes other than ASCII white space; A-Z count as a-z.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

BLOCK_BYTES = 1 << 20
SHINGLE_WORDS = 5

_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_SPACE = np.zeros(256, dtype=bool)
_SPACE[[9, 10, 11, 12, 13, 32]] = True
# A random 64-bit value for each (lower-cased) byte; the seed is part of the hash.
_BYTE_VALUES = np.random.default_rng(20).integers(1, 2**63, 256, dtype=np.uint64)[_LOWER]
_BASE = 0x9E3779B97F4A7C15
_POWERS = [np.ones(1, np.uint64), np.ones(1, np.uint64)]


def powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the hash base and of its inverse modulo 2**64, for at least ``n`` positions."""
    if len(_POWERS[0]) < n:
        for k, factor in enumerate((_BASE, pow(_BASE, -1, 2**64))):
            steps = np.full(max(n, BLOCK_BYTES), factor, np.uint64)
            steps[0] = 1
            _POWERS[k] = np.cumprod(steps)
    return _POWERS[0], _POWERS[1]


def mix(h: np.ndarray) -> np.ndarray:
    """Spread the entropy of 64-bit values over all their bits."""
    h = (h ^ (h >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return h ^ (h >> np.uint64(32))


def text_blocks(column: pa.Array, block_bytes: int = BLOCK_BYTES) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Split a string column into runs of whole texts of about ``block_bytes``.

    Yields the first row, the bytes, and the offsets of the texts (one more than texts).
    Null counts as empty text.
    """
    column = pc.fill_null(column, "").cast(pa.large_string())
    _, offsets, data = column.buffers()
    at = np.frombuffer(offsets, np.int64)[column.offset : column.offset + len(column) + 1]
    raw = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    row = 0
    while row < len(column):
        end = max(row + 1, int(np.searchsorted(at, at[row] + block_bytes, "right")) - 1)
        yield row, raw[at[row] : at[end]], at[row : end + 1] - at[row]
        row = end


def word_bounds(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Starts and ends of all words, and the index of each text's first word (one more than texts)."""
    inside = np.zeros(len(data) + 1, bool)
    np.logical_not(_SPACE[data], out=inside[:-1])
    starting = inside.copy()
    starting[1:] &= ~inside[:-1]
    starting[offsets] |= inside[offsets]
    ending = np.zeros(len(data) + 1, bool)
    ending[1:] = inside[:-1] & ~inside[1:]
    ending[offsets[1:]] |= (offsets[1:] > 0) & inside[offsets[1:] - 1]
    starts = np.flatnonzero(starting)
    return starts, np.flatnonzero(ending), np.searchsorted(starts, offsets)


def word_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    up, down = powers(len(data) + 1)
    total = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(_BYTE_VALUES[data] * up[: len(data)], out=total[1:])
    return mix((total[ends] - total[starts]) * down[starts])


def shingle_sets(column: pa.Array, size: int = SHINGLE_WORDS) -> Iterator[np.ndarray]:
    """For each text, its distinct shingles of ``size`` words, sorted.

    A text with fewer words has one shingle, all of it; a text without words has none.
    """
    factors = np.random.default_rng(21).integers(1, 2**63, size, dtype=np.uint64) | np.uint64(1)
    for _, data, offsets in text_blocks(column):
        starts, ends, first = word_bounds(data, offsets)
        words = word_hashes(data, starts, ends)
        padded = np.concatenate([words, np.zeros(size, np.uint64)])
        joined = np.zeros(len(words), np.uint64)
        for k in range(size):
            joined += padded[k : k + len(words)] * factors[k]
        joined = mix(joined)
        for a, b in zip(first[:-1].tolist(), first[1:].tolist()):
            if b - a >= size:
                yield np.unique(joined[a : b - size + 1])
            elif b > a:
                yield mix((words[a:b] * factors[: b - a]).sum(keepdims=True))
            else:
                yield words[:0]
