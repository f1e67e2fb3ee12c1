"""64-bit codes for the words of many texts at once, in numpy.

A word's code depends only on its bytes, with A-Z in lower case, so tasks agree
on it without sharing a vocabulary.  The code is a polynomial hash read off
running sums over the batch's bytes, then mixed.
"""

from __future__ import annotations

from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

_BASE = 0x9E3779B97F4A7C15 | 1
_INVERSE = pow(_BASE, -1, 1 << 64)

LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32

SPACE = np.zeros(256, dtype=bool)
SPACE[[0x20, *range(0x09, 0x0E)]] = True


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 output bits."""
    x = x ^ (x >> np.uint64(30))
    x = x * np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x


@lru_cache(maxsize=2)
def _powers(base: int, size: int) -> np.ndarray:
    return np.cumprod(np.concatenate([[np.uint64(1)], np.full(size - 1, base, np.uint64)]), dtype=np.uint64)


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All bytes of an Arrow string array and each text's start, with the end appended; NULL is empty."""
    texts = pc.fill_null(texts, "").cast(pa.large_string())
    _, offsets, data = texts.buffers()
    at = np.frombuffer(offsets, np.int64)[texts.offset : texts.offset + len(texts) + 1]
    whole = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    return whole[at[0] : at[-1]], at - at[0]


def _running_sums(data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Sums of the bytes before each position, byte i times the base to the power i, and the inverse powers."""
    size = 1 << max(20, len(data).bit_length())
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum((data.astype(np.uint64) + np.uint64(1)) * _powers(_BASE, size)[: len(data)], out=sums[1:])
    return sums, _powers(_INVERSE, size)


def window_codes(data: np.ndarray, width: int) -> np.ndarray:
    """A code for every ``width`` consecutive bytes."""
    sums, inverse = _running_sums(data)
    return mix((sums[width:] - sums[:-width]) * inverse[: len(data) - width + 1])


def word_codes(texts: pa.Array, separators: np.ndarray = SPACE) -> tuple[np.ndarray, np.ndarray]:
    """Codes of all words, in order, and the index of each text's first word, with the end appended."""
    data, at = text_bytes(texts)
    n = len(data)
    if n == 0:
        return np.zeros(0, np.uint64), np.zeros(len(texts) + 1, np.int64)
    data = LOWER[data]
    inside = ~separators[data]
    edge = np.zeros(n + 1, dtype=bool)
    edge[at] = True
    starts = np.flatnonzero(inside & (edge[:-1] | np.concatenate([[True], ~inside[:-1]])))
    ends = np.flatnonzero(inside & (edge[1:] | np.concatenate([~inside[1:], [True]]))) + 1
    sums, inverse = _running_sums(data)
    codes = mix((sums[ends] - sums[starts]) * inverse[starts])
    return codes, np.searchsorted(starts, at)


def shingles(codes: np.ndarray, first: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Codes of every run of ``width`` words within a text, and the text each belongs to.

    A text of fewer words, but at least one, has one shorter run.
    """
    counts = np.diff(first)
    owner = np.repeat(np.arange(len(counts)), counts)
    position = np.arange(len(codes)) - first[:-1][owner]
    total = np.zeros(len(codes), np.uint64)
    padded = np.concatenate([codes, np.zeros(width, np.uint64)])
    left = counts[owner] - position
    for k in range(width):
        term = mix(padded[k : k + len(codes)] + np.uint64(k + 1))
        total = total * np.uint64(_BASE) + np.where(left > k, term, np.uint64(0))
    whole = (left >= width) | (position == 0)
    return mix(total[whole]), owner[whole]
