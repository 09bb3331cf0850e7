"""Word hashes of whole text columns, computed with array operations.

The text operators of this package compare words, not characters. They read a
text column as Arrow buffers inside `mapInArrow`, find the words of many
documents at once and give each a 64-bit hash, so no Python code runs per word.
Word rules look at bytes: every separator they name is an ASCII character, so
the bytes of longer UTF-8 characters always belong to a word.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa


def lower_case(data: np.ndarray) -> np.ndarray:
    """A-Z as a-z; other bytes unchanged."""
    return data + ((data - np.uint8(65)) < 26) * np.uint8(32)


def spaced(data: np.ndarray) -> np.ndarray:
    """Words are runs of anything but ASCII white space."""
    return ~((data == 32) | ((data - np.uint8(9)) < 5))


def alphanumeric(data: np.ndarray) -> np.ndarray:
    """Words are runs of digits, a-z and non-ASCII characters."""
    return ((data - np.uint8(48)) < 10) | ((data - np.uint8(97)) < 26) | (data > 127)


_CHUNK = 1 << 19
_MASK = (1 << 64) - 1
_P = 0x9E3779B97F4A7C15
_Q = np.uint64(0xD6E8FEB86659FD93)


def mix(h: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit hashes."""
    h = h ^ (h >> np.uint64(33))
    h *= np.uint64(0xFF51AFD7ED558CCD)
    h ^= h >> np.uint64(29)
    h *= np.uint64(0xC4CEB9FE1A85EC53)
    return h ^ (h >> np.uint64(32))


def _powers(base: int, n: int) -> np.ndarray:
    out = np.full(n, np.uint64(base))
    out[0] = 1
    return np.multiply.accumulate(out)


_UP = _powers(_P, _CHUNK)
_DOWN = _powers(pow(_P, -1, 1 << 64), _CHUNK)


@dataclass
class Words:
    """The words of consecutive documents of a batch."""

    first: int  # index of the first document in the batch
    offsets: np.ndarray  # document i has the words offsets[i] to offsets[i + 1]
    hashes: np.ndarray
    starts: np.ndarray  # byte positions in data
    ends: np.ndarray
    data: np.ndarray  # the documents' bytes, case as stored
    bytes: np.ndarray  # document i has the bytes bytes[i] to bytes[i + 1]

    @property
    def docs(self) -> np.ndarray:
        """The document of each word, counted from 0 in this chunk."""
        return np.repeat(np.arange(len(self.offsets) - 1), np.diff(self.offsets))


def buffers(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """A text column's bytes and its document offsets; null counts as empty."""
    column = column.cast(pa.large_string()).fill_null("")
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, np.int64)[column.offset : column.offset + len(column) + 1]
    return np.frombuffer(data or b"", np.uint8), offsets


def split_words(column: pa.Array, is_word: Callable[[np.ndarray], np.ndarray], lower: bool) -> Iterator[Words]:
    """The words of every text, in chunks of whole documents."""
    if not len(column):
        return
    data, offsets = buffers(column)
    low, n = 0, len(offsets) - 1
    while low < n:
        high = max(low + 1, int(np.searchsorted(offsets, offsets[low] + _CHUNK, "right")) - 1)
        yield _chunk(data[offsets[low] : offsets[high]], offsets[low : high + 1] - offsets[low], low, is_word, lower)
        low = high


def _chunk(data: np.ndarray, offsets: np.ndarray, first: int, is_word: Callable[[np.ndarray], np.ndarray], lower: bool) -> Words:
    text = lower_case(data) if lower else data
    inside = is_word(text)
    begins, finishes = inside.copy(), inside.copy()
    begins[1:] &= ~inside[:-1]
    finishes[:-1] &= ~inside[1:]
    edges = offsets[:-1][offsets[:-1] < len(data)]
    begins[edges] = inside[edges]
    edges = offsets[1:][offsets[1:] > 0] - 1
    finishes[edges] = inside[edges]
    starts, ends = np.flatnonzero(begins), np.flatnonzero(finishes) + 1
    values = text.astype(np.uint64)
    # A document longer than a chunk repeats the powers; each word then starts its own.
    if len(data) <= _CHUNK:
        sums = np.zeros(len(data) + 1, np.uint64)
        np.cumsum(values * _UP[: len(data)], out=sums[1:])
        hashes = (sums[ends] - sums[starts]) * _DOWN[starts]
    else:
        hashes = np.zeros(len(starts), np.uint64)
        at = np.searchsorted(starts, np.arange(0, len(data) + _CHUNK // 2, _CHUNK // 2))
        for low, high in zip(at[:-1], at[1:]):
            if low < high:
                left, right = starts[low], ends[high - 1]
                up = _UP if right - left <= _CHUNK else _powers(_P, right - left)
                sums = np.zeros(right - left + 1, np.uint64)
                np.cumsum(values[left:right] * up[: right - left], out=sums[1:])
                hashes[low:high] = (sums[ends[low:high] - left] - sums[starts[low:high] - left]) * _DOWN[starts[low:high] - left]
    return Words(first, np.searchsorted(starts, offsets), mix(hashes + (ends - starts).astype(np.uint64)), starts, ends, data, offsets)


def grams(words: Words, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of every n consecutive words of one document, and where each begins."""
    h = words.hashes
    if len(h) < n:
        return np.zeros(0, np.uint64), np.zeros(0, np.int64)
    total = h[: len(h) - n + 1].copy()
    for i in range(1, n):
        total *= _Q
        total += h[i : len(h) - n + 1 + i]
    docs = words.docs
    at = np.flatnonzero(docs[: len(total)] == docs[n - 1 :])
    return mix(total[at]), at


def joined(hashes: np.ndarray) -> np.uint64:
    """One hash for a whole word sequence, equal to that of `grams` of its length."""
    total = hashes[:1].copy()
    for h in hashes[1:]:
        total = total * _Q + h
    return mix(total)[0]
