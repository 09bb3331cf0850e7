"""Stretches of text that repeat themselves word for word, two times or more.

A run with period q is a stretch whose words q apart are equal. Its two
overlapping copies, q words apart, are a maximal pair: equal word sequences
that differ in the word before and the word after. Read the other way, every
maximal pair that lies no further apart than it is long spells a run, from the
first copy's start to the second one's end, so nothing has to be extended.

Suffixes are sorted by prefix doubling with arrays, for many documents at once.
Pairs come from the tree of intervals of common prefixes, from the longest
prefixes to shorter ones. Every interval keeps its places by the word before
them, and joins the smaller interval to the larger.
"""

from __future__ import annotations

from bisect import bisect_left, bisect_right, insort
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from quire.llm.words import Words, spaced, split_words

Run = tuple[int, int, int]  # first word, number of words, period


def _ranks(words: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, list[np.ndarray]]:
    """Suffixes in order, and for every k their ranks by their first 2^k words.

    `words` numbers the words so that no two documents share one; `ends` is
    where each word's document ends. Equal ranks mean equal words inside the document.
    """
    n = len(words)
    order = np.argsort(words, kind="stable")
    starts = np.append(True, words[order][1:] != words[order][:-1])
    rank = np.empty(n, np.int64)
    rank[order] = np.maximum.accumulate(np.where(starts, np.arange(n), 0))
    levels, step = [rank], 1
    tied = order[~(starts & np.append(starts[1:], True))]
    while len(tied):
        after = tied + step
        inside = after < ends[tied]
        key = rank[tied] * (n + 1) + np.where(inside, rank[np.minimum(after, n - 1)] + 1, 0)
        by = np.argsort(key, kind="stable")
        tied, key = tied[by], key[by]
        old = rank[tied]
        place = np.arange(len(tied))
        group = np.maximum.accumulate(np.where(np.append(True, old[1:] != old[:-1]), place, 0))
        starts = np.append(True, key[1:] != key[:-1])
        first = np.maximum.accumulate(np.where(starts, place, 0))
        rank = rank.copy()
        rank[tied] = old + first - group
        levels.append(rank)
        tied = tied[~(starts & np.append(starts[1:], True))]
        step *= 2
    order[rank] = np.arange(n)
    return order, levels


def _common(a: np.ndarray, b: np.ndarray, levels: list[np.ndarray], ends: np.ndarray) -> np.ndarray:
    """How many words the suffixes at `a` and `b` have in common."""
    a, b, total = a.copy(), b.copy(), np.zeros(len(a), np.int64)
    last = len(ends) - 1
    limit_a, limit_b = ends[a], ends[b]
    for k in range(len(levels) - 1, -1, -1):
        same = (a < limit_a) & (b < limit_b)
        same &= levels[k][np.minimum(a, last)] == levels[k][np.minimum(b, last)]
        step = same * (1 << k)
        a, b, total = a + step, b + step, total + step
    return total


class _Interval:
    """Places that share a prefix: all of them, and by the word before."""

    __slots__ = ("places", "classes")

    def __init__(self, place: int, before: int):
        self.places = [place]
        self.classes = {before: [place]}


def _join(small: _Interval, large: _Interval, common: int, shortest: int, before: list[int], found: dict[tuple[int, int], int]) -> _Interval:
    """Notes the maximal pairs between two intervals of one prefix, and unites them."""
    if len(small.places) > len(large.places):
        small, large = large, small
    for own, places in small.classes.items():
        for p in places:
            low, high = bisect_left(large.places, p - common), bisect_right(large.places, p + common)
            if low == high:
                continue
            if high - low <= len(large.classes):
                near = [q for q in large.places[low:high] if before[q] != own]
            else:
                near = [q for c, held in large.classes.items() if c != own for q in held[bisect_left(held, p - common) : bisect_right(held, p + common)]]
            for q in near:
                period = abs(p - q)
                length = period + common
                if length >= shortest:
                    key = (min(p, q), length)
                    # A run's multiples of its period spell the same stretch.
                    found[key] = min(period, found.get(key, period))
    for own, places in small.classes.items():
        held = large.classes.setdefault(own, [])
        for p in places:
            insort(held, p)
            insort(large.places, p)
    return large


def runs_of(words: Words, shortest: int = 12) -> list[list[Run]]:
    """Every document's runs of at least `shortest` words, by start, then period."""
    n = len(words.hashes)
    out: list[list[Run]] = [[] for _ in words.offsets[1:]]
    if not n:
        return out
    docs = words.docs
    _, names = np.unique(words.hashes, return_inverse=True)
    ends = words.offsets[1:][docs]
    order, levels = _ranks(docs * (names.max() + 1) + names, ends)
    common = _common(order[:-1], order[1:], levels, ends)
    # Both copies of a run that long have at least half its words in common.
    deep = common >= -(-shortest // 2)
    before = np.where(np.isin(np.arange(n), words.offsets), -1, np.roll(names, 1)).tolist()
    found: dict[tuple[int, int], int] = {}
    edges = np.flatnonzero(np.diff(np.concatenate([[False], deep, [False]])))
    for low, high in zip(edges[::2].tolist(), edges[1::2].tolist()):
        places, depths = order[low : high + 1].tolist(), common[low:high].tolist()
        # Intervals that are still open, each with the prefix it shares with the next.
        open_: list[tuple[_Interval, int]] = []
        for p, depth in zip(places, [*depths, -1]):
            here = _Interval(p, before[p])
            while open_ and open_[-1][1] > depth:
                left, shared = open_.pop()
                here = _join(here, left, shared, shortest, before, found)
            open_.append((here, depth))
    for (start, length), period in found.items():
        doc = int(docs[start])
        out[doc].append((start - int(words.offsets[doc]), length, period))
    return [sorted(runs, key=lambda r: (r[0], r[2])) for runs in out]


def _collapsed(text: bytes, runs: list[Run]) -> str:
    """The text's words, joined by one space, with one period left of every run."""
    words = text.split()
    if runs:
        cover = np.zeros(len(words) + 1, np.int64)
        for start, length, period in runs:
            cover[start + period] += 1
            cover[start + length] -= 1
        words = [w for w, c in zip(words, np.cumsum(cover).tolist()) if not c]
    return b" ".join(words).decode()


def periodic_runs(docs: DataFrame, shortest: int = 12) -> DataFrame:
    """`(doc_id, runs, collapsed)`: what repeats itself in every text, and the text without it.

    Words are runs of anything but white space, compared as they stand. A run is
    `(start, length, period)` in words: at least `shortest` words and two periods
    long, with no smaller period, and not part of a longer run of its period.
    `collapsed` keeps each run's first period. Null and empty texts have no
    words. One row comes back for each row; other columns are ignored.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kind = pa.list_(pa.struct([(n, pa.int64()) for n in ("start", "length", "period")]))
        for batch in batches:
            for words in split_words(batch.column(1), spaced, False):
                runs = runs_of(words, shortest)
                texts = [_collapsed(words.data[a:b].tobytes(), r) for a, b, r in zip(words.bytes, words.bytes[1:], runs)]
                rows = [[dict(zip(("start", "length", "period"), r)) for r in own] for own in runs]
                yield pa.RecordBatch.from_arrays([batch.column(0).slice(words.first, len(runs)), pa.array(rows, kind), pa.array(texts, pa.string())], ["doc_id", "runs", "collapsed"])

    return docs.select("doc_id", "text").mapInArrow(run, "doc_id long, runs array<struct<start:long,length:long,period:long>>, collapsed string")
