"""Passages that recur across documents, and texts without their later copies.

Every window of consecutive words has a key phrase, the one with the smallest
hash among its phrases, so equal windows have equal key phrases. Key phrases
that recur are confirmed first, each by its first two uses in a document. Then
each shard of documents gets an Aho-Corasick automaton of the confirmed phrases
it holds, which finds all their occurrences in one reading. Only windows around
those are compared in full.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quire.llm.recurring import Entries, recurring
from quire.llm.tables import stored, text_bytes, with_row_key
from quire.llm.words import Words, grams, spaced, split_words


def _key_phrases(words: Words, window: int, phrase: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Of each window: where it begins and where its key phrase does; the hash of the phrase at every word."""
    parts = np.full(len(words.hashes), np.iinfo(np.uint64).max)
    small, where = grams(words, phrase)
    parts[where] = small
    _, at = grams(words, window)
    least, place = parts[at], at.copy()
    for i in range(1, window - phrase + 1):
        lower = parts[at + i] < least
        least[lower] = parts[at + i][lower]
        place[lower] = at[lower] + i
    return at, place, parts


def _first_uses(place: np.ndarray, words: Words, parts: np.ndarray) -> np.ndarray:
    """The first two places of every phrase in each document; two show that it recurs there."""
    own, h = words.docs[place], parts[place]
    order = np.lexsort((place, h, own))
    own, h = own[order], h[order]
    third = np.append([False, False], (own[2:] == own[:-2]) & (h[2:] == h[:-2]))[: len(place)]
    return np.sort(place[order[~third]])


def _places(lists: pa.Array) -> list[np.ndarray]:
    """Each document's places from what `recurring` found, in no order."""
    return [np.frombuffer(b"".join(x or ()), np.int32) for x in lists.to_pylist()]


def _by_id(found: DataFrame) -> DataFrame:
    return found.groupBy("id").agg(F.collect_list("places").alias("places")).withColumnRenamed("id", "doc_id")


def later_copies(docs: DataFrame, window: int = 20, phrase: int = 8) -> DataFrame:
    """`(doc_id, text, places)` of the documents that repeat a passage.

    `places` holds, packed, the first word of every window of `window` words that
    also begins earlier: in a document with a smaller id, or before in the
    same one. Words are runs of anything but white space. Null, empty and short
    texts have no window. Rows without an id are left out. A row may be stored
    several times, but different texts need different ids.
    """
    docs = docs.select("doc_id", "text").where(F.col("doc_id").isNotNull())
    expected = text_bytes(docs) // 6

    def phrases(batch: pa.RecordBatch) -> Iterator[Entries]:
        ids = batch.column(0).to_numpy()
        for words in split_words(batch.column(1), spaced, False):
            _, place, parts = _key_phrases(words, window, phrase)
            place = _first_uses(np.unique(place), words, parts)
            own = words.docs[place]
            yield parts[place], ids[words.first + own], place - words.offsets[own]

    confirmed = _by_id(recurring(docs, phrases, expected // 7))
    suspects = stored(docs.hint("shuffle_hash").join(confirmed, "doc_id"), "recurring-phrases")

    def windows(batch: pa.RecordBatch) -> Iterator[Entries]:
        ids, known = batch.column(0).to_numpy(), _places(batch.column(2))
        for words in split_words(batch.column(1), spaced, False):
            at, place, _ = _key_phrases(words, window, phrase)
            found = _occurrences(words, known[words.first : words.first + len(words.offsets) - 1], phrase)
            near = np.flatnonzero(found[place])
            whole, _ = grams(words, window)
            own = words.docs[at[near]]
            yield whole[near], ids[words.first + own], at[near] - words.offsets[own]

    copied = _by_id(recurring(suspects.select("doc_id", "text", "places"), windows, expected // 4, spare_first=True))
    return suspects.select("doc_id", "text").join(copied, "doc_id")


def _occurrences(words: Words, known: list[np.ndarray], phrase: int) -> np.ndarray:
    """At which words a recurring phrase begins, found by one automaton for these documents."""
    out = np.zeros(len(words.hashes), bool)
    automaton = ahocorasick.Automaton()
    texts = []
    for a, b, places in zip(words.bytes[:-1], words.bytes[1:], known):
        spelt = [w.decode() for w in words.data[a:b].tobytes().split()]
        texts.append(spelt)
        for p in places.tolist():
            automaton.add_word(f" {' '.join(spelt[p : p + phrase])} ", True)
    if not len(automaton):
        return out
    automaton.make_automaton()
    for first, spelt in zip(words.offsets, texts):
        ends = np.cumsum([len(w) + 1 for w in spelt])
        found = np.array([end for end, _ in automaton.iter(f" {' '.join(spelt)} ")], np.int64)
        out[first + np.searchsorted(ends, found) - phrase + 1] = True
    return out


def _kept(words: Words, places: list[np.ndarray], window: int) -> np.ndarray:
    """Which words no later copy covers."""
    cover = np.zeros(len(words.hashes) + window + 1, np.int64)
    for first, end, p in zip(words.offsets[:-1], words.offsets[1:], places):
        p = p[p + window <= end - first]
        np.add.at(cover, first + p, 1)
        np.add.at(cover, first + p + window, -1)
    return np.cumsum(cover)[: len(words.hashes)] == 0


def kept_words(docs: DataFrame, window: int = 20) -> DataFrame:
    """`(doc_id, n_words, n_removed, kept_sha256)`: what is left without later copies.

    The digest is over the kept words, joined by one space. See `later_copies`.
    There is one result for each row. Equal rows count as one document; rows
    without an id and further texts of an id come after all others.
    """
    keyed = with_row_key(docs.select("doc_id", "text"))
    rows = keyed.select(F.col("_row").alias("doc_id"), "text")

    def whole(batches):
        for batch in batches:
            words = [(t or "").encode().split() for t in batch.column(1).to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array([len(w) for w in words]), pa.array([hashlib.sha256(b" ".join(w)).hexdigest() for w in words]), batch.column(2)], ["doc_id", "n_words", "digest", "_row"])

    def rest(batches):
        for batch in batches:
            places = _places(batch.column(2))
            for words in split_words(batch.column(1), spaced, False):
                n = len(words.offsets) - 1
                keep = _kept(words, places[words.first : words.first + n], window)
                digests, removed = [], []
                for a, b, low, high in zip(words.bytes[:-1], words.bytes[1:], words.offsets[:-1], words.offsets[1:]):
                    mine = keep[low:high]
                    digests.append(hashlib.sha256(b" ".join(w for w, k in zip(words.data[a:b].tobytes().split(), mine.tolist()) if k)).hexdigest())
                    removed.append(int((~mine).sum()))
                yield pa.RecordBatch.from_arrays([batch.column(0).slice(words.first, n), pa.array(removed, pa.int64()), pa.array(digests)], ["doc_id", "n_removed", "kept"])

    cut = later_copies(rows, window).mapInArrow(rest, "doc_id long, n_removed long, kept string").dropDuplicates(["doc_id"]).withColumnRenamed("doc_id", "_row")
    every = keyed.select("doc_id", "text", "_row").mapInArrow(whole, "doc_id long, n_words long, digest string, _row long")
    return every.join(cut, "_row", "left").select("doc_id", "n_words", F.coalesce("n_removed", F.lit(0)).cast("long").alias("n_removed"), F.coalesce("kept", "digest").alias("kept_sha256"))


def without_copies(docs: DataFrame, window: int = 20) -> DataFrame:
    """The documents with later copies of passages cut out of their texts.

    All columns stay. What is kept keeps its white space. A document that only
    repeats others is left out; one that repeats nothing stays as it is. Equal
    rows count as one document; rows without an id and further texts of an id
    come after all others.
    """
    keyed = with_row_key(docs)

    def cut(batches):
        for batch in batches:
            places = _places(batch.column(2))
            for words in split_words(batch.column(1), spaced, False):
                n = len(words.offsets) - 1
                keep = _kept(words, places[words.first : words.first + n], window)
                texts = []
                for end, low, high in zip(words.bytes[1:], words.offsets[:-1], words.offsets[1:]):
                    until = np.append(words.starts[low + 1 : high], end)
                    texts.append(b"".join(words.data[a:b].tobytes() for a, b, k in zip(words.starts[low:high], until, keep[low:high]) if k).decode().rstrip())
                yield pa.RecordBatch.from_arrays([batch.column(0).slice(words.first, n), pa.array(texts, pa.string())], ["_row", "_cut"])

    texts = later_copies(keyed.select(F.col("_row").alias("doc_id"), "text"), window).mapInArrow(cut, "_row long, _cut string").dropDuplicates(["_row"])
    return keyed.join(texts, "_row", "left").where("_cut is null or _cut != ''").withColumn("text", F.coalesce("_cut", "text")).select(docs.columns)
