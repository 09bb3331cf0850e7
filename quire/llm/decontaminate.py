"""Find benchmark passages in training documents by winnowed fingerprints.

Of the k-word hashes in every sliding window, the smallest is the window's
fingerprint. Two texts that share a whole window share its fingerprint, so
joining fingerprints finds every shared span of at least `window` words; the
hits are then extended to the exact windows and the words they cover.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quire.llm.words import Words, alphanumeric, grams, split_words

_BITS = 22


def _fingerprints(words: Words, window: int, k: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Of each window: the smallest k-word hash, the hash of all its words, where it begins."""
    whole, at = grams(words, window)
    if not len(at):
        return whole, whole, at
    parts = np.zeros(len(words.hashes), np.uint64)
    small, where = grams(words, k)
    parts[where] = small
    least = parts[at]
    for i in range(1, window - k + 1):
        np.minimum(least, parts[at + i], out=least)
    return least, whole, at


class _Block:
    """Windows of a bounded set of benchmark items, sorted for lookup."""

    def __init__(self, items: list[tuple[str, str]], window: int, k: int):
        self.window, self.k = window, k
        prints, found = [], {}
        names = np.array([i for i, _ in items], dtype=object)
        for words in split_words(pa.array([t for _, t in items], pa.string()), alphanumeric, True):
            least, whole, at = _fingerprints(words, window, k)
            prints.append(least)
            found.setdefault(window, []).append((whole, words.docs[at] + words.first))
            sizes = np.diff(words.offsets)
            for size in set(sizes[(sizes > 0) & (sizes < window)].tolist()):
                whole, at = grams(words, size)
                own = words.docs[at]
                short = sizes[own] == size
                found.setdefault(size, []).append((whole[short], own[short] + words.first))
        self.prints = np.unique(np.concatenate(prints)) if prints else np.zeros(0, np.uint64)
        self.maybe = np.zeros(1 << _BITS, bool)
        self.maybe[self.prints & np.uint64((1 << _BITS) - 1)] = True
        self.windows = {}
        for size, parts in found.items():
            hashes, owners = (np.concatenate(x) for x in zip(*parts))
            order = np.argsort(hashes, kind="stable")
            hashes, first = np.unique(hashes[order], return_index=True)
            if len(hashes):
                self.windows[size] = hashes, np.append(first, len(order)), names[owners[order]]

    def hits(self, words: Words) -> Iterator[tuple[int, np.ndarray, np.ndarray, np.ndarray]]:
        """(size, where the found windows begin, their row in the lookup, the lookup's bounds)."""
        for size, (known, bounds, _) in self.windows.items():
            if size == self.window:
                least, whole, at = _fingerprints(words, size, self.k)
                near = np.flatnonzero(self.maybe[least & np.uint64((1 << _BITS) - 1)])
                near = near[_among(least[near], self.prints)[0]]
                whole, at = whole[near], at[near]
            else:
                whole, at = grams(words, size)
            hit, row = _among(whole, known)
            yield size, at[hit], row[hit], bounds


def _among(values: np.ndarray, known: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    if not len(known):
        return np.zeros(len(values), bool), np.zeros(len(values), np.int64)
    row = np.minimum(np.searchsorted(known, values), len(known) - 1)
    return known[row] == values, row


def benchmark_overlap(
    docs: DataFrame,
    items: DataFrame,
    window: int = 10,
    k: int = 5,
    doc_id: str = "doc_id",
    item_id: str = "item_id",
    block_bytes: int = 16_000_000,
) -> DataFrame:
    """Which benchmark items each document repeats, and how many words that covers.

    Words are lower-cased runs of letters and digits. A window is `window`
    consecutive words of an item; a shorter item is one window. Returns
    `(doc_id, n_words, n_hit, n_items, items_sha256, contaminated)`: a word is
    hit inside any occurrence of a window, and the digest is over the matched
    item ids, sorted as text and joined by commas.

    Items are broadcast in blocks of at most `block_bytes` of text (one item at
    least), one pass over the documents each, so any number of items works.
    Null and empty texts have no words and match nothing; items with a null id
    count under the id ''. Items that repeat an id count once. One row comes back
    for each document row, also where ids are null or repeated. Other columns
    of either table are ignored.
    """
    named = items.select(F.coalesce(F.col(item_id).cast("string"), F.lit("")).alias("i"), F.col("text").alias("t")).where(F.length("t") > 0)
    size = named.agg(F.sum(F.octet_length("t"))).first()[0] or 0
    blocks = -(-size // block_bytes) or 1
    spark = docs.sparkSession
    plain = docs.select(F.col(doc_id).alias("doc_id"), F.col("text").alias("text"))
    if blocks == 1:
        block = spark.sparkContext.broadcast(_Block([tuple(r) for r in named.collect()], window, k))
        return plain.mapInArrow(_scan(block, True), _SCHEMA)
    # What is found depends on the text alone, so texts name the findings, not ids.
    keyed = plain.select(F.xxhash64(F.coalesce("text", F.lit(""))).alias("key"), "text", "doc_id")
    found = None
    for b in range(2 * blocks):
        # Twice as many blocks as needed on average keeps each near the bound.
        part = named.where(F.pmod(F.xxhash64("i", "t"), F.lit(2 * blocks)) == b)
        block = spark.sparkContext.broadcast(_Block([tuple(r) for r in part.collect()], window, k))
        one = keyed.mapInArrow(_scan(block, False), _PART_SCHEMA).where(F.size("items") > 0).withColumn("block", F.lit(b))
        found = one if found is None else found.unionByName(one)
    merged = found.dropDuplicates(["key", "block"]).groupBy("key").applyInArrow(_merge, _FOUND_SCHEMA)
    counted = keyed.select("key", "text", "doc_id").mapInArrow(_count, "doc_id long, key long, n_words long")
    return counted.join(merged, "key", "left").select(
        "doc_id",
        "n_words",
        *(F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in ("n_hit", "n_items")),
        F.coalesce("items_sha256", F.sha2(F.lit(""), 256)).alias("items_sha256"),
        F.col("n_hit").isNotNull().alias("contaminated"),
    )


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The number of words of every text."""
    for batch in batches:
        for words in split_words(batch.column(1), alphanumeric, True):
            n = len(words.offsets) - 1
            yield pa.RecordBatch.from_arrays([batch.column(2).slice(words.first, n), batch.column(0).slice(words.first, n), pa.array(np.diff(words.offsets))], ["doc_id", "key", "n_words"])


_SCHEMA = "doc_id long, n_words long, n_hit long, n_items long, items_sha256 string, contaminated boolean"
_PART_SCHEMA = "key long, spans binary, items array<string>"
_FOUND_SCHEMA = "key long, n_hit long, n_items long, items_sha256 string"


def _scan(block, final: bool):
    """One pass over documents against one block of items."""

    def run(batches):
        table = block.value
        for batch in batches:
            for words in split_words(batch.column(1), alphanumeric, True):
                yield _report(batch.column(0), words, table, final)

    return run


def _report(ids: pa.Array, words: Words, table: _Block, final: bool) -> pa.RecordBatch:
    n = len(words.offsets) - 1
    cover = np.zeros(len(words.hashes) + 1, np.int64)
    matched: dict[int, set] = {}
    docs = words.docs
    for size, at, row, bounds in table.hits(words):
        np.add.at(cover, at, 1)
        np.add.at(cover, at + size, -1)
        names = table.windows[size][2]
        for d, r in np.unique(np.stack([docs[at], row]), axis=1).T.tolist():
            matched.setdefault(d, set()).update(names[bounds[r] : bounds[r + 1]])
    hit = np.cumsum(cover)[:-1] > 0
    own = ids.slice(words.first, n)
    counts = pa.array(np.diff(words.offsets))
    items = [sorted(matched.get(d, ())) for d in range(n)]
    if not final:
        spans = [np.flatnonzero(hit[a:b]).astype(np.int64).tobytes() if d in matched else b"" for d, (a, b) in enumerate(zip(words.offsets, words.offsets[1:]))]
        return pa.RecordBatch.from_arrays([own, pa.array(spans, pa.binary()), pa.array(items, pa.list_(pa.string()))], ["key", "spans", "items"])
    total = np.concatenate([[0], np.cumsum(hit)])
    return _rows(own, counts, np.diff(total[words.offsets]), items)


def _rows(ids, counts, hit, items: list[list[str]]) -> pa.RecordBatch:
    digests = {0: hashlib.sha256(b"").hexdigest()}
    return pa.RecordBatch.from_arrays(
        [ids, counts, pa.array(hit, pa.int64()), pa.array([len(x) for x in items], pa.int64()), pa.array([hashlib.sha256(",".join(x).encode()).hexdigest() if x else digests[0] for x in items]), pa.array([x > 0 for x in hit], pa.bool_())],
        ["doc_id", "n_words", "n_hit", "n_items", "items_sha256", "contaminated"],
    )


def _merge(rows: pa.Table) -> pa.Table:
    """A text's findings over all blocks; one row for each block that found something."""
    spans = [np.frombuffer(x, np.int64) for x in rows["spans"].to_pylist()]
    items = sorted({i for x in rows["items"].to_pylist() for i in x})
    digest = hashlib.sha256(",".join(items).encode()).hexdigest()
    return pa.table({"key": rows["key"].slice(0, 1), "n_hit": [len(np.unique(np.concatenate(spans)))], "n_items": [len(items)], "items_sha256": [digest]})
