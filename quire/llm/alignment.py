"""How two tokenizers' tokens of one text correspond.

Both token sequences cover the same bytes. One state vector holds, for every
stretch of every document of a block, the current token of each side. A step
links the two current tokens, notes a cut where both end, and advances whichever
ends first; stretches that are done leave the vector. Documents are read in
blocks, so the corpus-wide count of every linked pair needs one row for each
distinct pair of a block, not one for each link.
"""

from __future__ import annotations

import hashlib
import json
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import sentencepiece
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quire.llm.tables import stored

_BLOCK = 4_000_000  # characters of text that are aligned at once; a longer text is a block of its own
_STRETCH = 1024  # first-side tokens that one place of the state vector handles
_WORDS = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


class ByteTokens:
    """A byte-level BPE vocabulary in the JSON form of the `tokenizers` library."""

    def __init__(self, file: bytes):
        # Bytes that don't print stand in the file as the characters from 256 up.
        printed = [*range(33, 127), *range(161, 173), *range(174, 256)]
        hidden = [b for b in range(256) if b not in printed]
        byte_of = {chr(b): b for b in printed} | {chr(256 + i): b for i, b in enumerate(hidden)}
        content = json.loads(file)
        special = {t["content"] for t in content["added_tokens"]}
        ranks = {bytes(byte_of[c] for c in t): i for t, i in content["model"]["vocab"].items() if t not in special}
        self.spelling = [b""] * (max(ranks.values()) + 1)
        for t, i in ranks.items():
            self.spelling[i] = t
        # Ids follow the order of the merges, so they serve as ranks.
        self._encoding = tiktoken.Encoding("bytes", pat_str=_WORDS, mergeable_ranks=ranks, special_tokens={})

    def encode(self, texts: list[str]) -> list[list[int]]:
        return [self._encoding.encode_ordinary(" " + t) for t in texts]


class PieceTokens:
    """A SentencePiece vocabulary that puts a space before each text and spells unknown characters in bytes."""

    def __init__(self, file: bytes):
        self._model = sentencepiece.SentencePieceProcessor(model_proto=file)
        self.spelling = []
        for i in range(self._model.get_piece_size()):
            piece = self._model.id_to_piece(i)
            self.spelling.append(bytes([int(piece[3:5], 16)]) if self._model.is_byte(i) else piece.replace("▁", " ").encode())

    def encode(self, texts: list[str]) -> list[list[int]]:
        return self._model.encode(texts, num_threads=1)


@dataclass
class Side:
    """One tokenizer's tokens of a block of documents."""

    ids: np.ndarray
    ends: np.ndarray  # byte offsets in the block
    offsets: np.ndarray  # document i has the tokens offsets[i] to offsets[i + 1]
    cuts: np.ndarray  # whether a group ends with the token


def _side(tokens: list[list[int]], sizes: np.ndarray) -> Side:
    ids = np.fromiter((i for t in tokens for i in t), np.int64, sum(map(len, tokens)))
    return Side(ids, np.cumsum(sizes[ids]), np.cumsum([0, *map(len, tokens)]), np.zeros(len(ids), bool))


def merge(a: Side, b: Side) -> tuple[np.ndarray, np.ndarray]:
    """The indexes of all pairs of overlapping tokens; marks both sides' cuts."""
    sizes = np.diff(a.offsets)
    lanes = -(-sizes // _STRETCH)
    first = np.repeat(a.offsets[:-1], lanes) + _STRETCH * (np.arange(lanes.sum()) - np.repeat(np.cumsum(lanes) - lanes, lanes))
    stop = np.minimum(first + _STRETCH, np.repeat(a.offsets[1:], lanes))
    begin = np.where(first > 0, a.ends[first - 1], 0) if len(first) else first
    at_a, at_b = first, np.searchsorted(b.ends, begin, "right")
    left, right = [at_a[:0]], [at_b[:0]]
    while len(at_a):
        left.append(at_a)
        right.append(at_b)
        end_a, end_b = a.ends[at_a], b.ends[at_b]
        both = end_a == end_b
        a.cuts[at_a[both]] = True
        b.cuts[at_b[both]] = True
        at_a, at_b = at_a + (end_a <= end_b), at_b + (end_b <= end_a)
        going = at_a < stop
        if not going.all():
            at_a, at_b, stop = at_a[going], at_b[going], stop[going]
    return np.concatenate(left), np.concatenate(right)


class Aligner:
    """Encodes and aligns blocks of texts."""

    def __init__(self, a, b):
        self.a, self.b = a, b
        self.sizes = [np.array([len(s) for s in t.spelling]) for t in (a, b)]
        self.names = [f"{i}{end}" for t, ends in ((a, ",|"), (b, ",;")) for end in ends for i in range(len(t.spelling))]

    def align(self, texts: list[str | None]) -> tuple[Side, Side, np.ndarray, np.ndarray]:
        """Both sides' tokens and their links. Texts that a tokenizer doesn't reproduce have no tokens."""
        texts = [t or "" for t in texts]
        sides = [t.encode(texts) for t in (self.a, self.b)]
        for i, text in enumerate(texts):
            whole = b" " + text.encode()
            if not text or any(b"".join(map(t.spelling.__getitem__, s[i])) != whole for t, s in zip((self.a, self.b), sides)):
                sides[0][i] = sides[1][i] = []
        a, b = (_side(s, n) for s, n in zip(sides, self.sizes))
        return a, b, *merge(a, b)

    def spell_groups(self, a: Side, b: Side) -> Iterator[str]:
        """Each document's groups, as `a1,a2|b1;a3|b2,b3`."""
        n = [len(t.spelling) for t in (self.a, self.b)]
        codes = np.empty(len(a.ids) + len(b.ids), np.int64)
        # A token follows the other side's tokens of earlier groups, and on the second side of its own group too.
        ends = [np.append(0, np.flatnonzero(s.cuts) + 1) for s in (a, b)]
        group = [np.cumsum(s.cuts) - s.cuts for s in (a, b)]
        codes[np.arange(len(a.ids)) + ends[1][group[0]]] = a.ids + n[0] * a.cuts
        codes[np.arange(len(b.ids)) + ends[0][group[1] + 1]] = b.ids + n[1] * b.cuts + 2 * n[0]
        for low, high in zip(a.offsets + b.offsets, (a.offsets + b.offsets)[1:]):
            yield "".join(map(self.names.__getitem__, codes[low:high].tolist()))[:-1]


def _blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[list, list]]:
    """Ids and texts of documents, gathered to about equal amounts of text."""
    ids, texts, size = [], [], 0
    for batch in batches:
        for i, t in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
            if texts and size + len(t or "") > _BLOCK:
                yield ids, texts
                ids, texts, size = [], [], 0
            ids.append(i)
            texts.append(t)
            size += len(t or "")
    if texts:
        yield ids, texts


def _lists(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(values, pa.int32()))


def token_groups(docs: DataFrame, a: bytes, b: bytes) -> DataFrame:
    """`(doc_id, a_ids, b_ids, a_ends, b_ends)`: tokens of every text and where their groups end.

    `a` is a byte-level BPE file, `b` a SentencePiece file. Group i has the tokens
    up to `a_ends[i]` and `b_ends[i]` that group i - 1 doesn't have. Null and
    empty texts, and those that a tokenizer changes, have no tokens.
    """
    files = docs.sparkSession.sparkContext.broadcast((a, b))

    def run(batches):
        aligner = Aligner(ByteTokens(files.value[0]), PieceTokens(files.value[1]))
        for ids, texts in _blocks(batches):
            sides = aligner.align(texts)[:2]
            ends = []
            for s in sides:
                at = np.flatnonzero(s.cuts)
                per = np.searchsorted(at, s.offsets)
                ends.append(_lists(at + 1 - np.repeat(s.offsets[:-1], np.diff(per)), per))
            yield pa.RecordBatch.from_arrays([pa.array(ids, pa.int64()), *(_lists(s.ids, s.offsets) for s in sides), *ends], ["doc_id", "a_ids", "b_ids", "a_ends", "b_ends"])

    return docs.select("doc_id", "text").mapInArrow(run, "doc_id long, a_ids array<int>, b_ids array<int>, a_ends array<int>, b_ends array<int>")


_ALIGNED = "block long, doc_ids array<long>, n_a array<int>, n_b array<int>, n_groups array<int>, n_links array<int>, digests array<string>, pairs array<long>, counts array<long>, offsets array<long>, rows binary, times binary"
_COUNTED = "doc_id long, n_a long, n_b long, n_groups long, n_links long, n_best long, count_sum long, groups_sha256 string"


def link_counts(docs: DataFrame, a: bytes, b: bytes) -> DataFrame:
    """How well each text's alignment agrees with that of the whole corpus.

    Returns `(doc_id, n_a, n_b, n_groups, n_links, n_best, count_sum, groups_sha256)`,
    one row for each row. Links are pairs of overlapping tokens. A pair of ids
    counts as often as the corpus links it; `n_best` links have the highest count
    of their second id, and `count_sum` adds up all links' counts. The digest is
    over the groups as `a1,a2|b1;a3|b2,b3`, '' without tokens. See `token_groups`.
    """
    files = docs.sparkSession.sparkContext.broadcast((a, b))

    def run(batches):
        aligner = Aligner(ByteTokens(files.value[0]), PieceTokens(files.value[1]))
        for number, (ids, texts) in enumerate(_blocks(batches)):
            one, two, left, right = aligner.align(texts)
            pairs, row = np.unique(two.ids[right] << 32 | one.ids[left], return_inverse=True)
            doc = np.searchsorted(one.offsets, left, "right") - 1
            own, times = np.unique(doc * max(len(pairs), 1) + row, return_counts=True)
            doc_of, row_of = np.divmod(own, max(len(pairs), 1))
            done = np.append(0, np.cumsum(one.cuts))
            columns = [
                (TaskContext.get().partitionId() << 32) + number,
                ids,
                np.diff(one.offsets),
                np.diff(two.offsets),
                np.diff(done[one.offsets]),
                np.bincount(doc, minlength=len(ids)),
                [hashlib.sha256(g.encode()).hexdigest() if g else "" for g in aligner.spell_groups(one, two)],
                pairs,
                np.bincount(row, minlength=len(pairs)),
                np.searchsorted(doc_of, np.arange(len(ids) + 1)),
                row_of.astype(np.int32).tobytes(),
                times.astype(np.int32).tobytes(),
            ]
            names = [c.split()[0] for c in _ALIGNED.split(", ")]
            kinds = [pa.int64(), pa.list_(pa.int64()), *[pa.list_(pa.int32())] * 4, pa.list_(pa.string()), *[pa.list_(pa.int64())] * 3, pa.binary(), pa.binary()]
            yield pa.RecordBatch.from_arrays([pa.array([c], t) for c, t in zip(columns, kinds)], names)

    blocks = stored(docs.select("doc_id", "text").mapInArrow(run, _ALIGNED), "aligned-blocks")
    seen = blocks.select(F.explode(F.arrays_zip("pairs", "counts")).alias("p")).groupBy(F.col("p.pairs").alias("pair")).agg(F.sum("p.counts").alias("total"))
    seen = stored(seen.withColumn("second", F.shiftright("pair", 32)), "pair-counts")
    most = seen.groupBy("second").agg(F.max("total").alias("most"))
    judged = seen.join(most, "second").select("pair", "total", (F.col("total") == F.col("most")).alias("best"))
    wanted = blocks.select(F.col("block").alias("asked_by"), F.explode("pairs").alias("pair")).join(judged, "pair")
    return blocks.drop("pairs", "counts").groupBy("block").cogroup(wanted.groupBy("asked_by")).applyInArrow(_count, _COUNTED)


def _count(block: pa.Table, pairs: pa.Table) -> pa.Table:
    """Adds the corpus-wide counts to the documents of one block."""
    row = {c: block[c][0] for c in block.column_names}
    order = np.argsort(pairs["pair"].to_numpy())
    total, best = pairs["total"].to_numpy()[order], pairs["best"].to_numpy()[order]
    at, times = (np.frombuffer(row[c].as_py(), np.int32) for c in ("rows", "times"))
    bounds = np.array(row["offsets"].as_py())
    sums = [np.diff(np.append(0, np.cumsum(x))[bounds]) for x in (times * best[at], times * total[at])]
    plain = [row[c].values.cast(pa.int64()) for c in ("doc_ids", "n_a", "n_b", "n_groups", "n_links")]
    return pa.table([*plain, *(pa.array(s, pa.int64()) for s in sums), row["digests"].values], [c.split()[0] for c in _COUNTED.split(", ")])
