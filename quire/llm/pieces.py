"""SentencePiece encoding with the n best segmentations, and decoding.

The pieces of a model file form a lattice over a text. A forward Viterbi pass
gives the best score up to every position; those scores are then exact
estimates for an A* search that runs backwards, so the search pops complete
segmentations best first. No piece crosses from a word into the space before the
next one, so a text's words can be treated apart: array operations run the
Viterbi pass over all distinct words at once, and only the words that can differ
in the n best are searched.
"""

from __future__ import annotations

import heapq
import math
from functools import lru_cache
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_SPACE = "▁"
_CACHED = 1_000_000  # words that a worker remembers
_LONG = 64  # longer words are searched one by one
_BASE = np.uint64(0x9E3779B97F4A7C15)
_BITS = np.uint64(42)  # leaves 22 of a hash to index the filter


def _spread(h: np.ndarray) -> np.ndarray:
    h = (h ^ (h >> np.uint64(31))) * _BASE
    return h ^ (h >> np.uint64(29))


def _hash(text: str) -> int:
    h = 0
    for c in text:
        h = (h * int(_BASE) + ord(c)) & (1 << 64) - 1
    return int(_spread(np.array([h], np.uint64))[0])


def _distinct(chars: np.ndarray, starts: np.ndarray, sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Each distinct word's hash and first occurrence, and the distinct word of each."""
    if not len(starts):
        return starts, starts, starts
    place = np.arange(len(chars)) - np.repeat(starts, sizes)
    power = np.multiply.accumulate(np.full(int(sizes.max()), _BASE))
    return np.unique(_spread(np.add.reduceat(chars * power[place], starts)), return_index=True, return_inverse=True)


def _runs(nodes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The different values of a sorted array, and where each begins."""
    begin = np.flatnonzero(np.append(True, nodes[1:] != nodes[:-1]))
    return nodes[begin], begin


def _levels(level: np.ndarray, node: np.ndarray) -> list[np.ndarray]:
    """Edges grouped by level, in each group sorted by node."""
    order = np.argsort(level * (node.max(initial=0) + 1) + node, kind="stable")
    return [x for x in np.split(order, np.flatnonzero(np.diff(level[order])) + 1) if len(x)]


class PieceModel:
    """Pieces and log probabilities from a SentencePiece model's bytes.

    A merge-order model stores ranks, not probabilities; a piece of rank r then
    counts as the r-th most frequent under Zipf's law. Characters without a
    piece fall back to their bytes, at a lower score than any piece.
    """

    def __init__(self, model: bytes, n_best: int = 1):
        from sentencepiece import SentencePieceProcessor

        self.processor = SentencePieceProcessor(model_proto=model)
        p, size = self.processor, len(self.processor)
        self.n_best = n_best
        self.names = [p.id_to_piece(i) for i in range(size)]
        normal = [i for i in range(size) if not (p.is_control(i) or p.is_unknown(i) or p.is_byte(i) or p.is_unused(i))]
        scores = {i: p.get_score(i) for i in normal}
        if min(scores.values(), default=0) < -1000:
            total = math.log(sum(1 / (r + 1) for r in range(size)))
            scores = {i: -math.log(min(-s, size) + 1) - total for i, s in scores.items()}
        self.pieces = {self.names[i]: (i, s) for i, s in scores.items()}
        self.longest = max(map(len, self.pieces), default=1)
        self.fallback = min(scores.values(), default=0) - 10
        self.bytes = {int(self.names[i][3:5], 16): i for i in range(size) if p.is_byte(i)}
        self.raw = [bytes([int(n[3:5], 16)]) if p.is_byte(i) else b"" if p.is_control(i) else n.replace(_SPACE, " ").encode() for i, n in enumerate(self.names)]
        self.unknown = p.unk_id()
        crossing = any(_SPACE in n.lstrip(_SPACE) for n in self.pieces)
        self.split = not crossing
        self.prefix = p.normalize("a").startswith(_SPACE)
        self.cache: dict[str, list] = {}
        hashes = np.array([_hash(name) for name in self.pieces], np.uint64)
        order = np.argsort(hashes)
        self.hashes = hashes[order]
        self.ids = np.array([i for i, _ in self.pieces.values()], np.int32)[order]
        self.scores = np.array([s for _, s in self.pieces.values()])[order]
        self.maybe = np.zeros(1 << 22, bool)
        self.maybe[self.hashes >> _BITS] = True
        self._forget()

    def edges(self, text: str) -> list[list[tuple[int, float, tuple[int, ...]]]]:
        """For each position, the pieces that end there: (start, score, ids)."""
        out: list[list] = [[] for _ in range(len(text) + 1)]
        for start in range(len(text)):
            for end in range(start + 1, min(start + self.longest, len(text)) + 1):
                if found := self.pieces.get(text[start:end]):
                    out[end].append((start, found[1], found[:1]))
            if text[start] not in self.pieces:
                out[start + 1].append((start, self.fallback, self._bytes(text[start])))
        return out

    def _bytes(self, char: str) -> tuple[int, ...]:
        return tuple(self.bytes.get(b, self.unknown) for b in char.encode()) if self.bytes else (self.unknown,)

    def search(self, text: str, n: int) -> list[tuple[float, tuple[int, ...]]]:
        """The n best segmentations of a normalised text, best first, by A* from the end."""
        edges = self.edges(text)
        best = [0.0] + [-math.inf] * len(text)
        for end in range(1, len(text) + 1):
            best[end] = max(best[start] + score for start, score, _ in edges[end])
        order, found, visits = count(), [], [0] * (len(text) + 1)
        heap = [(-best[-1], next(order), len(text), 0.0, None)]
        while heap and len(found) < n:
            _, _, at, behind, path = heapq.heappop(heap)
            if at == 0:
                ids = []
                while path:
                    ids += path[0]
                    path = path[1]
                found.append((behind, tuple(ids)))
                continue
            visits[at] += 1
            if visits[at] <= n:  # later arrivals here can't be among the n best
                for start, score, ids in edges[at]:
                    heapq.heappush(heap, (-(best[start] + score + behind), next(order), start, behind + score, (ids, path)))
        return found

    def alternatives(self, word: str) -> list[tuple[float, tuple[int, ...]]]:
        if (known := self.cache.get(word)) is None:
            if len(self.cache) >= _CACHED:
                self.cache.clear()
            known = self.cache[word] = self.search(word, self.n_best)
        return known

    def encode(self, text: str) -> list[tuple[float, np.ndarray]]:
        """The n best segmentations of a text: (score, ids), best first."""
        return self.encode_all([text])[0]

    def encode_all(self, texts: list[str]) -> list[list[tuple[float, np.ndarray]]]:
        """`encode` for many texts at once."""
        texts = [self.processor.normalize(t) for t in texts]
        chars = np.frombuffer("".join(texts).encode("utf-32-le"), np.uint32)
        bounds = np.concatenate([[0], np.cumsum([len(t) for t in texts])]).astype(np.int64)
        begins = np.zeros(len(chars), bool)
        begins[bounds[:-1][bounds[:-1] < len(chars)]] = True
        if self.split:
            space = chars == ord(_SPACE)
            begins[1:] |= space[1:] & ~space[:-1]
        starts = np.flatnonzero(begins)
        sizes = np.diff(np.append(starts, len(chars)))
        hashes, first, which = _distinct(chars, starts, sizes)
        which = self._rows(hashes, chars, starts[first], sizes[first])[which]
        score, loss, offsets = self.known_score, self.known_loss, self.known_offsets
        counts = offsets[which + 1] - offsets[which]
        places = np.concatenate([[0], np.cumsum(counts)])
        flat = self.known_ids[np.arange(places[-1]) + np.repeat(offsets[which] - places[:-1], counts)]
        out = []
        docs = np.searchsorted(starts, bounds)
        for text, a, b, at in zip(texts, docs[:-1].tolist(), docs[1:].tolist(), bounds.tolist()):
            total, own = float(score[which[a:b]].sum()), flat[places[a] : places[b]]
            out.append([(total, own)])
            if self.n_best == 1 or a == b:
                continue
            # A word can change in the n best only if its first loss is among the n - 1 smallest.
            losses = loss[which[a:b]]
            few = min(self.n_best - 1, b - a)
            near = np.argpartition(losses, few - 1)[:few] if few < b - a else np.arange(few)
            choices = [(0.0, ())]
            for w in np.sort(near[np.isfinite(losses[near])]).tolist():
                low, high = places[a + w] - places[a], places[a + w + 1] - places[a]
                best = tuple(own[low:high].tolist())
                word = text[starts[a + w] - at : starts[a + w] - at + sizes[a + w]]
                others = [(score[which[a + w]] - s, i) for s, i in self.alternatives(word) if i != best]
                choices = heapq.nsmallest(self.n_best, [*choices, *((lost + more, (*changed, (low, high, i))) for lost, changed in choices for more, i in others)])
            for lost, changed in choices[1:]:
                parts, end = [], 0
                for low, high, i in changed:
                    parts += own[end:low], np.array(i, np.int32)
                    end = high
                out[-1].append((total - lost, np.concatenate([*parts, own[end:]])))
        return out

    def _forget(self) -> None:
        self.row: dict[int, int] = {}
        self.known_ids, self.known_offsets = np.zeros(0, np.int32), np.zeros(1, np.int64)
        self.known_score, self.known_loss = np.zeros(0), np.zeros(0)

    def _rows(self, hashes: np.ndarray, chars: np.ndarray, starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
        """Where each distinct word is among the known ones; new words are added."""
        if len(self.row) > _CACHED:
            self._forget()
        keys = hashes.tolist()
        rows = np.array([self.row.get(k, -1) for k in keys], np.int64)
        new = np.flatnonzero(rows < 0)
        if len(new):
            ids, offsets, score, loss = self._best(chars, starts[new], sizes[new])
            rows[new] = np.arange(len(self.row), len(self.row) + len(new))
            self.row.update((keys[i], r) for i, r in zip(new.tolist(), rows[new].tolist()))
            self.known_offsets = np.concatenate([self.known_offsets, len(self.known_ids) + offsets[1:]])
            self.known_ids = np.concatenate([self.known_ids, ids])
            self.known_score = np.concatenate([self.known_score, score])
            self.known_loss = np.concatenate([self.known_loss, loss])
        return rows

    def _edges(self, chars: np.ndarray, word: np.ndarray, ends: np.ndarray):
        """All pieces in all words: where they start, their length, id and score."""
        at = np.arange(len(chars))
        h, alone = np.zeros(len(chars), np.uint64), np.ones(len(chars), bool)
        found = []
        for size in range(1, self.longest + 1):
            at = at[at + size <= ends[word[at]]]
            h[at] = h[at] * _BASE + chars[at + size - 1]
            key = _spread(h[at])
            near = np.flatnonzero(self.maybe[key >> _BITS])
            row = np.minimum(np.searchsorted(self.hashes, key[near]), len(self.hashes) - 1)
            good = self.hashes[row] == key[near]
            start, row = at[near[good]], row[good]
            if size == 1:
                alone[start] = False
            found.append((start, np.full(len(start), size), self.ids[row], self.scores[row]))
        start = np.flatnonzero(alone)
        # Stands for the character until its bytes replace it.
        found.append((start, np.ones(len(start), np.int64), -1 - chars[start].astype(np.int32), np.full(len(start), float(self.fallback))))
        return [np.concatenate(x) for x in zip(*found)]

    def _best(self, text: np.ndarray, starts: np.ndarray, sizes: np.ndarray):
        """Of each word: ids of the best segmentation (flat, with offsets), its score, and what the second best loses."""
        n = len(starts)
        short = np.flatnonzero(sizes <= _LONG)
        size = sizes[short]
        offsets = np.concatenate([[0], np.cumsum(size)]).astype(np.int64)
        word = np.repeat(np.arange(len(short)), size)
        chars = text[np.arange(offsets[-1]) + np.repeat(starts[short] - offsets[:-1], size)]
        start, length, piece, score = self._edges(chars, word, offsets[1:])
        # Every word has one node more than characters.
        owner = word[start]
        tail, rank = start + owner, start - offsets[owner]
        head = tail + length
        forward, backward = np.full(len(chars) + len(short), -np.inf), np.full(len(chars) + len(short), -np.inf)
        first, last = offsets[:-1] + np.arange(len(short)), offsets[1:] + np.arange(len(short))
        forward[first] = backward[last] = 0
        back = np.zeros(len(forward), np.int64)
        for edges in _levels(rank + length, head):
            nodes, begin = _runs(head[edges])
            value = forward[tail[edges]] + score[edges]
            forward[nodes] = np.maximum.reduceat(value, begin)
            best = edges[value == forward[head[edges]]][::-1]
            back[head[best]] = best
        for edges in reversed(_levels(rank, tail)):
            nodes, begin = _runs(tail[edges])
            backward[nodes] = np.maximum.reduceat(backward[head[edges]] + score[edges], begin)
        # The second best leaves the best path somewhere: take the best way through any other piece.
        through = forward[tail] + score + backward[head]
        steps, left, node = [], np.arange(len(short)), last.copy()
        while len(left):
            edge = back[node[left]]
            through[edge] = -np.inf
            steps.append((left, piece[edge]))
            node[left] = tail[edge]
            left = left[node[left] > first[left]]
        second = np.full(len(short), -np.inf)
        np.maximum.at(second, owner, through)
        total, loss = np.zeros(n), np.full(n, np.inf)
        total[short], loss[short] = forward[last], np.maximum(forward[last] - second, 0)
        counts = np.zeros(len(short), np.int64)
        for w, _ in steps:
            counts[w] += 1
        places = np.concatenate([[0], np.cumsum(counts)])
        flat = np.zeros(places[-1], np.int32)
        for i, (w, ids) in enumerate(steps):
            flat[places[w + 1] - 1 - i] = ids
        if len(short) == n and not (flat < 0).any():
            return flat, places, total, loss
        lists: list = [None] * n
        for i, w in enumerate(short.tolist()):
            lists[w] = flat[places[i] : places[i + 1]]
        for w in np.unique(short[np.searchsorted(places, np.flatnonzero(flat < 0), "right") - 1]).tolist():
            lists[w] = np.array([x for i in lists[w].tolist() for x in ([i] if i >= 0 else self._bytes(chr(-1 - i)))], np.int32)
        for w in np.flatnonzero(sizes > _LONG).tolist():
            found = self.alternatives(text[starts[w] : starts[w] + sizes[w]].tobytes().decode("utf-32-le"))
            lists[w], total[w] = np.array(found[0][1], np.int32), found[0][0]
            loss[w] = found[0][0] - found[1][0] if len(found) > 1 else np.inf
        return np.concatenate(lists), np.concatenate([[0], np.cumsum([len(x) for x in lists])]), total, loss

    def decode(self, ids) -> str:
        """The text of a sequence of ids; bytes that form no character become U+FFFD."""
        text = b"".join(map(self.raw.__getitem__, ids)).decode("utf-8", "replace")
        return text[1:] if self.prefix and text[:1] == " " else text


@lru_cache(maxsize=1)
def _model(model: bytes, n_best: int) -> PieceModel:
    """A Python worker keeps its model, and the words it knows, for the next task."""
    return PieceModel(model, n_best)


def encode_texts(docs: DataFrame, model: bytes, n_best: int = 3) -> DataFrame:
    """Add each text's `n_best` segmentations and whether the best decodes to it.

    New columns, replacing any of their names: `segmentations`, an array of
    `(score, ids)`, best first, and `round_trip`. Null and empty texts have one
    segmentation without ids. Fewer segmentations come back where a text has
    no more.
    """
    docs = docs.drop("segmentations", "round_trip")
    kind = "array<struct<score: double, ids: array<int>>>"
    schema = docs.select("*", F.lit(None).cast(kind).alias("segmentations"), F.lit(True).alias("round_trip")).schema
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def run(batches):
        pieces = _model(shared.value, n_best)
        for whole in batches:
            for start in range(0, len(whole), 250):
                batch = whole.slice(start, 250)
                texts = [t or "" for t in batch.column("text").to_pylist()]
                found = pieces.encode_all(texts)
                same = [pieces.decode(f[0][1].tolist()) == t for f, t in zip(found, texts)]
                yield pa.RecordBatch.from_arrays([*batch.columns, _lists(found), pa.array(same)], names=schema.names)

    return docs.mapInArrow(run, schema)


def decode_ids(docs: DataFrame, model: bytes, ids: str = "ids", name: str = "text") -> DataFrame:
    """Add the text that each sequence of ids stands for; null stays null."""
    docs = docs.drop(name)
    schema = docs.select("*", F.lit("").alias(name)).schema
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def run(batches):
        pieces = _model(shared.value, 1)
        for batch in batches:
            texts = [None if i is None else pieces.decode(i) for i in batch.column(ids).to_pylist()]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(texts, pa.string())], names=schema.names)

    return docs.mapInArrow(run, schema)


def _lists(found: list[list[tuple[float, np.ndarray]]]) -> pa.Array:
    flat = [s for f in found for s in f]
    ids = pa.ListArray.from_arrays(np.cumsum([0, *(len(i) for _, i in flat)]).astype(np.int32), pa.array(np.concatenate([i for _, i in flat])))
    each = pa.StructArray.from_arrays([pa.array([s for s, _ in flat]), ids], ["score", "ids"])
    return pa.ListArray.from_arrays(np.cumsum([0, *map(len, found)]).astype(np.int32), each)
