"""Toxicity from matched clauses, by composed weighted transducers.

Words that head an insult or a threat are learned as stems from labelled
documents, in any language. Small transducers read the clause around each one
in order: is it negated or reported before the head, and is someone addressed
before it, as by an insult, or after it, as by a threat? Their composition
labels the clause, and each label carries a weight learned from the same
documents.
"""

from __future__ import annotations

from collections import Counter
from dataclasses import dataclass, field
from itertools import product
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quire.llm.words import Words, alphanumeric, grams, lower_case, split_words

#: Word classes of the grammar. They say how a clause is meant, not whether it is toxic.
TARGETS = ("he", "she", "they", "you", "your")
NEGATIONS = ("isn't", "never", "no", "not", "without")
REPORTS = ("called", "claimed", "quoted", "said", "says", "wrote")

_EVIDENCE = 6.0  # log odds that a clause's evidence is measured by
_MOSTLY = 4  # toxic documents with a stem for each clean one, at least
_TWICE = "\t"  # marks a stem that a document uses several times
_SPAN = 6  # words read before and after a head
_SYMBOLS = ("head", "target", "negation", "report", "other")


def _before(symbol: str) -> dict:
    """A transducer that notes whether `symbol` comes before the head; states are (noted, head read)."""
    return {((noted, read), x): (noted or (x == symbol and not read), read or x == "head") for noted in (False, True) for read in (False, True) for x in _SYMBOLS}


def _addressed() -> dict:
    """A transducer that notes on which side of the head someone is first addressed: 0 none, 1 before, 2 after."""
    return {((side, read), x): ((1 + read) if x == "target" and not side else side, read or x == "head") for side in (0, 1, 2) for read in (False, True) for x in _SYMBOLS}


def _compose(*machines: dict) -> dict:
    """One transducer that runs all of them at once; its states are tuples of theirs."""
    states = [sorted({s for s, _ in m}) for m in machines]
    return {(state, x): tuple(m[s, x] for m, s in zip(machines, state)) for state in product(*states) for x in _SYMBOLS}


GRAMMAR = _compose(_addressed(), _before("negation"), _before("report"))
_START = ((0, False), (False, False), (False, False))
_CLASSES = {w: c for c, words in (("target", TARGETS), ("negation", NEGATIONS), ("report", REPORTS)) for w in words}
_LABELS = {state: i for i, state in enumerate(product((0, 1, 2), (False, True), (False, True)))}
_N = len(_LABELS)


@dataclass
class ToxicityModel:
    stems: dict[str, float]  # with the evidence that each carries
    weights: np.ndarray = field(default_factory=lambda: np.append(np.full(_N, 1.0), -4.0))  # of the clause labels; last: the constant


def _bucket(data: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """The first four bytes of each word, as 16 bits."""
    last = len(data) - 1
    first = np.zeros(len(starts), np.uint32)
    for i in range(4):
        first = first * np.uint32(0x01000193) ^ data[np.minimum(starts + i, last)]
    return (first ^ (first >> np.uint32(16))) & np.uint32(0xFFFF)


class _Matcher:
    def __init__(self, stems: dict[str, float]):
        self.stems = stems
        self.sizes = sorted({len(s) for s in self.stems}, reverse=True)
        heads = np.frombuffer(b"".join(s.encode()[:4] for s in self.stems), np.uint8)
        self.maybe = np.zeros(1 << 16, bool)
        self.maybe[_bucket(heads, np.arange(0, len(heads), 4))] = True

    def clauses(self, words: Words):
        """(document, label, evidence) of each clause that a learned stem heads."""
        text = lower_case(words.data)
        ends = np.flatnonzero(np.isin(text, np.frombuffer(b".!?;\n", np.uint8)))
        docs = words.docs

        def word(i: int) -> str:
            return text[words.starts[i] : words.ends[i]].tobytes().decode("utf-8", "replace")

        for i in np.flatnonzero(self.maybe[_bucket(text, words.starts)]).tolist():
            head = word(i)
            evidence = next((self.stems[head[:n]] for n in self.sizes if head[:n] in self.stems), None)
            if evidence is None:
                continue
            low, high = words.offsets[docs[i]], words.offsets[docs[i] + 1]
            clause = np.searchsorted(ends, words.starts[i])
            left, right = i, i + 1
            while left > max(low, i - _SPAN) and np.searchsorted(ends, words.starts[left - 1]) == clause:
                left -= 1
            while right < min(high, i + _SPAN) and np.searchsorted(ends, words.starts[right]) == clause:
                right += 1
            state = _START
            for j in range(left, right):
                state = GRAMMAR[state, "head" if j == i else _CLASSES.get(word(j), "other")]
            yield docs[i], _LABELS[tuple(noted for noted, _ in state)], evidence


def _features(words: Words, matcher: _Matcher) -> tuple[np.ndarray, np.ndarray]:
    """Each document's evidence by clause label, with a constant, and its number of clauses."""
    n = len(words.offsets) - 1
    x, count = np.zeros((n, _N + 1)), np.zeros(n, np.int64)
    x[:, _N] = 1
    for doc, label, evidence in matcher.clauses(words):
        x[doc, label] += evidence
        count[doc] += 1
    return np.minimum(x, 4 * _EVIDENCE), count


def _word(data: np.ndarray) -> np.ndarray:
    """Words may hold an apostrophe, as in isn't."""
    return alphanumeric(data) | (data == 39)


def _labelled(docs: DataFrame, labels: DataFrame, sample: int) -> DataFrame:
    """`(y, text)` of at most `sample` labelled documents, the same ones each time."""
    known = labels.select("doc_id", F.col("toxic").cast("int").alias("y")).where("y in (0, 1)").distinct()
    ids = docs.select("doc_id").join(known, "doc_id")
    chosen = ids.orderBy(F.xxhash64("doc_id"), "doc_id").limit(sample)
    return docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select("y", "text")


def _stem_rows(batches):
    """Per document its stems, marked ones for those used again, and three fingerprints that near copies mostly share."""
    for batch in batches:
        for words in split_words(batch.column(1), _word, True):
            shingles, at = grams(words, 3)
            own = words.docs[at]
            text = lower_case(words.data)
            keys, stems = [], []
            # Texts without three words count as copies only where they are equal.
            hash_of = lambda d: crc32(text[words.bytes[d] : words.bytes[d + 1]].tobytes())
            for d, (a, b) in enumerate(zip(words.offsets[:-1], words.offsets[1:])):
                mine = shingles[np.searchsorted(own, d) : np.searchsorted(own, d, "right")].view(np.int64)
                keys.append([int((mine * k).min()) if len(mine) else hash_of(d) for k in (1, 0x2545F491, 0x61C88647)])
                seen = text[words.starts[a] if a < b else 0 : words.ends[b - 1] if a < b else 0].tobytes().decode("utf-8", "replace").split()
                times = Counter(w.strip(".,;:!?\"'()") for w in seen)
                uses = Counter()
                for w, n in times.items():
                    if len(w) > 3:
                        uses.update(dict.fromkeys({w, *(w[:k] for k in (4, 5, 6))}, n))
                stems.append([*uses, *(_TWICE + s for s, n in uses.items() if n > 1)])
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).slice(words.first, len(keys)), *(pa.array(k, pa.int64()) for k in zip(*keys)), pa.array(stems, pa.list_(pa.string()))],
                ["y", "a", "b", "c", "stems"],
            )


def _unlikely(toxic: np.ndarray, clean: np.ndarray, share: float) -> np.ndarray:
    """Log of a bound on the chance that a stem unrelated to toxicity looks so toxic."""
    n = toxic + clean
    p = np.clip(toxic / n, 1e-9, 1 - 1e-9)
    return np.where(p > share, -n * (p * np.log(p / share) + (1 - p) * np.log((1 - p) / (1 - share))), 0)


def train_toxicity(docs: DataFrame, labels: DataFrame, sample: int = 20_000) -> ToxicityModel:
    """Learn stems and clause weights from at most `sample` labelled documents.

    `docs` holds `(doc_id, text)`, `labels` `(doc_id, toxic)`. The sample is
    drawn by a hash of the id. Near copies count once, so that one copied text
    can't make its words look toxic. A stem is learned when chance explains
    its documents with a probability below e^-16, and four in five are toxic; a stem
    counts in all documents that use it, and again in those that use it several times.
    """
    known = _labelled(docs, labels, sample).persist()
    rows = known.mapInArrow(_stem_rows, "y int, a long, b long, c long, stems array<string>")
    for key in "abc":
        rows = rows.groupBy("y", key).agg(*[F.min_by(x, F.struct("a", "b", "c")).alias(x) for x in ("a", "b", "c", "stems") if x != key])
    rows = rows.persist()
    counts = {r[0]: r[1] for r in rows.groupBy("y").count().collect()}
    share = counts.get(1, 0) / max(sum(counts.values()), 1)
    stems = {}
    if not 0 < share < 1:
        return ToxicityModel(stems)
    seen = rows.select("y", F.explode("stems").alias("stem")).groupBy("stem").agg(F.sum("y").alias("toxic"), F.sum(1 - F.col("y")).alias("clean"))
    found = seen.where((F.col("toxic") >= 4) & (F.col("toxic") >= _MOSTLY * F.col("clean"))).toPandas()  # bounded by the sample
    toxic, clean = found.toxic.to_numpy(float), found.clean.to_numpy(float)
    evidence = np.log((toxic + 0.5) / (clean + 0.5)) - np.log(share / (1 - share))
    sure = _unlikely(toxic, clean, share) < -16
    # A stem that is harmless once may tell when used again; each use then carries half.
    weights: dict[str, float] = {}
    for name, weight in zip(found.stem[sure], evidence[sure].tolist()):
        stem = name.removeprefix(_TWICE)
        weights[stem] = max(weights.get(stem, 0.0), weight / (1 + (stem != name)))
    for stem, weight in sorted(weights.items(), key=lambda x: (len(x[0]), x[0])):
        if not any(stem[:n] in stems for n in range(4, len(stem))):
            stems[stem] = weight
    model = ToxicityModel(stems)
    model.weights = _fit(known, model)
    rows.unpersist()
    known.unpersist()
    return model


def _fit(known: DataFrame, model: ToxicityModel) -> np.ndarray:
    """Logistic regression on the sample's clause evidence, drawn towards the untrained weights."""
    matcher = _Matcher(model.stems)

    def run(batches):
        for batch in batches:
            for words in split_words(batch.column(1), _word, True):
                x, _ = _features(words, matcher)
                yield pa.RecordBatch.from_arrays([batch.column(0).slice(words.first, len(x)), pa.array([*x], pa.list_(pa.float64()))], ["y", "x"])

    table = known.mapInArrow(run, "y int, x array<double>").toPandas()  # bounded by the sample
    x, y = np.stack(table.x), table.y.to_numpy()
    w = prior = ToxicityModel({}).weights
    for _ in range(30):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        slope = x.T @ (y - p) - (w - prior)
        w = w + np.linalg.solve((x.T * (p * (1 - p))) @ x + np.eye(_N + 1), slope)
    return w


def score_toxicity(docs: DataFrame, model: ToxicityModel, doc_id: str = "doc_id") -> DataFrame:
    """`(doc_id, score, n_clauses)` of every text: the probability that it is toxic.

    Texts without a matched clause, null and empty ones included, get the
    model's base rate.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def run(batches):
        matcher, weights = _Matcher(shared.value.stems), shared.value.weights
        for batch in batches:
            for words in split_words(batch.column(1), _word, True):
                x, count = _features(words, matcher)
                yield pa.RecordBatch.from_arrays([batch.column(0).slice(words.first, len(x)), pa.array(1 / (1 + np.exp(np.clip(-x @ weights, -500, 500)))), pa.array(count)], ["doc_id", "score", "n_clauses"])

    return docs.select(F.col(doc_id).alias("doc_id"), "text").mapInArrow(run, "doc_id long, score double, n_clauses long")
