"""Text quality by a regularised quadratic discriminant over document statistics.

Each class of labelled documents gets a mean and a covariance of transformed
text statistics. Covariances are shrunk towards a multiple of the identity, so
that constant or collinear statistics stay harmless. A document's score is the
posterior of label 1, from the difference of the two log densities.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quire.llm.words import Words, spaced, split_words

STATISTICS = (
    "words", "word length", "capitals", "symbols", "digits", "non-ASCII", "words that begin without a letter",
    "words ending in a symbol", "repeats of the word before", "different words", "most frequent word", "words a line",
)

_SPACED = spaced(np.arange(256, dtype=np.uint8))
_UPPER, _DIGIT, _SYMBOL, _LETTER = (np.zeros(256, bool) for _ in range(4))
_UPPER[65:91] = True
_DIGIT[48:58] = True
_LETTER[65:91] = _LETTER[97:123] = _LETTER[128:] = True
_SYMBOL[33:127] = ~(_LETTER | _DIGIT)[33:127]
#: Marks that end words in plain prose.
_SYMBOL[[ord(c) for c in ".,;:'\"()?-"]] = False


def _logit(part: np.ndarray, whole: np.ndarray) -> np.ndarray:
    """Log odds of a share, with half a count added to either side."""
    return np.log((part + 0.5) / (np.maximum(whole - part, 0) + 0.5))


def statistics(words: Words) -> np.ndarray:
    """One row of transformed statistics for each document; finite for every text."""
    n = len(words.offsets) - 1
    count = np.diff(words.offsets).astype(float)
    docs, data = words.docs, words.data
    seen = np.array([np.bincount(data[a:b], minlength=256) for a, b in zip(words.bytes[:-1], words.bytes[1:])])
    chars = seen[:, _SPACED].sum(1)

    def by_doc(values: np.ndarray) -> np.ndarray:
        return np.bincount(docs, values, n)

    same = np.zeros(len(docs))
    same[1:] = (words.hashes[1:] == words.hashes[:-1]) & (docs[1:] == docs[:-1])
    # Document in the upper bits, word in the lower: one sort groups equal words.
    keys = np.sort((docs.astype(np.uint64) << np.uint64(44)) | (words.hashes >> np.uint64(20)))
    new = np.flatnonzero(np.append(True, keys[1:] != keys[:-1])[: len(keys)])
    owners = (keys[new] >> np.uint64(44)).astype(np.int64)
    most = np.zeros(n)
    np.maximum.at(most, owners, np.diff(np.append(new, len(keys))))
    return np.stack(
        [
            np.log1p(count),
            np.log1p(chars / np.maximum(count, 1)),
            _logit(seen[:, _UPPER].sum(1), chars),
            _logit(seen[:, _SYMBOL].sum(1), chars),
            _logit(seen[:, _DIGIT].sum(1), chars),
            _logit(seen[:, 128:].sum(1), chars),
            _logit(by_doc(~_LETTER[data[words.starts]]), count),
            _logit(by_doc(_SYMBOL[data[words.ends - 1]]), count),
            _logit(by_doc(same), count),
            _logit(np.bincount(owners, minlength=n), count),
            _logit(most, count),
            np.log1p(count / (seen[:, 10] + 1)),
        ],
        axis=1,
    )


@dataclass
class QuadraticDiscriminant:
    """Two Gaussian classes; `fit` caches what scoring needs of each."""

    means: np.ndarray
    inverses: np.ndarray  # of the Cholesky factors
    constants: np.ndarray  # log prior less half the log determinant
    scale: float  # evidence a statistic carries, 1 if all were independent
    always: float | None = None  # the score of everything, if there was only one class to learn

    @classmethod
    def fit(cls, counts, sums, products, shrinkage: float = 0.05, scale: float = 0.5) -> QuadraticDiscriminant:
        """From each class's row count, sums and sums of products of the statistics."""
        means, inverses, constants = [], [], []
        for n, s, p in zip(counts, sums, products):
            mean = s / max(n, 1)
            cov = p / max(n, 1) - np.outer(mean, mean)
            size = len(mean)
            cov = (1 - shrinkage) * cov + (shrinkage * np.trace(cov) / size + 1e-6) * np.eye(size)
            factor = np.linalg.cholesky(cov)
            means.append(mean)
            inverses.append(np.linalg.inv(factor))
            constants.append(np.log((n + 1) / (sum(counts) + 2)) / scale - np.log(np.diag(factor)).sum())
        return cls(np.array(means), np.array(inverses), np.array(constants), scale)

    def score(self, x: np.ndarray) -> np.ndarray:
        """The posterior of class 1 for each row."""
        if self.always is not None:
            return np.full(len(x), self.always)
        log = [c - 0.5 * (((x - m) @ i.T) ** 2).sum(1) for m, i, c in zip(self.means, self.inverses, self.constants)]
        return 1 / (1 + np.exp(np.clip(self.scale * (log[0] - log[1]), -500, 500)))


def document_statistics(docs: DataFrame, doc_id: str = "doc_id") -> DataFrame:
    """`(doc_id, x)`: each document's statistics."""

    def run(batches):
        for batch in batches:
            for words in split_words(batch.column(1), spaced, False):
                x = statistics(words)
                lists = pa.FixedSizeListArray.from_arrays(pa.array(x.ravel()), x.shape[1])
                yield pa.RecordBatch.from_arrays([batch.column(0).slice(words.first, len(x)), lists.cast(pa.list_(pa.float64()))], ["doc_id", "x"])

    return docs.select(F.col(doc_id).alias("doc_id"), "text").mapInArrow(run, "doc_id long, x array<double>")


def train_quality(docs: DataFrame, labels: DataFrame, doc_id: str = "doc_id", label: str = "quality") -> QuadraticDiscriminant:
    """Fit the discriminant on every labelled document of `docs`.

    `labels` holds a document id and a label of 0 or 1; others are ignored, and
    repeated equal labels of one document count once. With documents of one
    class only, everything scores as that class, and without any as 1.
    """
    known = labels.select(F.col(doc_id).alias("doc_id"), F.col(label).cast("int").alias("y")).where("y in (0, 1)").distinct()
    size = len(STATISTICS)
    pairs = [(i, j) for i in range(size) for j in range(i + 1)]
    x = [F.col("x")[i] for i in range(size)]
    rows = (
        document_statistics(docs, doc_id)
        .join(known, "doc_id")
        .groupBy("y")
        .agg(F.count("*"), F.array(*[F.sum(v) for v in x]), F.array(*[F.sum(x[i] * x[j]) for i, j in pairs]))
        .orderBy("y")
        .collect()  # one row for each of the two labels
    )
    if len(rows) < 2:
        none = np.zeros(0)
        return QuadraticDiscriminant(none, none, none, 1.0, float(rows[0][0]) if rows else 1.0)
    products = np.zeros((2, size, size))
    for p, r in zip(products, rows):
        for (i, j), v in zip(pairs, r[3]):
            p[i, j] = p[j, i] = v
    return QuadraticDiscriminant.fit([r[1] for r in rows], [np.array(r[2]) for r in rows], products)


def score_quality(docs: DataFrame, model: QuadraticDiscriminant, name: str = "quality_score") -> DataFrame:
    """Add the probability of label 1, judged from the whole text alone.

    All columns stay; one called `name` is replaced. Null and empty texts are
    scored like any other: as documents of no words.
    """
    docs = docs.drop(name)
    schema = docs.select("*", F.lit(0.0).alias(name)).schema

    def run(batches):
        for batch in batches:
            parts = [model.score(statistics(w)) for w in split_words(batch.column("text"), spaced, False)]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(np.concatenate(parts) if parts else np.zeros(0))], names=schema.names)

    return docs.mapInArrow(run, schema)
