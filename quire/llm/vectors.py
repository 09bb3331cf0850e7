"""Exact top-k search by inner product, term at a time.

A query is a sparse row of weights. Each of its terms scatters weighted
postings of the candidates into a dense array of scores; the best of every
partition are selected and merged. All candidates are scored: nothing is
approximated or skipped.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quire.llm.tables import stored


def whole_weights(vectors: DataFrame, scale: int = 256, vec_id: str = "vec_id", embedding: str = "embedding") -> DataFrame:
    """`(vec_id, weights)`: every component x as floor(scale * x).

    Leaves out vectors that are null or hold a null or non-finite component.
    """
    x = F.col(embedding)
    good = ~F.exists(x, lambda v: v.isNull() | F.isnan(v) | (F.abs(v) == float("inf")))
    return vectors.where(x.isNotNull() & good).select(
        F.col(vec_id).alias("vec_id"), F.transform(x, lambda v: F.floor(v.cast("double") * scale)).alias("weights")
    )


def _matrix(lists: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Rows, terms and weights of the components that aren't 0."""
    lists = pa.concat_arrays([lists]) if lists.offset else lists
    offsets, values = lists.offsets.to_numpy(), lists.flatten().to_numpy(False)
    row = np.repeat(np.arange(len(lists)), np.diff(offsets))
    term = np.arange(len(values)) - np.repeat(offsets[:-1] - offsets[0], np.diff(offsets))
    used = values != 0
    return row[used], term[used], values[used]


class _Postings:
    """Candidates by term: for each term the rows that hold it and their weights."""

    def __init__(self, lists: pa.Array):
        row, term, weight = _matrix(lists)
        order = np.argsort(term, kind="stable")
        bounds = np.searchsorted(term[order], np.arange(term.max() + 2 if len(term) else 1))
        self.size = len(lists)
        self.terms = [(row[order[a:b]], weight[order[a:b]]) for a, b in zip(bounds[:-1], bounds[1:])]

    def scores(self, terms: np.ndarray, weights: np.ndarray) -> np.ndarray:
        out = np.zeros(self.size, np.int64)
        for t, w in zip(terms.tolist(), weights.tolist()):
            if t < len(self.terms):
                rows, values = self.terms[t]
                if len(rows) == self.size:  # every candidate holds the term, in row order
                    out += w * values
                else:
                    out[rows] += w * values
        return out


def _best(scores: np.ndarray, ids: np.ndarray, own: int, k: int) -> np.ndarray:
    """Rows of the k highest scores without the query's own; ids are ascending and break ties."""
    k += 1  # the query's own row may be among them
    if len(scores) <= k:
        rows = np.arange(len(scores))
    else:
        least = np.partition(scores, len(scores) - k)[len(scores) - k]
        above = np.flatnonzero(scores > least)
        rows = np.append(above, np.flatnonzero(scores == least)[: k - len(above)])
    rows = rows[ids[rows] != own]
    return rows[np.lexsort((ids[rows], -scores[rows]))][: k - 1]


def _blocks(vectors: DataFrame, size: int, name: str) -> DataFrame:
    """`({name}_ids, {name}_weights)`: rows of about `size` vectors, stored so that Spark knows their size."""
    vectors = vectors.where("vec_id is not null and weights is not null")
    parts = -(-vectors.count() // size) or 1
    one = vectors.groupBy("vec_id").agg(F.max("weights").alias("weights"))
    lists = [F.collect_list("vec_id").alias(f"{name}_ids"), F.collect_list("weights").alias(f"{name}_weights")]
    return stored(one.groupBy(F.pmod(F.xxhash64("vec_id"), F.lit(parts)).alias("block")).agg(*lists).drop("block"), f"{name}-blocks")


def top_k(queries: DataFrame, candidates: DataFrame, k: int = 5, block: int = 4096) -> DataFrame:
    """`(query_id, rank, vec_id, score)`: each query's k best candidates.

    Both inputs hold `(vec_id, weights)`, weights being whole numbers by term; a
    term that one side lacks counts as 0. A query never finds the row with its
    own id. Ties go to the smaller id, and with fewer than k candidates all are
    returned. An id that is stored several times counts once, with the largest
    of its weight lists; rows without an id take no part.

    Every block of about `block` queries meets every block of candidates in a
    task of its own, so neither side has to fit into one place. Spark copies
    the queries to all executors where they are few.
    """
    pairs = _blocks(candidates, block, "candidate").crossJoin(_blocks(queries, block, "query"))
    found = pairs.select("query_ids", "query_weights", "candidate_ids", "candidate_weights").mapInArrow(_search(k), "query_id long, vec_id long, score long")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def _search(k: int):
    def run(batches):
        for batch in batches:
            for i in range(len(batch)):
                queries, weights, ids, lists = (c.slice(i, 1).flatten() for c in batch.columns)
                row, term, weight = _matrix(weights)
                bounds = np.searchsorted(row, np.arange(len(queries) + 1))
                own = ids.to_numpy()
                order = np.argsort(own)
                own, postings = own[order], _Postings(lists.take(pa.array(order)))
                out = []
                for q, a, b in zip(queries.to_pylist(), bounds[:-1], bounds[1:]):
                    scores = postings.scores(term[a:b], weight[a:b])
                    best = _best(scores, own, q, k)
                    out.append((np.full(len(best), q), own[best], scores[best]))
                yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(x)) for x in zip(*out)], ["query_id", "vec_id", "score"])

    return run
