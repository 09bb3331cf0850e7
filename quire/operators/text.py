"""Review text analytics: tokens, vocabulary, term counts, IDF and TF-IDF.

The corpus is every review row (repeats included), each given a row id when
it is read, since `idx` is not unique. Tokens are exploded once; counts per
(row, term) are the single large intermediate, and both the vocabulary
totals and the document frequencies come from it. Weights are raw
tf * ln((N + 1) / (df + 1)), without normalisation, as Spark ML's
CountVectorizer followed by IDF computes them.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quire.functions import review_tokens
from quire.operators.ordering import with_row_number
from quire.sources.files import materialize

# Spark ML CountVectorizer's default vocabulary size.
DEFAULT_VOCAB_SIZE = 1 << 18


def with_doc_id(reviews: DataFrame, name: str = "_doc") -> DataFrame:
    """Give every review row its own id.

    Applied directly to a file scan, the id is stable across task retries:
    it depends only on the split and the row's position in it.
    """
    return reviews.withColumn(name, F.monotonically_increasing_id())


def token_rows(reviews: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """One row per review and token with its 0-based position."""
    keep = keep or []
    return reviews.select(
        *keep, F.posexplode(review_tokens("reviewText")).alias("pos", "token")
    ).select(*keep, F.col("pos").cast("int").alias("pos"), "token")


def row_terms(docs: DataFrame, *kept: str) -> DataFrame:
    """`(*kept, term, tf)`: occurrences of each term in each row.

    Equal tokens stand together once a row's tokens are sorted, so each row is
    counted by itself, without a shuffle or a hash table of the whole corpus.
    """
    words = F.col("_words")
    new = F.transform(words, lambda w, i: F.when((i == 0) | (w != F.get(words, i - 1)), i))
    starts = docs.select(*kept, F.sort_array(review_tokens("reviewText")).alias("_words")).withColumn("_starts", F.filter(new, lambda i: i.isNotNull()))
    tf = lambda p, k: F.coalesce(F.get("_starts", k + 1), F.size(words)) - p
    terms = F.transform("_starts", lambda p, k: F.struct(F.get(words, p).alias("term"), tf(p, k).cast("long").alias("tf")))
    return starts.select(*kept, F.inline(terms))


def term_frequencies(docs: DataFrame, *doc_cols: str) -> DataFrame:
    """`(*doc_cols, term, tf)`: occurrences of each term in each document, which may have several rows."""
    return row_terms(docs, *doc_cols).groupBy(*doc_cols, "term").agg(F.sum("tf").alias("tf"))


def term_totals(tf: DataFrame) -> DataFrame:
    """`(term, total_count, df)` from the per-document counts."""
    return tf.groupBy("term").agg(
        F.sum("tf").alias("total_count"), F.count(F.lit(1)).alias("df")
    )


def rank_vocabulary(totals: DataFrame, vocab_size: int = DEFAULT_VOCAB_SIZE) -> DataFrame:
    """Terms ranked by total count descending, ties by term; the first `vocab_size` kept.

    Only terms that can make the cut are ranked: from the histogram of total
    counts (one row per distinct total; k distinct totals need at least
    k(k+1)/2 tokens, so it stays small) the largest total T with at least
    `vocab_size` terms at or above it is found, and terms below T are dropped
    before the range-partitioned global sort. No kept term is lost, since
    every term ranked within the cap has a total of at least T.
    """
    hist = totals.groupBy("total_count").agg(F.count(F.lit(1)).alias("_terms"))
    running = F.sum("_terms").over(
        Window.orderBy(F.desc("total_count")).rowsBetween(Window.unboundedPreceding, 0)
    )
    cutoff = (
        hist.select("total_count", running.alias("_at_or_above"))
        .where(F.col("_at_or_above") >= vocab_size)
        .agg(F.max("total_count"))
        .scalar()
    )
    candidates = totals.where(cutoff.isNull() | (F.col("total_count") >= cutoff))
    ranked = with_row_number(
        candidates, [F.desc("total_count"), F.asc("term")], name="rank"
    )
    return ranked.where(F.col("rank") <= vocab_size).withColumn(
        "rank", F.col("rank").cast("int")
    )


def doc_count(docs: DataFrame) -> DataFrame:
    """One row, one column `n`: the corpus size, empty reviews included."""
    return docs.agg(F.count(F.lit(1)).alias("n"))


def with_idf(vocab: DataFrame, n_docs: DataFrame) -> DataFrame:
    """Add idf = ln((N + 1) / (df + 1)) to a vocabulary with `df`.

    N comes from the one-row `n_docs` as a scalar subquery.
    """
    n = n_docs.select(F.col("n").cast("double")).scalar()
    return vocab.withColumn("idf", F.log((n + 1) / (F.col("df") + 1)))


@dataclass
class TfidfModel:
    """A fitted vocabulary: `(term, rank, total_count, df, idf)` and the corpus size."""

    vocab: DataFrame
    n_docs: DataFrame


@dataclass
class Corpus:
    """Reviews with row ids, without their texts, and their per-row term counts."""

    docs: DataFrame
    tf: DataFrame


def build_corpus(reviews: DataFrame, path: str, *kept: str) -> Corpus:
    """Count every review's terms once and store the counts under `path`.

    Vocabulary, document frequencies and weights all come from the stored
    counts, which carry the `kept` columns of their review.
    """
    docs = with_doc_id(reviews)
    return Corpus(docs=docs.drop("reviewText"), tf=materialize(row_terms(docs, "_doc", *kept), path))


def fit_tfidf(corpus: Corpus, vocab_size: int = DEFAULT_VOCAB_SIZE) -> TfidfModel:
    """Fit vocabulary and IDF on a corpus."""
    vocab = rank_vocabulary(term_totals(corpus.tf), vocab_size)
    n = doc_count(corpus.docs)
    return TfidfModel(vocab=with_idf(vocab, n), n_docs=n)


def score_terms(tf: DataFrame, model: TfidfModel) -> DataFrame:
    """Keep vocabulary terms of per-document counts and add idf and tf * idf.

    The vocabulary is capped, so every task gets a copy. Sending the counts by
    term instead would bring all of a frequent word's to one task.
    """
    v = model.vocab.select("term", "rank", "idf")
    return tf.join(F.broadcast(v), "term").withColumn(
        "tfidf", F.col("tf") * F.col("idf")
    )


def tfidf_strings(docs: DataFrame, scored: DataFrame, doc_col: str = "_doc") -> DataFrame:
    """Per document: 'term:weight' pairs in vocabulary order joined by ', '.

    Weights have six decimals and no exponent. Documents without vocabulary
    terms get ''.
    """
    per_doc = scored.repartition(doc_col).groupBy(doc_col).agg(
        F.array_sort(F.collect_list(F.struct("rank", "term", "tfidf"))).alias("_w")
    )
    text = F.array_join(
        F.transform(
            "_w", lambda s: F.format_string("%s:%.6f", s["term"], s["tfidf"])
        ),
        ", ",
    )
    return docs.join(per_doc, doc_col, "left").withColumn(
        "tfidf", F.coalesce(text, F.lit(""))
    ).drop("_w")


def tfidf_maps(docs: DataFrame, scored: DataFrame, doc_col: str = "_doc") -> DataFrame:
    """Per document: a term-to-weight map (empty when it has no vocabulary term)."""
    per_doc = scored.repartition(doc_col).groupBy(doc_col).agg(
        F.map_from_entries(F.collect_list(F.struct("term", "tfidf"))).alias("_m")
    )
    empty = F.create_map().cast("map<string,double>")
    return docs.join(per_doc, doc_col, "left").withColumn(
        "weights", F.coalesce("_m", empty)
    ).drop("_m")


def score_new_texts(
    texts: DataFrame, model: TfidfModel, key: str = "seq"
) -> DataFrame:
    """`(key, term, tf, tfidf)` for new texts against a fitted vocabulary.

    Terms outside the vocabulary are dropped.
    """
    tf = term_frequencies(texts, key)
    return score_terms(tf, model).select(key, "term", "tf", "tfidf")
