"""Review text jobs: tokens, vocabulary, IDF, TF-IDF and its exports.

The `*_SQL` constants state the simpler results in plain SQL for the tests.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quire.operators import text as tx
from quire.sources import files
from quire.sources.tables import read_table, work_dir


def _reviews(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "reviews")


def _corpus(spark: SparkSession, base: str, *columns: str, kept: tuple[str, ...] = ()) -> tx.Corpus:
    """Term counts of the stored reviews, counted once for all that a job derives from them."""
    reviews = _reviews(spark, base).select("reviewText", *columns, *kept)
    return tx.build_corpus(reviews, f"{work_dir(spark, 'terms')}/counts", *kept)


def review_tokens(spark: SparkSession, base: str) -> DataFrame:
    """One row per review and token, with its position."""
    return tx.token_rows(_reviews(spark, base), keep=["idx", "asin"])


def vocabulary(
    spark: SparkSession, base: str, vocab_size: int = tx.DEFAULT_VOCAB_SIZE
) -> DataFrame:
    """Review terms ranked by total count, capped."""
    corpus = _corpus(spark, base)
    return tx.rank_vocabulary(tx.term_totals(corpus.tf), vocab_size).select(
        "term", "rank", "total_count"
    )


def term_counts(
    spark: SparkSession, base: str, vocab_size: int = tx.DEFAULT_VOCAB_SIZE
) -> DataFrame:
    """Raw count of each vocabulary term in each review row."""
    corpus = _corpus(spark, base, kept=("idx",))
    model = tx.fit_tfidf(corpus, vocab_size)
    return tx.score_terms(corpus.tf, model).select("idx", "term", "tf")


def term_idf(
    spark: SparkSession, base: str, vocab_size: int = tx.DEFAULT_VOCAB_SIZE
) -> DataFrame:
    """Document frequency and IDF of every vocabulary term."""
    corpus = _corpus(spark, base)
    return tx.fit_tfidf(corpus, vocab_size).vocab.select("term", "df", "idf")


def review_tfidf(
    spark: SparkSession, base: str, vocab_size: int = tx.DEFAULT_VOCAB_SIZE
) -> DataFrame:
    """Unnormalised TF-IDF weight of each vocabulary term in each review row."""
    corpus = _corpus(spark, base, kept=("idx",))
    scored = tx.score_terms(corpus.tf, tx.fit_tfidf(corpus, vocab_size))
    return scored.select("idx", "term", "tf", "idf", "tfidf")


def tfidf_map_by_review(
    spark: SparkSession, base: str, vocab_size: int = tx.DEFAULT_VOCAB_SIZE
) -> DataFrame:
    """One row per review with its term-to-weight map."""
    corpus = _corpus(spark, base, "idx", "asin", "reviewerID")
    scored = tx.score_terms(corpus.tf, tx.fit_tfidf(corpus, vocab_size))
    return tx.tfidf_maps(corpus.docs, scored).select("idx", "asin", "reviewerID", "weights")


def tfidf_export(
    spark: SparkSession,
    base: str,
    vocab_size: int = tx.DEFAULT_VOCAB_SIZE,
) -> DataFrame:
    """Per review row: reviewer, book, date and the 'term:weight, ...' string."""
    corpus = _corpus(spark, base, "reviewerID", "asin", "reviewTime")
    scored = tx.score_terms(corpus.tf, tx.fit_tfidf(corpus, vocab_size))
    return tx.tfidf_strings(corpus.docs, scored).select(
        "reviewerID", "asin", "reviewTime", "tfidf"
    )


def review_tfidf_export(
    spark: SparkSession, base: str, out_dir: str | None = None
) -> DataFrame:
    """Score all reviews and export one weight string per review as headerless CSV.

    Returns the exported rows read back from the CSV.
    """
    out_dir = out_dir or work_dir(spark, "tfidf")
    path = f"{out_dir}/tfidf_csv"
    files.export_tfidf_csv(tfidf_export(spark, base), path)
    return (
        spark.read.schema("reviewerID string, asin string, reviewTime string, tfidf string")
        .options(escape='"', quote='"', multiLine=True)
        .csv(path)
        .withColumn("tfidf", F.coalesce("tfidf", F.lit("")))
    )


def tfidf_score_submissions(
    spark: SparkSession, base: str, vocab_size: int = tx.DEFAULT_VOCAB_SIZE
) -> DataFrame:
    """Score submitted review texts with the vocabulary and IDF of the stored reviews."""
    corpus = _corpus(spark, base)
    model = tx.fit_tfidf(corpus, vocab_size)
    subs = read_table(spark, base, "review_submissions").select("seq", "reviewText")
    return tx.score_new_texts(subs, model, key="seq")


# Tokenisation in SQL: lower-case, no tokens for all-whitespace text,
# otherwise trailing whitespace cut and a split at each separator.
_TOKENS_SQL = r"""
CASE WHEN regexp_matches(lower(coalesce(reviewText, '')), '^[ \t\n\x0B\f\r]+$') THEN []::VARCHAR[]
     ELSE regexp_split_to_array(regexp_replace(lower(coalesce(reviewText, '')), '[ \t\n\x0B\f\r]+$', ''), '[ \t\n\x0B\f\r]')
END
"""

TERM_IDF_SQL = f"""
WITH d AS (SELECT row_number() OVER () AS doc, {_TOKENS_SQL} AS toks FROM reviews),
t AS (SELECT doc, unnest(toks) AS term FROM d),
tf AS (SELECT doc, term, count(*) AS tf FROM t GROUP BY doc, term),
s AS (SELECT term, sum(tf) AS total, count(*) AS df FROM tf GROUP BY term),
v AS (SELECT term, df, row_number() OVER (ORDER BY total DESC, term) AS rank FROM s),
n AS (SELECT count(*) AS n FROM reviews)
SELECT term, df, ln((n + 1.0) / (df + 1.0)) AS idf FROM v, n WHERE rank <= 262144
"""

VOCABULARY_SQL = f"""
WITH d AS (SELECT row_number() OVER () AS doc, {_TOKENS_SQL} AS toks FROM reviews),
t AS (SELECT unnest(toks) AS term FROM d),
s AS (SELECT term, count(*) AS total_count FROM t GROUP BY term),
v AS (SELECT term, CAST(row_number() OVER (ORDER BY total_count DESC, term) AS INTEGER) AS rank, total_count FROM s)
SELECT * FROM v WHERE rank <= 262144
"""


def review_rating_from_text(spark: SparkSession, base: str) -> DataFrame:
    """Star ratings predicted for submitted reviews by a model fitted on stored reviews.

    Returns `(seq, asin, predicted_rating, confidence)` for every submission.
    """
    from quire.operators import rating_model

    model = rating_model.fit_rating_model(_reviews(spark, base))
    subs = read_table(spark, base, "review_submissions")
    return rating_model.predict_ratings(model, subs, keep=["seq", "asin"])


REVIEW_TOKENS_SQL = f"""
WITH d AS (SELECT idx, asin, {_TOKENS_SQL} AS toks FROM reviews)
SELECT idx, asin, CAST(generate_subscripts(toks, 1) - 1 AS INTEGER) AS pos, unnest(toks) AS token FROM d
"""

_SCORED_SQL = f"""
WITH d AS (SELECT row_number() OVER () AS doc, idx, {_TOKENS_SQL} AS toks FROM reviews),
t AS (SELECT doc, idx, unnest(toks) AS term FROM d),
tf AS (SELECT doc, idx, term, count(*) AS tf FROM t GROUP BY doc, idx, term),
s AS (SELECT term, sum(tf) AS total, count(*) AS df FROM tf GROUP BY term),
v AS (SELECT term, df, row_number() OVER (ORDER BY total DESC, term) AS rank FROM s),
n AS (SELECT count(*) AS n FROM reviews),
scored AS (SELECT tf.idx, tf.term, tf.tf, ln((n.n + 1.0) / (v.df + 1.0)) AS idf
           FROM tf JOIN v ON v.term = tf.term, n WHERE v.rank <= 262144)
"""

TERM_COUNTS_SQL = _SCORED_SQL + "SELECT idx, term, tf FROM scored"

REVIEW_TFIDF_SQL = _SCORED_SQL + "SELECT idx, term, tf, idf, tf * idf AS tfidf FROM scored"

TFIDF_SCORE_SUBMISSIONS_SQL = f"""
WITH d AS (SELECT row_number() OVER () AS doc, {_TOKENS_SQL} AS toks FROM reviews),
t AS (SELECT doc, unnest(toks) AS term FROM d),
tf AS (SELECT doc, term, count(*) AS tf FROM t GROUP BY doc, term),
s AS (SELECT term, sum(tf) AS total, count(*) AS df FROM tf GROUP BY term),
v AS (SELECT term, df, row_number() OVER (ORDER BY total DESC, term) AS rank FROM s),
n AS (SELECT count(*) AS n FROM reviews),
sub AS (SELECT seq, {_TOKENS_SQL} AS toks FROM review_submissions),
st AS (SELECT seq, unnest(toks) AS term FROM sub),
stf AS (SELECT seq, term, count(*) AS tf FROM st GROUP BY seq, term)
SELECT stf.seq, stf.term, stf.tf, stf.tf * ln((n.n + 1.0) / (v.df + 1.0)) AS tfidf
FROM stf JOIN v ON v.term = stf.term, n WHERE v.rank <= 262144
"""

TFIDF_MAP_BY_REVIEW_SQL = f"""
WITH d AS (SELECT row_number() OVER () AS doc, idx, asin, reviewerID, {_TOKENS_SQL} AS toks FROM reviews),
t AS (SELECT doc, unnest(toks) AS term FROM d),
tf AS (SELECT doc, term, count(*) AS tf FROM t GROUP BY doc, term),
s AS (SELECT term, sum(tf) AS total, count(*) AS df FROM tf GROUP BY term),
v AS (SELECT term, df, row_number() OVER (ORDER BY total DESC, term) AS rank FROM s),
n AS (SELECT count(*) AS n FROM reviews),
w AS (SELECT tf.doc, map_from_entries(list(struct_pack(k := tf.term, v := tf.tf * ln((n.n + 1.0) / (v.df + 1.0))))) AS m
      FROM tf JOIN v ON v.term = tf.term, n WHERE v.rank <= 262144 GROUP BY tf.doc)
SELECT d.idx, d.asin, d.reviewerID, coalesce(w.m, MAP {{}}::MAP(VARCHAR, DOUBLE)) AS weights
FROM d LEFT JOIN w ON w.doc = d.doc
"""
