"""Review jobs over a folder of stored tables.

Each job takes a SparkSession and the base path of the tables and returns a
DataFrame. The `*_SQL` constants state the same results in plain SQL over
tables of the same names; the tests run them in DuckDB as an independent
check.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quire.operators import catalogue as cat
from quire.operators import reviews as rv
from quire.sources import files
from quire.sources.tables import read_table, work_dir


def avg_review_length(spark: SparkSession, base: str) -> DataFrame:
    """Per book: mean review length in space-separated pieces."""
    return rv.avg_review_length(read_table(spark, base, "reviews"))


AVG_REVIEW_LENGTH_SQL = """
SELECT asin,
       avg(CASE WHEN reviewText IS NULL THEN 0 ELSE len(string_split(reviewText, ' ')) END)::DOUBLE AS avg_len
FROM reviews GROUP BY asin
"""


def price_and_review_length(spark: SparkSession, base: str) -> DataFrame:
    """Each priced catalogue row with its book's mean review length."""
    return rv.price_and_review_length(
        read_table(spark, base, "books"), read_table(spark, base, "reviews")
    )


PRICE_AND_REVIEW_LENGTH_SQL = f"""
WITH lengths AS ({AVG_REVIEW_LENGTH_SQL})
SELECT b.asin, b.price, l.avg_len
FROM books b JOIN lengths l ON b.asin = l.asin
WHERE b.price IS NOT NULL
"""


def price_review_length_correlation_tables(spark: SparkSession, base: str) -> DataFrame:
    """`(n_books, pearson)` straight from the stored tables."""
    pairs = rv.price_and_review_length(
        read_table(spark, base, "books"), read_table(spark, base, "reviews")
    )
    return rv.price_length_correlation(pairs)


PRICE_REVIEW_LENGTH_CORRELATION_SQL = f"""
WITH p AS ({PRICE_AND_REVIEW_LENGTH_SQL}),
s AS (SELECT count(*) AS n, stddev_pop(price) AS sx, stddev_pop(avg_len) AS sy,
             covar_pop(price, avg_len) AS cxy FROM p)
SELECT n AS n_books,
       CASE WHEN n > 1 AND sx * sy > 0 THEN round(cxy / (sx * sy), 10) END AS pearson
FROM s
"""


def price_review_correlation_job(
    spark: SparkSession, books_json: str, reviews_csv: str, out_dir: str | None = None
) -> DataFrame:
    """The correlation job over exported files.

    Reads catalogue records as JSON lines with the declared nested schema
    and the review export as CSV (doubled quotes honoured; records with a
    wrong field count dropped; an empty review kept apart from a missing
    one, since their lengths differ), writes one line 'Pearson Correlation: <r>'
    and returns `(n_books, pearson)`.
    """
    out_dir = out_dir or work_dir(spark, "pearson")
    books = files.read_books_json(spark, books_json)
    scanned = files.scan_reviews_lenient(spark, reviews_csv, keep_empty_strings=True)
    good, _bad = files.split_malformed(scanned, f"{out_dir}/reviews_scan")
    reviews = good.select("asin", "reviewText")
    result = rv.price_length_correlation(rv.price_and_review_length(books, reviews))
    stored = files.materialize(result, f"{out_dir}/result")
    files.write_text_line(spark, rv.correlation_line(stored), f"{out_dir}/line")
    return stored


def book_rating(spark: SparkSession, base: str) -> DataFrame:
    """Per book: review count and mean rating rounded half-even to two places."""
    return rv.book_rating(read_table(spark, base, "reviews"))


BOOK_RATING_SQL = """
SELECT asin, count(*) AS review_count,
       round_even(avg(overall)::DOUBLE * 100, 0) / 100 AS rating
FROM reviews GROUP BY asin
"""


def book_rating_stats(spark: SparkSession, base: str) -> DataFrame:
    """Per book: mean rating and distinct reviewers."""
    return rv.book_rating_stats(read_table(spark, base, "reviews"))


BOOK_RATING_STATS_SQL = """
SELECT asin, avg(overall)::DOUBLE AS avg_rating, count(DISTINCT reviewerID) AS reviewer_count
FROM reviews GROUP BY asin
"""


def reviews_for_books(spark: SparkSession, base: str) -> DataFrame:
    """Displayed fields of every review of a catalogue book."""
    return rv.reviews_for_books(
        read_table(spark, base, "reviews"), read_table(spark, base, "books")
    )


REVIEWS_FOR_BOOKS_SQL = """
SELECT asin, reviewerName, summary, overall, reviewTime, reviewText
FROM reviews r WHERE EXISTS (SELECT 1 FROM books b WHERE b.asin = r.asin)
"""


def account_review_counts(spark: SparkSession, base: str) -> DataFrame:
    """Per account: reviews written and their mean rating."""
    return rv.account_review_counts(
        read_table(spark, base, "accounts"), read_table(spark, base, "reviews")
    )


ACCOUNT_REVIEW_COUNTS_SQL = """
SELECT a.id, a.username, count(r.asin) AS review_count, avg(r.overall)::DOUBLE AS avg_rating
FROM accounts a LEFT JOIN reviews r ON r.reviewerID = CAST(a.id AS VARCHAR)
GROUP BY a.id, a.username
"""


def table_profile(spark: SparkSession, base: str) -> DataFrame:
    """Columns, types and row counts of the review, account and catalogue tables."""
    return rv.table_profile(
        {n: read_table(spark, base, n) for n in ("reviews", "accounts", "books")}
    )


def leaderboards(stats: DataFrame, n: int = 20, min_reviewers: int = 4) -> DataFrame:
    """Both leaderboards of `leaderboard_stats` as one `(board, rank, asin, avg_rating, rate_count)` frame."""
    cols = ["board", "rank", "asin", "avg_rating", "rate_count"]
    most = rv.most_rated(stats, n).withColumn("board", F.lit("most_rated")).select(*cols)
    high = rv.highest_rated(stats, n, min_reviewers).withColumn(
        "board", F.lit("highest_rated")
    ).select(*cols)
    return most.unionByName(high).withColumn("rank", F.col("rank").cast("int"))


def leaderboard_refresh(
    spark: SparkSession, base: str, out_dir: str | None = None
) -> DataFrame:
    """Rebuild the stored most-rated and highest-rated tables and read both back."""
    out_dir = out_dir or work_dir(spark, "leaderboards")
    # Both boards rank the same statistics, which are computed once.
    stats = files.materialize(rv.leaderboard_stats(read_table(spark, base, "reviews")), f"{out_dir}/statistics")
    boards = leaderboards(stats)
    most = files.materialize(
        boards.where(F.col("board") == "most_rated"), f"{out_dir}/most_rated"
    )
    high = files.materialize(
        boards.where(F.col("board") == "highest_rated"), f"{out_dir}/highest_rated"
    )
    return most.unionByName(high)


LEADERBOARD_STATS_SQL = """
SELECT asin, round(avg(overall), 4)::DOUBLE AS avg_rating, count(DISTINCT reviewerID) AS rate_count
FROM reviews GROUP BY asin
"""

LEADERBOARD_REFRESH_SQL = f"""
WITH s AS ({LEADERBOARD_STATS_SQL}),
m AS (SELECT 'most_rated' AS board,
             row_number() OVER (ORDER BY rate_count DESC, asin) AS rank, asin, avg_rating, rate_count
      FROM s),
h AS (SELECT 'highest_rated' AS board,
             row_number() OVER (ORDER BY avg_rating DESC NULLS LAST, asin) AS rank, asin, avg_rating, rate_count
      FROM s WHERE rate_count > 4)
SELECT * FROM m WHERE rank <= 20 UNION ALL SELECT * FROM h WHERE rank <= 20
"""


def category_leaderboard(
    spark: SparkSession, base: str, n: int = 20, min_reviewers: int = 4
) -> DataFrame:
    """Per shelf category: the n best-rated books with more than `min_reviewers` reviewers."""
    from pyspark.sql import Window

    books = read_table(spark, base, "books")
    shelves = read_table(spark, base, "shelf_categories")
    members = cat.books_in_category(books, shelves).select("category", "asin").distinct()
    stats = rv.leaderboard_stats(read_table(spark, base, "reviews")).where(
        (F.col("rate_count") > min_reviewers) & F.col("avg_rating").isNotNull()
    )
    w = Window.partitionBy("category").orderBy(F.desc("avg_rating"), F.asc("asin"))
    return (
        members.join(stats, "asin")
        .withColumn("rank", F.row_number().over(w))
        .where(F.col("rank") <= n)
        .select("category", F.col("rank").cast("int"), "asin", "avg_rating", "rate_count")
    )


CATEGORY_LEADERBOARD_SQL = f"""
WITH s AS ({LEADERBOARD_STATS_SQL}),
members AS (
  SELECT DISTINCT sc.category, b.asin
  FROM books b, unnest(b.categories) AS p(path), unnest(p.path) AS e(element), shelf_categories sc
  WHERE e.element = sc.category),
r AS (SELECT m.category, row_number() OVER (PARTITION BY m.category ORDER BY s.avg_rating DESC, s.asin) AS rank,
             s.asin, s.avg_rating, s.rate_count
      FROM members m JOIN s ON m.asin = s.asin
      WHERE s.rate_count > 4 AND s.avg_rating IS NOT NULL)
SELECT * FROM r WHERE rank <= 20
"""


def most_helpful_reviews(spark: SparkSession, base: str, n: int = 3) -> DataFrame:
    """Per book, the three reviews readers found most helpful."""
    return rv.most_helpful_reviews(read_table(spark, base, "reviews"), n)


MOST_HELPFUL_REVIEWS_SQL = """
WITH v AS (
  SELECT asin, idx, reviewerID,
         CAST(regexp_extract(helpful, '^\\[(\\d+), (\\d+)\\]$', 1) AS BIGINT) AS helpful_yes,
         CAST(regexp_extract(helpful, '^\\[(\\d+), (\\d+)\\]$', 2) AS BIGINT) AS helpful_total
  FROM reviews WHERE regexp_matches(helpful, '^\\[(\\d+), (\\d+)\\]$')),
r AS (SELECT asin, CAST(row_number() OVER (PARTITION BY asin
             ORDER BY helpful_yes DESC, helpful_total DESC, idx, reviewerID NULLS FIRST) AS INTEGER) AS rank,
             idx, reviewerID, helpful_yes, helpful_total FROM v)
SELECT * FROM r WHERE rank <= 3
"""


def reviewer_activity(spark: SparkSession, base: str) -> DataFrame:
    """Per reviewer: reviews, distinct books, first and last review day."""
    return rv.reviewer_activity(read_table(spark, base, "reviews"))


REVIEWER_ACTIVITY_SQL = """
SELECT reviewerID, count(*) AS review_count, count(DISTINCT asin) AS distinct_books,
       min(try_strptime(reviewTime, '%m %d, %Y')::DATE) AS first_review,
       max(try_strptime(reviewTime, '%m %d, %Y')::DATE) AS last_review
FROM reviews WHERE reviewerID IS NOT NULL GROUP BY reviewerID
"""
