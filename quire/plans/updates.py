"""Batch-update jobs: they validate a submitted batch and write a new table.

Each job writes the stored rows plus the accepted rows to a fresh folder,
never over its own input, and returns one row per submission with its
outcome. The `*_SQL` constants state the outcomes in plain SQL for the tests.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quire.operators import updates as up
from quire.sources import files
from quire.sources.tables import read_table, work_dir


def review_submission(
    spark: SparkSession, base: str, run_date=None, out_dir: str | None = None
) -> DataFrame:
    """Validate submitted reviews, append the accepted ones, return every outcome.

    `run_date` (default: today in the session time zone) dates the accepted
    reviews.
    """
    out_dir = out_dir or work_dir(spark, "reviews")
    reviews = read_table(spark, base, "reviews")
    # Read once: two jobs use it, and midnight can fall between them.
    day = run_date if run_date is not None else spark.range(1).select(F.current_date()).first()[0]
    result, new_rows = up.review_submission(
        read_table(spark, base, "review_submissions"), reviews, day
    )
    stored = files.materialize(result, f"{out_dir}/outcome")
    reviews.unionByName(new_rows).write.mode("overwrite").parquet(f"{out_dir}/reviews")
    return stored


def account_registration(
    spark: SparkSession, base: str, out_dir: str | None = None
) -> DataFrame:
    """Register submitted accounts and write the new account table."""
    out_dir = out_dir or work_dir(spark, "accounts")
    accounts = read_table(spark, base, "accounts")
    result, new_rows = up.account_registration(
        read_table(spark, base, "registrations"), accounts
    )
    stored = files.materialize(result, f"{out_dir}/outcome")
    accounts.unionByName(new_rows).write.mode("overwrite").parquet(f"{out_dir}/accounts")
    return stored


ACCOUNT_REGISTRATION_SQL = """
WITH r AS (SELECT *, lower(regexp_replace(username, ' +$', '')) AS name FROM registrations),
taken AS (SELECT DISTINCT lower(regexp_replace(username, ' +$', '')) AS name FROM accounts),
e AS (SELECT r.*, CASE WHEN r.name IS NULL OR r.name = '' THEN 'missing_name'
                       WHEN r.password IS NULL THEN 'missing_password'
                       WHEN r.name IN (SELECT name FROM taken) THEN 'name_taken' END AS early FROM r),
f AS (SELECT e.*, CASE WHEN early IS NULL AND seq <> min(CASE WHEN early IS NULL THEN seq END) OVER (PARTITION BY name)
                       THEN 'duplicate_in_batch' ELSE early END AS reason FROM e),
a AS (SELECT seq, row_number() OVER (ORDER BY seq) AS n FROM f WHERE reason IS NULL),
m AS (SELECT max(id) AS base FROM accounts)
SELECT f.seq, f.reason IS NULL AS accepted, f.reason, m.base + a.n AS id, f.username,
       CASE WHEN f.reason IS NULL THEN coalesce(f.isadmin, false) ELSE f.isadmin END AS isadmin
FROM f LEFT JOIN a ON a.seq = f.seq, m
"""


def resolve_accounts(spark: SparkSession, base: str) -> DataFrame:
    """Look up each registration name's account, ignoring case and trailing spaces."""
    return up.resolve_accounts(
        read_table(spark, base, "registrations"), read_table(spark, base, "accounts")
    )


RESOLVE_ACCOUNTS_SQL = """
SELECT r.seq, r.username, a.id IS NOT NULL AS found, a.id, a.isadmin
FROM registrations r LEFT JOIN accounts a
  ON lower(regexp_replace(a.username, ' +$', '')) = lower(regexp_replace(r.username, ' +$', ''))
"""


def book_submission(
    spark: SparkSession, base: str, out_dir: str | None = None
) -> DataFrame:
    """Shape submitted books, insert the new ones, write the new catalogue."""
    out_dir = out_dir or work_dir(spark, "books")
    books = read_table(spark, base, "books")
    result, new_rows = up.book_submission(read_table(spark, base, "book_submissions"), books)
    stored = files.materialize(result, f"{out_dir}/outcome")
    books.unionByName(new_rows).write.mode("overwrite").parquet(f"{out_dir}/books")
    return stored


def load_id_list(spark: SparkSession, base: str, n: int = 1000) -> DataFrame:
    """One row per listed id, the first n of each line."""
    return up.load_id_list(read_table(spark, base, "scrape_lists"), n)


LOAD_ID_LIST_SQL = """
WITH p AS (SELECT line_no, string_split(value, ',') AS parts FROM scrape_lists),
i AS (SELECT line_no, parts, generate_subscripts(parts, 1) AS k FROM p)
SELECT line_no, CAST(k - 1 AS INTEGER) AS pos, parts[k] AS asin FROM i WHERE k - 1 < 1000
"""


def drop_scraped_ids(spark: SparkSession, base: str) -> DataFrame:
    """Queued ids not yet in the bookinfo table."""
    return up.drop_scraped_ids(
        read_table(spark, base, "scrape_lists"), read_table(spark, base, "bookinfo")
    )


DROP_SCRAPED_IDS_SQL = """
WITH p AS (SELECT line_no, string_split(value, ',') AS parts FROM scrape_lists),
i AS (SELECT line_no, parts, generate_subscripts(parts, 1) AS k FROM p)
SELECT line_no, CAST(k - 1 AS INTEGER) AS pos, parts[k] AS asin FROM i
WHERE parts[k] <> '' AND parts[k] NOT IN (SELECT asin FROM bookinfo)
"""


# The run date is today's date, as the job's default.
REVIEW_SUBMISSION_SQL = """
WITH s AS (
  SELECT *, CASE WHEN asin IS NULL OR asin = '' THEN 'missing_asin'
                 WHEN overall IS NULL OR trim(overall) NOT IN ('1', '2', '3', '4', '5') THEN 'bad_rating'
            END AS reason
  FROM review_submissions),
a AS (SELECT seq, row_number() OVER (ORDER BY seq) AS n FROM s WHERE reason IS NULL),
m AS (SELECT coalesce(max(idx), 0) AS base FROM reviews)
SELECT s.seq, s.reason IS NULL AS accepted, s.reason, m.base + a.n AS idx, s.asin,
       CASE WHEN s.reason IS NULL THEN CAST(trim(s.overall) AS INTEGER) END AS overall,
       coalesce(s.reviewerName, 'Guest') AS reviewerName,
       CASE WHEN s.reason IS NULL THEN strftime(current_date, '%m %d, %Y') END AS reviewTime
FROM s LEFT JOIN a ON a.seq = s.seq, m
"""

BOOK_SUBMISSION_SQL = r"""
WITH s AS (
  SELECT *,
         CASE WHEN regexp_matches(trim(price), '^[+-]?((\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?|(?i:nan|inf|infinity))$')
              THEN TRY_CAST(trim(price) AS DOUBLE) END AS p
  FROM book_submissions),
e AS (SELECT s.*, CASE WHEN asin IS NULL OR asin = '' THEN 'missing_asin'
                       WHEN p IS NULL THEN 'bad_price'
                       WHEN asin IN (SELECT asin FROM books) THEN 'exists' END AS early
      FROM s),
f AS (SELECT e.*, CASE WHEN early IS NULL AND seq <> min(CASE WHEN early IS NULL THEN seq END) OVER (PARTITION BY asin)
                       THEN 'duplicate_in_batch' ELSE early END AS reason FROM e)
SELECT seq, reason IS NULL AS accepted, reason, asin, p AS price,
       list_filter(string_split(coalesce(also_bought, ''), ' '), lambda x: x <> '') AS also_bought,
       list_filter(string_split(coalesce(also_viewed, ''), ' '), lambda x: x <> '') AS also_viewed,
       list_filter(string_split(coalesce(buy_after_viewing, ''), ' '), lambda x: x <> '') AS buy_after_viewing,
       list_filter(string_split(coalesce(bought_together, ''), ' '), lambda x: x <> '') AS bought_together,
       [list_filter(string_split(coalesce(category, ''), ' '), lambda x: x <> '')] AS categories
FROM f
"""
