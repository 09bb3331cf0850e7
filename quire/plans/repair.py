"""Jobs that keep the stored tables in step with each other.

The `*_SQL` constants state the same results in plain SQL for the tests.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quire.operators import repair as rp
from quire.sources import files
from quire.sources.tables import read_table, work_dir


def recover_lost_reviews(spark: SparkSession, base: str, out_dir: str | None = None) -> DataFrame:
    """Reviews that the request log holds and the review table lacks.

    Writes a new review table with them, and sets aside those that name no book
    or have no valid rating.
    """
    out_dir = out_dir or work_dir(spark, "lost-reviews")
    logs, reviews, accounts = (read_table(spark, base, t) for t in ("request_logs", "reviews", "accounts"))
    lost = files.materialize(rp.lost_reviews(logs, reviews, accounts), f"{out_dir}/lost")
    recovered = lost.where(rp.recoverable())
    lost.where(~rp.recoverable()).write.mode("overwrite").parquet(f"{out_dir}/set_aside")
    reviews.unionByName(rp.as_review_rows(recovered, reviews)).write.mode("overwrite").parquet(f"{out_dir}/reviews")
    return recovered.select("seq", "asin", "overall", "reviewText", "reviewTime", "reviewerID", "reviewerName")


RECOVER_LOST_REVIEWS_SQL = r"""
WITH p AS (SELECT min(seq) AS seq, time_stamp, query, response, user_id FROM request_logs
           WHERE query_type = 'POST' AND contains(query, '/book/') AND json_valid(response) AND json_type(response) = 'OBJECT'
             AND list_contains(json_keys(response), 'user_comment')
           GROUP BY time_stamp, query_type, query, response, user_id, user_type),
r AS (SELECT seq, regexp_extract(query, '/book/([^/?]*)', 1) AS asin, json_extract_string(response, '$.rating') AS rating,
             json_extract_string(response, '$.user_comment') AS reviewText,
             strftime(make_timestamp(CAST(round(time_stamp * 1000000) AS BIGINT)), '%m %d, %Y') AS reviewTime, user_id AS reviewerID FROM p)
SELECT r.seq, r.asin, CAST(r.rating AS INTEGER) AS overall, r.reviewText, r.reviewTime, r.reviewerID, coalesce(a.username, 'Guest') AS reviewerName
FROM r LEFT JOIN accounts a ON CAST(a.id AS VARCHAR) = r.reviewerID
WHERE r.asin <> '' AND r.rating IN ('1', '2', '3', '4', '5') AND NOT EXISTS (
  SELECT 1 FROM reviews v WHERE v.asin = r.asin AND v.reviewerID IS NOT DISTINCT FROM r.reviewerID
    AND v.reviewText IS NOT DISTINCT FROM r.reviewText AND v.reviewTime = r.reviewTime)
"""


def catalogue_repair(spark: SparkSession, base: str, out_dir: str | None = None) -> DataFrame:
    """One clean record per book, written as a new catalogue; dropped records are set aside."""
    out_dir = out_dir or work_dir(spark, "catalogue-repair")
    books = read_table(spark, base, "books")
    rp.dropped_records(books).write.mode("overwrite").parquet(f"{out_dir}/dropped")
    return files.materialize(rp.repaired_catalogue(books, read_table(spark, base, "bookinfo")), f"{out_dir}/books")


CATALOGUE_REPAIR_SQL = """
WITH k AS (SELECT *, row_number() OVER (PARTITION BY asin ORDER BY seq) AS nth, count(*) OVER (PARTITION BY asin) AS copies FROM books),
i AS (SELECT asin, min(nullif(title, '')) AS title, min(nullif(author, '')) AS author FROM bookinfo GROUP BY asin)
SELECT k.asin, coalesce(nullif(k.title, ''), i.title) AS title, coalesce(nullif(k.author, ''), i.author) AS author,
       k.* EXCLUDE (asin, title, author, nth)
FROM k LEFT JOIN i ON i.asin = k.asin WHERE nth = 1
"""


def store_consistency_check(spark: SparkSession, base: str, out_dir: str | None = None) -> DataFrame:
    """Count what doesn't agree between the stores; writes the failing items of each check."""
    out_dir = out_dir or work_dir(spark, "consistency")
    tables = [read_table(spark, base, t) for t in ("books", "reviews", "accounts", "bookinfo", "request_logs")]
    findings = files.materialize(rp.consistency_findings(*tables), f"{out_dir}/findings")
    failing = findings.where("fails").select("check", "item", F.col("checked").alias("times"))
    failing.write.mode("overwrite").partitionBy("check").parquet(f"{out_dir}/failing")
    return rp.consistency_summary(findings)


STORE_CONSISTENCY_CHECK_SQL = """
WITH b AS (SELECT asin, count(*) AS n FROM books GROUP BY asin),
u AS (SELECT CAST(id AS VARCHAR) AS id FROM accounts),
x AS (SELECT unnest(list_concat(related.also_bought, related.also_viewed, related.buy_after_viewing, related.bought_together)) AS id FROM books)
SELECT 'repeated_book' AS "check", count(*) AS checked, count(*) FILTER (n > 1) AS violations FROM b
UNION ALL SELECT 'unknown_related', count(id), count(id) FILTER (id NOT IN (SELECT asin FROM b)) FROM x
UNION ALL SELECT 'unknown_reviewed_book', count(*), count(*) FILTER (asin NOT IN (SELECT asin FROM b)) FROM reviews
UNION ALL SELECT 'bad_rating', count(*), count(*) FILTER (overall IS NULL OR overall < 1 OR overall > 5) FROM reviews
UNION ALL SELECT 'unknown_reviewer', count(*), count(*) FILTER (reviewerID NOT IN (SELECT id FROM u)) FROM reviews WHERE regexp_full_match(reviewerID, '[0-9]+')
UNION ALL SELECT 'unknown_scraped_book', count(*), count(*) FILTER (asin NOT IN (SELECT asin FROM b)) FROM bookinfo
UNION ALL SELECT 'unknown_log_user', count(*), count(*) FILTER (user_id NOT IN (SELECT id FROM u)) FROM request_logs WHERE user_id <> 'None'
"""
