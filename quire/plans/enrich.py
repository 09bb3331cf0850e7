"""Scraping and enrichment jobs, and the related-books graph jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from quire.operators import enrich as en
from quire.operators import graph as gr
from quire.operators import history as hist
from quire.operators import updates as up
from quire.sources import files
from quire.sources.tables import read_table, work_dir


def scrape_bookinfo(
    spark: SparkSession, base: str, out_dir: str | None = None
) -> DataFrame:
    """Extract title and author for every listed id from the stored pages.

    Successful rows are appended to a fully quoted bookinfo CSV; the returned
    frame holds every listed id with its status.
    """
    out_dir = out_dir or work_dir(spark, "scrape")
    result = files.materialize(
        en.scrape_bookinfo(
            read_table(spark, base, "scrape_lists"), read_table(spark, base, "book_pages")
        ),
        f"{out_dir}/outcome",
    )
    files.append_bookinfo_csv(result.where(result.status == "ok"), f"{out_dir}/bookinfo_csv")
    return result


def bookinfo_enrichment_job(
    spark: SparkSession,
    bookinfo_csv: str,
    reviews: DataFrame,
    scrape_lists: DataFrame,
    out_dir: str | None = None,
) -> DataFrame:
    """Load the scraped file, clear scraped ids from the queue, enrich every review.

    Writes the remaining queue and the enriched review table; returns the
    enriched reviews read back.
    """
    out_dir = out_dir or work_dir(spark, "enrich")
    bookinfo = files.read_bookinfo_csv(spark, bookinfo_csv)
    up.drop_scraped_ids(scrape_lists, bookinfo).write.mode("overwrite").parquet(
        f"{out_dir}/queue"
    )
    return files.materialize(en.enrich_reviews(reviews, bookinfo), f"{out_dir}/reviews")


def bookinfo_enrichment_tables(spark: SparkSession, base: str) -> DataFrame:
    """Every review with its scraped title and author, from the stored tables."""
    return en.enrich_reviews(read_table(spark, base, "reviews"), read_table(spark, base, "bookinfo"))


BOOKINFO_ENRICHMENT_SQL = """
WITH b AS (SELECT asin, nullif(title, '') AS title, nullif(author, '') AS author FROM bookinfo),
c AS (SELECT asin, title, author,
             row_number() OVER (PARTITION BY asin ORDER BY title ASC NULLS FIRST, author ASC NULLS FIRST) AS rn FROM b)
SELECT r.idx, r.asin, c.title, c.author, r.helpful, r.overall, r.reviewText, r.reviewTime,
       r.reviewerID, r.reviewerName, r.summary, r.unixReviewTime
FROM reviews r LEFT JOIN c ON c.asin = r.asin AND c.rn = 1
"""


def scraped_detail_history(spark: SparkSession, base: str, out_dir: str | None = None) -> DataFrame:
    """Every title and author that a book's pages showed, from when to when, and the views in that time.

    Also writes the periods alone, for joining other events by their time.
    """
    out_dir = out_dir or work_dir(spark, "detail-history")
    periods = files.materialize(hist.detail_history(read_table(spark, base, "book_pages")), f"{out_dir}/periods")
    return hist.views_in_periods(periods, read_table(spark, base, "request_logs"))


def related_book_components(spark: SparkSession, base: str) -> DataFrame:
    """Connected clusters of the related-books graph."""
    return gr.related_book_components(read_table(spark, base, "books"))


def related_books_within_hops(spark: SparkSession, base: str, h: int = 2) -> DataFrame:
    """Catalogue books reachable within h related-book links, with the fewest steps."""
    return gr.within_hops(gr.related_edges(read_table(spark, base, "books")), h)


RELATED_BOOKS_WITHIN_TWO_HOPS_SQL = """
WITH lists AS (
  SELECT asin, related.also_bought AS ids FROM books WHERE related IS NOT NULL
  UNION ALL SELECT asin, related.also_viewed FROM books WHERE related IS NOT NULL
  UNION ALL SELECT asin, related.buy_after_viewing FROM books WHERE related IS NOT NULL
  UNION ALL SELECT asin, related.bought_together FROM books WHERE related IS NOT NULL),
raw AS (SELECT asin AS src, unnest(ids) AS dst FROM lists WHERE ids IS NOT NULL),
e AS (SELECT DISTINCT src, dst FROM raw
      WHERE src <> dst AND dst IN (SELECT asin FROM books)),
steps AS (SELECT src AS asin, dst AS reached_asin, 1 AS hops FROM e
          UNION ALL
          SELECT e1.src, e2.dst, 2 FROM e e1 JOIN e e2 ON e1.dst = e2.src WHERE e1.src <> e2.dst)
SELECT asin, reached_asin, CAST(min(hops) AS INTEGER) AS hops FROM steps GROUP BY asin, reached_asin
"""


# Every node reaches itself and its neighbours' reach; a component is named by
# its smallest reachable asin.
RELATED_BOOK_COMPONENTS_SQL = """
WITH RECURSIVE lists AS (
  SELECT asin, related.also_bought AS ids FROM books WHERE related IS NOT NULL
  UNION ALL SELECT asin, related.also_viewed FROM books WHERE related IS NOT NULL
  UNION ALL SELECT asin, related.buy_after_viewing FROM books WHERE related IS NOT NULL
  UNION ALL SELECT asin, related.bought_together FROM books WHERE related IS NOT NULL),
raw AS (SELECT asin AS src, unnest(ids) AS dst FROM lists WHERE ids IS NOT NULL),
d AS (SELECT DISTINCT src, dst FROM raw WHERE src <> dst AND dst IN (SELECT asin FROM books)),
e AS (SELECT src, dst FROM d UNION SELECT dst, src FROM d),
nodes AS (SELECT DISTINCT asin AS n FROM books),
reach(src, dst) AS (
  SELECT n, n FROM nodes
  UNION
  SELECT r.src, e.dst FROM reach r JOIN e ON e.src = r.dst),
comp AS (SELECT src AS asin, min(dst) AS component FROM reach GROUP BY src)
SELECT asin, component, count(*) OVER (PARTITION BY component) AS size FROM comp
"""


def book_importance(spark: SparkSession, base: str) -> DataFrame:
    """Every book's score by the related-book links that lead to it."""
    return gr.book_importance(read_table(spark, base, "books"))
