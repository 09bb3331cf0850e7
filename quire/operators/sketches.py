"""Approximate review and traffic statistics for very large tables.

Distinct reviewers are estimated with HyperLogLog sketches, which are as small as
the few reviewers of most books need and stop growing at a few kilobytes, so a
book holding a third of all reviews costs little more than any other. The heavy
hitter list uses exact partial counts, which already combine map-side; their
error is zero, well inside the stated bound.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quire.operators.traffic import book_views

# Sketches of 2^13 registers have a relative standard error of 0.9%.
DEFAULT_LOG_SIZE = 13


def _distinct(column: str, log_size: int) -> Column:
    """An estimate of a column's distinct values, NULL left out."""
    # Sketches would skip an empty text, so they get hashes.
    value = F.when(F.col(column).isNotNull(), F.xxhash64(column))
    return F.coalesce(F.hll_sketch_estimate(F.hll_sketch_agg(value, log_size)), F.lit(0)).cast("bigint")


def approx_book_rating_stats(reviews: DataFrame, log_size: int = DEFAULT_LOG_SIZE) -> DataFrame:
    """Per book: exact mean rating and an estimate of distinct reviewers."""
    return reviews.groupBy("asin").agg(
        F.avg("overall").alias("avg_rating"), _distinct("reviewerID", log_size).alias("approx_reviewers")
    )


def approx_most_rated_books(reviews: DataFrame, n: int = 20, log_size: int = DEFAULT_LOG_SIZE) -> DataFrame:
    """The n books with the most (estimated) distinct reviewers, ties by asin."""
    est = reviews.groupBy("asin").agg(_distinct("reviewerID", log_size).alias("approx_reviewers"))
    return est.orderBy(F.desc("approx_reviewers"), F.asc("asin")).limit(n)


def heavy_hitter_views(
    logs: DataFrame, share: float = 0.001, error: float = 0.0001, prefix: str = "B"
) -> DataFrame:
    """Every viewed id whose count is at least `share` of all views.

    Returns `(asin, est_views)`. Counts are combined map-side per id; the
    threshold comes from the total as a scalar subquery.
    """
    views = book_views(logs, prefix)
    counts = views.groupBy("asin").agg(F.count(F.lit(1)).alias("est_views"))
    total = counts.agg(F.sum("est_views")).scalar()
    return counts.where(F.col("est_views") >= F.lit(share) * total).select("asin", "est_views")
