"""Review statistics: lengths, ratings, leaderboards and the price correlation.

Every per-book statistic aggregates reviews by `asin` before any join, so a
best-selling book with a large share of the reviews is reduced by map-side
partial aggregation and never reaches one task as raw rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quire.functions import pearson, review_length, round_half_even


def avg_review_length(reviews: DataFrame) -> DataFrame:
    """Per book: mean review length in space-separated pieces (NULL text is 0)."""
    return reviews.groupBy("asin").agg(
        F.avg(review_length("reviewText")).alias("avg_len")
    )


def priced_books(books: DataFrame) -> DataFrame:
    """`(asin, price)` of every catalogue row with a price; zero is kept."""
    return books.where(F.col("price").isNotNull()).select("asin", "price")


def price_and_review_length(books: DataFrame, reviews: DataFrame) -> DataFrame:
    """Each priced catalogue row paired with its book's mean review length.

    Unpriced or unreviewed books drop out; a repeated catalogue row appears
    twice. Lengths are aggregated first, so the join sees one row per book.
    """
    return priced_books(books).join(avg_review_length(reviews), "asin", "inner")


def price_length_correlation(pairs: DataFrame, decimals: int = 10) -> DataFrame:
    """One row: number of points and Pearson r of price and mean length.

    r is NULL for no points, one point or a constant variable.
    """
    return pairs.agg(
        F.count(F.lit(1)).alias("n_books"),
        F.round(pearson(F.col("price"), F.col("avg_len")), decimals).alias("pearson"),
    )


def correlation_line(result: DataFrame) -> DataFrame:
    """The one-line text report of a correlation result."""
    return result.select(
        F.concat(
            F.lit("Pearson Correlation: "),
            F.coalesce(F.col("pearson").cast("string"), F.lit("NULL")),
        ).alias("value")
    )


def book_rating(reviews: DataFrame) -> DataFrame:
    """Per book: review count and mean rating rounded half-even to two places.

    The count includes NULL ratings; the mean skips them and is NULL when a
    book has no rating.
    """
    return reviews.groupBy("asin").agg(
        F.count(F.lit(1)).alias("review_count"),
        round_half_even(F.avg("overall"), 2).alias("rating"),
    )


def book_rating_stats(reviews: DataFrame) -> DataFrame:
    """Per book: unrounded mean rating and number of distinct reviewers.

    Distinct reviewers are counted in two aggregation steps, first per
    (book, reviewer), so one book with a third of all reviews is spread over
    many tasks before its final count.
    """
    per_reviewer = reviews.groupBy("asin", "reviewerID").agg(
        F.sum("overall").alias("_sum"), F.count("overall").alias("_n")
    )
    return per_reviewer.groupBy("asin").agg(
        F.try_divide(F.sum("_sum"), F.sum("_n")).cast("double").alias("avg_rating"),
        F.count("reviewerID").alias("reviewer_count"),
    )


def leaderboard_stats(reviews: DataFrame) -> DataFrame:
    """`(asin, avg_rating, rate_count)`: mean rounded to four places, distinct reviewers."""
    return book_rating_stats(reviews).select(
        "asin",
        F.round("avg_rating", 4).alias("avg_rating"),
        F.col("reviewer_count").alias("rate_count"),
    )


def most_rated(stats: DataFrame, n: int = 20) -> DataFrame:
    """Top n books by distinct reviewers, ties by asin; ranked 1..n."""
    top = stats.orderBy(F.desc("rate_count"), F.asc("asin")).limit(n)
    return _number(top, [F.desc("rate_count"), F.asc("asin")])


def highest_rated(stats: DataFrame, n: int = 20, min_reviewers: int = 4) -> DataFrame:
    """Top n by mean rating among books with more than `min_reviewers` reviewers."""
    order = [F.desc_nulls_last("avg_rating"), F.asc("asin")]
    top = stats.where(F.col("rate_count") > min_reviewers).orderBy(*order).limit(n)
    return _number(top, order)


def _number(top: DataFrame, order) -> DataFrame:
    # `top` is at most n rows (a TakeOrderedAndProject result), so numbering
    # it in one window partition is bounded.
    from pyspark.sql import Window

    return top.withColumn("rank", F.row_number().over(Window.orderBy(*order)))


def reviews_for_books(reviews: DataFrame, books: DataFrame) -> DataFrame:
    """Displayed fields of every review whose book is in the catalogue."""
    ids = books.select("asin").distinct()
    return reviews.join(ids, "asin", "left_semi").select(
        "asin", "reviewerName", "summary", "overall", "reviewTime", "reviewText"
    )


def account_review_counts(accounts: DataFrame, reviews: DataFrame) -> DataFrame:
    """Per account: stored reviews written under its id, and their mean rating."""
    per_reviewer = reviews.groupBy("reviewerID").agg(
        F.count(F.lit(1)).alias("review_count"),
        F.sum("overall").alias("_sum"),
        F.count("overall").alias("_n"),
    )
    joined = accounts.join(
        per_reviewer,
        F.col("id").cast("string") == F.col("reviewerID"),
        "left",
    )
    return joined.select(
        "id",
        "username",
        F.coalesce("review_count", F.lit(0)).cast("bigint").alias("review_count"),
        F.try_divide(F.col("_sum"), F.col("_n")).cast("double").alias("avg_rating"),
    )


def table_profile(tables: dict[str, DataFrame]) -> DataFrame:
    """One row per column of each table: position, name, Spark SQL type, row count."""
    spark = next(iter(tables.values())).sparkSession
    parts = []
    for name, df in tables.items():
        columns = spark.createDataFrame(
            [
                (name, i + 1, f.name, f.dataType.simpleString())
                for i, f in enumerate(df.schema.fields)
            ],
            "table_name string, position int, column_name string, column_type string",
        )
        count = df.agg(F.count(F.lit(1)).alias("row_count")).select(
            F.lit(name).alias("table_name"), "row_count"
        )
        parts.append(columns.join(F.broadcast(count), "table_name"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def helpful_votes(reviews: DataFrame) -> DataFrame:
    """Reviews with their votes parsed from the `[helpful, total]` text.

    Rows whose text is NULL or not of that form are left out.
    """
    pattern = r"^\[(\d+), (\d+)\]$"
    text = F.col("helpful")
    return reviews.where(text.rlike(pattern)).select(
        "asin",
        "idx",
        "reviewerID",
        F.regexp_extract(text, pattern, 1).cast("bigint").alias("helpful_yes"),
        F.regexp_extract(text, pattern, 2).cast("bigint").alias("helpful_total"),
    )


def most_helpful_reviews(reviews: DataFrame, n: int = 3) -> DataFrame:
    """Per book, the n reviews with the most helpful votes.

    Order: helpful votes, then total votes (both descending), then idx and
    reviewer. The per-book limit runs map-side, so a book holding a large
    share of the reviews sends only n rows per task through the shuffle.
    """
    from pyspark.sql import Window

    w = Window.partitionBy("asin").orderBy(
        F.desc("helpful_yes"),
        F.desc("helpful_total"),
        F.asc("idx"),
        F.asc_nulls_first("reviewerID"),
    )
    return (
        helpful_votes(reviews)
        .withColumn("rank", F.row_number().over(w))
        .where(F.col("rank") <= n)
        .select(
            "asin", F.col("rank").cast("int"), "idx", "reviewerID", "helpful_yes", "helpful_total"
        )
    )


def review_day(review_time: str = "reviewTime"):
    """The review date from its `MM d, yyyy` text (site reviews pad the day); NULL if unreadable."""
    return F.expr(f"try_to_date({review_time}, 'M d, yyyy')")


def reviewer_activity(reviews: DataFrame) -> DataFrame:
    """Per reviewer: reviews written, distinct books, first and last review day.

    Distinct books are counted in two aggregation steps (per reviewer and
    book, then per reviewer), so a very active reviewer is combined map-side.
    Reviews without a reviewer id are left out.
    """
    per_book = (
        reviews.where(F.col("reviewerID").isNotNull())
        .groupBy("reviewerID", "asin")
        .agg(
            F.count(F.lit(1)).alias("_n"),
            F.min(review_day()).alias("_first"),
            F.max(review_day()).alias("_last"),
        )
    )
    return per_book.groupBy("reviewerID").agg(
        F.sum("_n").alias("review_count"),
        F.count(F.lit(1)).alias("distinct_books"),
        F.min("_first").alias("first_review"),
        F.max("_last").alias("last_review"),
    )
