"""What stored product pages said about a book over time, and which requests fell into each period."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quire.functions import event_ts
from quire.operators.enrich import extract_title_author


def detail_history(pages: DataFrame) -> DataFrame:
    """`(asin, title, author, valid_from, valid_to)`: periods in which a book's page showed the same details.

    A period starts with the first page that shows its details and ends where
    the next one starts; the last has no end. Pages without a title say nothing
    about a book. Of pages fetched at the same moment, the last title counts.
    """
    # Whole microseconds, since pandas would read timestamps in local time.
    fetched = pages.where("asin is not null and fetched_at is not null").withColumn("at", F.unix_micros("fetched_at"))
    details = extract_title_author(fetched, keep=("asin", "at")).where("title is not null")
    shown = details.groupBy("asin", "at").agg(F.max(F.struct("title", "author")).alias("shown"))
    order = Window.partitionBy("asin").orderBy("at")
    starts = shown.withColumn("before", F.lag("shown").over(order)).where(~F.col("shown").eqNullSafe(F.col("before")))
    return starts.select(
        "asin", "shown.title", "shown.author",
        F.timestamp_micros("at").alias("valid_from"), F.timestamp_micros(F.lead("at").over(order)).alias("valid_to"),
    )


def views_in_periods(history: DataFrame, logs: DataFrame) -> DataFrame:
    """Add `views`, how often the book's page was requested within each period of `history`.

    Views before a book's first period belong to none; posted forms aren't views.
    """
    asin = F.regexp_extract("query", r"/book/([^/?]*)", 1).alias("asin")
    timed = (F.col("query_type") == "GET") & F.col("time_stamp").isNotNull() & ~F.isnan("time_stamp")
    views = logs.where(timed & F.contains("query", F.lit("/book/"))).select(asin, event_ts().alias("at"))
    within = (F.col("at") >= F.col("valid_from")) & (F.col("valid_to").isNull() | (F.col("at") < F.col("valid_to")))
    counts = views.join(history.select("asin", "valid_from", "valid_to"), "asin").where(within).groupBy("asin", "valid_from").agg(F.count("*").alias("views"))
    return history.join(counts, ["asin", "valid_from"], "left").select(*history.columns, F.coalesce("views", F.lit(0)).alias("views"))
