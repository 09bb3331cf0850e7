"""What signed-in readers do: visits, the next book they open, and recommendations.

A very active reader can hold a large share of the log. Requests are therefore
first reduced per reader and time slot, where the order between slots is what
remains to be settled; no task sorts all of one reader's requests.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quire.functions import is_view, signed_in_user, url_last_segment, utc_date
from quire.operators.catalogue import distinct_book_ids
from quire.operators.graph import related_edges

PAUSE = 1800.0  # seconds without a request that end a visit


def _slot(pause: float) -> Column:
    """Half a pause wide, so that requests in one slot are never a pause apart."""
    return F.floor(F.col("time_stamp") / F.lit(pause / 2))


def visit_parts(logs: DataFrame, pause: float = PAUSE, prefix: str = "B") -> DataFrame:
    """`(user_id, slot, asin, requests, first, last)`: requests per user, time slot and viewed id.

    `asin` is NULL for requests that view no book. Anonymous requests are left out.
    """
    place = F.struct("time_stamp", "seq", "query")
    return (
        logs.withColumn("user_id", signed_in_user("user_id"))
        .where("user_id is not null")
        .groupBy("user_id", _slot(pause).alias("slot"), F.when(is_view("query", prefix), url_last_segment("query")).alias("asin"))
        .agg(F.count("*").alias("requests"), F.min(place).alias("first"), F.max(place).alias("last"))
    )


def site_visits(parts: DataFrame, pause: float = PAUSE) -> DataFrame:
    """Visits: runs of one user's requests with no more than `pause` seconds between them.

    Takes `visit_parts` made with the same pause. Per visit: its number within
    the user's visits, first and last time, requests, distinct books viewed,
    and the first and last address.
    """
    slots = parts.groupBy("user_id", "slot").agg(F.min("first").alias("first"), F.max("last").alias("last"))
    in_order = Window.partitionBy("user_id").orderBy("slot")
    waited = F.col("first.time_stamp") - F.lag("last.time_stamp").over(in_order)
    starts = slots.select("user_id", "slot", F.when(waited <= pause, 0).otherwise(1).alias("starts"))
    numbered = starts.select("user_id", "slot", F.sum("starts").over(in_order).alias("visit"))
    per_book = parts.join(numbered, ["user_id", "slot"]).groupBy("user_id", "visit", "asin").agg(
        F.sum("requests").alias("requests"), F.min("first").alias("first"), F.max("last").alias("last")
    )
    return (
        per_book.groupBy("user_id", "visit")
        .agg(F.min("first").alias("first"), F.max("last").alias("last"), F.sum("requests").alias("requests"), F.count("asin").alias("books"))
        .select(
            "user_id",
            "visit",
            F.col("first.time_stamp").alias("started"),
            F.col("last.time_stamp").alias("ended"),
            "requests",
            "books",
            F.col("first.query").alias("entry_query"),
            F.col("last.query").alias("exit_query"),
        )
    )


def daily_visits(visits: DataFrame) -> DataFrame:
    """Visits and mean requests per visit, by the UTC day on which visits start."""
    return visits.groupBy(utc_date("started").alias("date")).agg(
        F.count("*").alias("visits"), F.avg("requests").alias("mean_requests")
    )


def catalogue_views(logs: DataFrame, books: DataFrame, prefix: str = "B") -> DataFrame:
    """`(user_id, asin, time_stamp, seq)`: signed-in users' views of catalogue books."""
    views = logs.where(is_view("query", prefix)).select(
        signed_in_user("user_id").alias("user_id"), url_last_segment("query").alias("asin"), "time_stamp", "seq"
    )
    return views.where("user_id is not null").join(distinct_book_ids(books), "asin", "left_semi")


def next_viewed_books(views: DataFrame, k: int = 5, pause: float = PAUSE) -> DataFrame:
    """For each book, the `k` books that users most often open next within `pause` seconds.

    Takes `catalogue_views`. Only a user's very next view counts, and not
    where it shows the same book. Ties go to the smaller id.
    """
    place = F.struct("time_stamp", "seq", "asin")
    slotted = views.select("user_id", _slot(pause).alias("slot"), place.alias("view"))
    in_slot = Window.partitionBy("user_id", "slot").orderBy("view")
    inside = slotted.select("view", F.lead("view").over(in_slot).alias("next"))
    # The last view of a slot is followed by the first of the user's next slot.
    slots = slotted.groupBy("user_id", "slot").agg(F.min("view").alias("first"), F.max("view").alias("last"))
    between = slots.select(F.col("last").alias("view"), F.lead("first").over(Window.partitionBy("user_id").orderBy("slot")).alias("next"))
    soon = F.col("next.time_stamp") - F.col("view.time_stamp") <= pause
    steps = inside.unionByName(between).where(soon & (F.col("view.asin") != F.col("next.asin")))
    times = steps.groupBy(F.col("view.asin").alias("asin"), F.col("next.asin").alias("next_asin")).agg(F.count("*").alias("times"))
    return _best(times, "asin", "times", "next_asin", k).select("asin", "rank", "next_asin", "times")


def reader_recommendations(logs: DataFrame, reviews: DataFrame, books: DataFrame, k: int = 5, prefix: str = "B") -> DataFrame:
    """`k` catalogue books for every signed-in reader, from the related lists of books they know.

    A reader knows the books that they viewed or reviewed; each votes once for
    every book in its related lists. Known books are never recommended.
    """
    readers = logs.select(signed_in_user("user_id").alias("user_id")).where("user_id is not null").distinct()
    viewed = catalogue_views(logs, books, prefix).select("user_id", "asin")
    reviewed = reviews.select(F.col("reviewerID").alias("user_id"), "asin").join(readers, "user_id", "left_semi")
    known = viewed.unionByName(reviewed).distinct()
    votes = known.join(related_edges(books), F.col("asin") == F.col("src")).select("user_id", F.col("dst").alias("asin"))
    # Nearly every vote in a task of this join is for a different pair of reader and book, so counting them
    # before the shuffle saves nothing. Known pairs are distinct: each task gets an even share to look up.
    unknown = votes.join(known.hint("shuffle_hash"), ["user_id", "asin"], "left_anti")
    counted = unknown.groupBy("user_id", "asin").agg(F.count("*").alias("votes"))
    return _best(counted, "user_id", "votes", "asin", k).select("user_id", "rank", "asin", "votes")


def _best(rows: DataFrame, key: str, score: str, item: str, k: int) -> DataFrame:
    """The `k` rows of each key with the highest scores, ranked from 1; ties to the smaller item."""
    order = Window.partitionBy(key).orderBy(F.desc(score), item)
    return rows.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
