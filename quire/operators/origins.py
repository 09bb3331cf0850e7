"""Where readers came from when they posted a review: an as-of join on one user's requests.

The origin is the latest earlier request that isn't for the post's own book. Of
all requests before a post, only two can be that one: the latest, and the
latest for something else. So every user's day is reduced to those two, days
are joined in order, and no task sorts a busy user's whole history.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quire.functions import signed_in_user
from quire.functions.variants import json_value, member

_DAY = 86_400.0


def _book(query: Column | str = "query") -> Column:
    """The id after the first `/book/` of an address; NULL without one."""
    return F.when(F.contains(query, F.lit("/book/")), F.regexp_extract(query, r"/book/([^/?]*)", 1))


def posted_reviews(logs: DataFrame) -> DataFrame:
    """`(seq, user_id, time_stamp, asin)`: each posted review once; retries of a request are one post."""
    comment = F.contains("response", F.lit("user_comment")) & member(json_value("response"), "user_comment").isNotNull()
    posts = logs.where((F.col("query_type") == "POST") & F.contains("query", F.lit("/book/")) & signed_in_user("user_id").isNotNull() & comment)
    once = posts.groupBy(*(c for c in logs.columns if c != "seq")).agg(F.min("seq").alias("seq"))
    return once.select("seq", "user_id", "time_stamp", _book().alias("asin"))


def _last_two(rows: DataFrame, keys: list[str], order: list[str]) -> DataFrame:
    """Adds `one`, the latest request before each row, and `two`, the latest one before it for something else.

    `request` is a row's own request, or NULL where the row only asks.
    """
    until = Window.partitionBy(*keys).orderBy(*order)
    before = until.rowsBetween(Window.unboundedPreceding, -1)
    linked = rows.withColumn("one", F.last("request", ignorenulls=True).over(before))
    other = ~F.col("one.book").eqNullSafe(F.col("request.book"))
    return linked.withColumn("_turn", F.when(F.col("request").isNotNull() & F.col("one").isNotNull() & other, F.col("one"))).withColumn("two", F.last("_turn", ignorenulls=True).over(until)).drop("_turn")


def review_origins(logs: DataFrame) -> DataFrame:
    """`(seq, user_id, asin, origin, origin_seq, origin_query, gap)`: one row for each posted review.

    `origin` is 'book', 'category' or 'search', `gap` the seconds in between.
    Both requests' times decide, not their order of arrival. Without an origin
    its columns are NULL.
    """
    posts = posted_reviews(logs)
    category, search = F.contains("query", F.lit("/bookinfo/")), F.contains("query", F.lit("/search"))
    book = _book()
    # A request that also counts as another kind suits every post; so do those without a book.
    request = F.struct("time_stamp", "seq", "query", F.when(~category & ~search, book).alias("book"))
    requests = logs.where(signed_in_user("user_id").isNotNull() & (book.isNotNull() | category | search))
    requests = requests.join(posts.select("user_id").distinct(), "user_id", "left_semi")
    day = F.floor(F.col("time_stamp") / _DAY).alias("day")
    # Posts go before requests of the same time.
    rows = requests.select("user_id", day, "time_stamp", F.lit(1).alias("kind"), "seq", F.lit(None).cast("string").alias("asin"), request.alias("request")).unionByName(
        posts.select("user_id", day, "time_stamp", F.lit(0).alias("kind"), "seq", "asin"), allowMissingColumns=True
    )
    within = _last_two(rows, ["user_id", "day"], ["time_stamp", "kind", "seq"])
    ends = within.where("kind = 1").groupBy("user_id", "day").agg(F.max_by(F.struct("two", F.col("request").alias("one")), F.struct("time_stamp", "seq")).alias("last"))
    steps = F.array(*(F.struct(F.lit(i).alias("step"), r.alias("request")) for i, r in ((1, F.col("last.two")), (2, F.col("last.one")))))
    asked = posts.select("user_id", day).distinct().select("*", F.lit(0).alias("step"))
    days = ends.select("user_id", "day", F.explode(steps).alias("s")).select("user_id", "day", "s.*").unionByName(asked, allowMissingColumns=True)
    carried = _last_two(days, ["user_id"], ["day", "step"]).where("step = 0").select("user_id", "day", F.col("one").alias("three"), F.col("two").alias("four"))
    found = within.where("kind = 0").join(carried, ["user_id", "day"], "left")
    suits = [F.when(F.col(c).isNotNull() & ~F.col(f"{c}.book").eqNullSafe(F.col("asin")), F.col(c)) for c in ("one", "two", "three", "four")]
    named = found.withColumn("r", F.coalesce(*suits))
    from_book = _book("r.query")
    origin = F.when(from_book.isNotNull() & (from_book != F.col("asin")), "book").when(F.contains("r.query", F.lit("/bookinfo/")), "category").when(F.col("r").isNotNull(), "search")
    return named.select("seq", "user_id", "asin", origin.alias("origin"), F.col("r.seq").alias("origin_seq"), F.col("r.query").alias("origin_query"), (F.col("time_stamp") - F.col("r.time_stamp")).alias("gap"))
