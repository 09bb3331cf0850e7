"""Request-log operators: typed log, views, daily trend, heat map and top lists.

Every log row is one event; retries and the double logging of posted
reviews count as events, as the site recorded them. Days and hours are
UTC, whatever the session's time zone.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quire.functions import (
    admin_flag,
    day_start,
    event_ts,
    is_view,
    recent_cutoff,
    signed_in_user,
    url_last_segment,
    utc_date,
    utc_hour,
    utc_weekday,
)
from quire.functions.variants import as_number, as_text, as_whole_number, member


def typed_log(raw: DataFrame) -> DataFrame:
    """Shape raw request records into the typed log.

    `ts` comes from the float epoch seconds, `date` is its calendar day,
    `user_id` reads the anonymous marker 'None' as NULL, and `is_admin` parses
    the logged admin flag.
    """
    ts = event_ts("time_stamp")
    return raw.select(
        "seq",
        ts.alias("ts"),
        utc_date("time_stamp").alias("date"),
        "query_type",
        "query",
        "response",
        signed_in_user("user_id").alias("user_id"),
        admin_flag("user_type").alias("is_admin"),
    )


def book_views(logs: DataFrame, prefix: str = "B") -> DataFrame:
    """`(seq, asin, user_id)` for every logged request whose URL names a book.

    A view's id is the URL's last segment taken as is; it counts when it
    starts with `prefix`.
    """
    return logs.where(is_view("query", prefix)).select(
        "seq", url_last_segment("query").alias("asin"), "user_id"
    )


def daily_book_views(logs: DataFrame, prefix: str = "B") -> DataFrame:
    """Views per book per day."""
    views = logs.where(is_view("query", prefix)).select(
        utc_date("time_stamp").alias("date"),
        url_last_segment("query").alias("asin"),
    )
    return views.groupBy("date", "asin").agg(F.count(F.lit(1)).alias("views"))


def daily_traffic(logs: DataFrame) -> DataFrame:
    """Events per calendar day over the whole log."""
    return logs.groupBy(utc_date("time_stamp").alias("date")).agg(
        F.count(F.lit(1)).alias("cnt")
    )


def daily_traffic_filled(logs: DataFrame, start, end) -> DataFrame:
    """Events per day for dates start .. end - 1, empty days as 0.

    Days outside the range are dropped before aggregating; no rows when
    end <= start. The date range is generated from a one-row frame, so the
    driver builds no list of days.
    """
    spark = logs.sparkSession
    s, e = F.lit(start).cast("date"), F.lit(end).cast("date")
    days = spark.range(1).select(
        F.explode(
            F.when(e > s, F.sequence(s, F.date_sub(e, 1))).otherwise(
                F.array().cast("array<date>")
            )
        ).alias("date")
    )
    dated = logs.where(
        (F.col("time_stamp") >= day_start(s)) & (F.col("time_stamp") < day_start(e))
    ).select(utc_date("time_stamp").alias("date"))
    counts = dated.groupBy("date").agg(F.count(F.lit(1)).alias("cnt"))
    return days.join(counts, "date", "left").select(
        "date", F.coalesce("cnt", F.lit(0)).cast("bigint").alias("cnt")
    )


def filter_logs(logs: DataFrame, as_of, user: str | None = None) -> DataFrame:
    """Rows at or after midnight of `as_of` minus 8 days, optionally of one user.

    The user is compared as text; anonymous rows ('None' or NULL) match no user.
    """
    out = logs.where(F.col("time_stamp") >= recent_cutoff(as_of)).select(
        "seq", event_ts("time_stamp").alias("ts"), "query", "user_id"
    )
    if user is not None:
        out = out.where(signed_in_user("user_id") == F.lit(user))
    return out


def heatmap_events(logs: DataFrame, recent: bool = False, as_of=None) -> DataFrame:
    """One `(seq, day, hour, value=1)` record per event; day 1 is Monday."""
    if recent:
        if as_of is None:
            raise ValueError("recent heat maps need an as_of date")
        logs = logs.where(F.col("time_stamp") >= recent_cutoff(as_of))
    return logs.select(
        "seq",
        utc_weekday("time_stamp").alias("day"),
        utc_hour("time_stamp").alias("hour"),
        F.lit(1).alias("value"),
    )


def heatmap_grid(events: DataFrame) -> DataFrame:
    """Sum heat-map events onto the full 7 x 24 grid (empty cells are 0)."""
    spark = events.sparkSession
    cells = spark.range(0, 7 * 24).select(
        (F.floor(F.col("id") / 24) + 1).cast("int").alias("day"),
        (F.col("id") % 24).cast("int").alias("hour"),
    )
    sums = events.groupBy("day", "hour").agg(F.sum("value").alias("value"))
    # The grid is 168 rows by construction, so broadcasting it is bounded.
    return F.broadcast(cells).join(sums, ["day", "hour"], "left").select(
        "day", "hour", F.coalesce("value", F.lit(0)).cast("bigint").alias("value")
    )


def heatmap_classes(grid: DataFrame, classes: int = 9, low: int = 8) -> DataFrame:
    """Put each cell into one of `classes` intensity classes.

    With M the largest value and d the sorted list [0, low, M], threshold t_k
    (k = 1 .. classes - 1) interpolates d linearly at position 2k/classes;
    the class is the number of thresholds <= value. Both sides are compared
    times `classes`, in whole numbers. M is a scalar subquery, computed once
    and handed to every task.
    """
    m = grid.agg(F.max("value")).scalar()
    d = [F.lit(0).cast("long"), F.least(F.lit(low), m), F.greatest(F.lit(low), m)]
    reached = F.lit(0)
    for k in range(1, classes):
        i, part = divmod(2 * k, classes)
        threshold = d[i] * (classes - part) + d[min(i + 1, 2)] * part
        reached += F.when(threshold <= F.col("value") * classes, 1).otherwise(0)
    return grid.select("day", "hour", "value", reached.cast("int").alias("class"))


def latest_day(logs: DataFrame):
    """The UTC date of the latest request, as a scalar."""
    return logs.agg(utc_date(F.max("time_stamp"))).scalar()


def typed_export(records: DataFrame) -> DataFrame:
    """Shape exported request records into the typed log with their search and rating details.

    `response` and `user_type` are variants: details count only where the
    response is an object and the member is of the right kind. A rating can also
    be a text that is a plain decimal number; NaN is no rating.
    """
    response, flag = F.col("response"), F.col("user_type")
    rating = member(response, "rating")
    text = as_text(rating)
    stars = F.coalesce(as_number(rating), F.when(text.rlike(r"\A-?[0-9]+(\.[0-9]+)?\z"), text.try_cast("double")))
    truth = F.when(F.schema_of_variant(flag) == "BOOLEAN", F.try_variant_get(flag, "$", "boolean"))
    return records.select(
        "seq",
        "time_stamp",
        utc_date("time_stamp").alias("date"),
        "query_type",
        "query",
        signed_in_user("user_id").alias("user_id"),
        F.coalesce(truth, F.when(as_number(flag) == 1, F.lit(True))).alias("is_admin"),
        as_text(member(response, "search_keyword")).alias("search_keyword"),
        as_whole_number(member(response, "results_length")).alias("results_length"),
        as_text(member(response, "bookNumber")).alias("bookNumber"),
        as_whole_number(member(response, "number_of_reviews")).alias("number_of_reviews"),
        F.when(~F.isnan(stars), stars).alias("rating"),
    )


def view_counts(logs: DataFrame, prefix: str = "B", per_user: bool = False) -> DataFrame:
    """Views per asin (or per user and asin) with the first seq of each, for tie-breaking."""
    views = book_views(logs, prefix)
    keys = ["asin"]
    if per_user:
        views = views.withColumn("user_id", signed_in_user("user_id")).where(
            F.col("user_id").isNotNull()
        )
        keys = ["user_id", "asin"]
    return views.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("views"), F.min("seq").alias("first_seq")
    )


def top_viewed_books(logs: DataFrame, books: DataFrame, k: int = 5, prefix: str = "B") -> DataFrame:
    """The k most-viewed ids (ties to the id seen first) with catalogue details.

    Ids that are not catalogue books are dropped after ranking, so fewer than
    k may remain with their ranks. Details come from the lowest-seq row.
    """
    counts = view_counts(logs, prefix)
    order = [F.desc("views"), F.asc("first_seq")]
    top = counts.orderBy(*order).limit(k)
    # At most k rows: numbering them in one window partition is bounded.
    ranked = top.withColumn("rank", F.row_number().over(Window.orderBy(*order)))
    details = books.groupBy("asin").agg(
        F.min_by(F.struct("title", "price"), F.col("seq")).alias("d")
    )
    return ranked.join(details, "asin", "inner").select(
        F.col("rank").cast("int"), "asin", "views", "d.title", "d.price"
    )


def top_viewed_per_user(logs: DataFrame, k: int = 5, prefix: str = "B") -> DataFrame:
    """Each signed-in user's k most-viewed books, ties to the first view.

    Counts are pre-aggregated per (user, asin) before the ranking window,
    whose per-user limit runs map-side, so a very active user does not load
    one task with raw events.
    """
    counts = view_counts(logs, prefix, per_user=True)
    w = Window.partitionBy("user_id").orderBy(F.desc("views"), F.asc("first_seq"))
    return (
        counts.withColumn("rank", F.row_number().over(w))
        .where(F.col("rank") <= k)
        .select("user_id", F.col("rank").cast("int"), "asin", "views")
    )


def search_keyword_counts(logs: DataFrame) -> DataFrame:
    """Searches per keyword and the mean number of results they returned.

    Search events are rows whose response is a JSON object with a
    `search_keyword` member. The mean takes `results_length` only where it
    is a JSON number, and responses with text after the object don't count.
    """
    # A JSON string where a number belongs parses to NULL for a double field,
    # while the other field of the same record is kept.
    parsed = logs.where(F.contains("response", F.lit("search_keyword"))).select(
        F.from_json("response", "search_keyword string, results_length double", {"allowNonNumericNumbers": "false"}).alias("j"),
        # Text after the object breaks the list that it is put in.
        F.size(F.from_json(F.concat(F.lit("["), "response", F.lit("]")), "array<string>")).alias("objects"),
        F.json_object_keys("response").alias("keys"),
    )
    searches = parsed.where(F.array_contains(F.col("keys"), "search_keyword") & (F.col("objects") == 1)).select(
        F.col("j.search_keyword").alias("keyword"),
        F.col("j.results_length").alias("results"),
    )
    return searches.groupBy("keyword").agg(
        F.count(F.lit(1)).alias("searches"), F.avg("results").alias("avg_results")
    )


def viewed_vs_reviewed(
    books: DataFrame, reviews: DataFrame, logs: DataFrame, prefix: str = "B"
) -> DataFrame:
    """Per catalogue asin: views, review count and mean rating.

    Views and reviews are each aggregated per asin before the joins.
    """
    views = view_counts(logs, prefix).select("asin", "views")
    rated = reviews.groupBy("asin").agg(
        F.count(F.lit(1)).alias("review_count"), F.avg("overall").alias("avg_rating")
    )
    ids = books.select("asin").distinct()
    out = ids.join(views, "asin", "left").join(rated, "asin", "left")
    return out.select(
        "asin",
        F.coalesce("views", F.lit(0)).cast("bigint").alias("views"),
        F.coalesce("review_count", F.lit(0)).cast("bigint").alias("review_count"),
        "avg_rating",
    )


def category_daily_views(
    logs: DataFrame, books: DataFrame, categories: DataFrame, prefix: str = "B"
) -> DataFrame:
    """Views per shelf category per day.

    A view counts for every shelf category its book is filed under. Views
    are first reduced to (date, asin) counts, so a best-selling book's views
    meet the category table as one row per day.
    """
    from quire.operators.catalogue import books_in_category

    per_book = logs.where(is_view("query", prefix)).groupBy(
        utc_date("time_stamp").alias("date"),
        url_last_segment("query").alias("asin"),
    ).agg(F.count(F.lit(1)).alias("views"))
    members = books_in_category(books, categories).select("category", "asin").distinct()
    return (
        per_book.join(members, "asin")
        .groupBy("date", "category")
        .agg(F.sum("views").alias("views"))
    )
