"""Traffic jobs over the stored request log.

The `*_SQL` constants state the same results in plain SQL for the tests.
Event times are float epoch seconds; in SQL they become timestamps through
microseconds, which keeps days and hours in UTC whatever the client's zone.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quire.operators import traffic as tr
from quire.operators import sketches
from quire.sources import files
from quire.sources.tables import read_table, work_dir

# Default dates for the dashboard's trend and the recent-window filters.
DEFAULT_TREND_START = "2024-02-25"
DEFAULT_TREND_END = "2024-05-20"
DEFAULT_AS_OF = "2024-05-31"

_TS_SQL = "make_timestamp(CAST(round(time_stamp * 1000000) AS BIGINT))"


def logs(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "request_logs")


def log_ingest(spark: SparkSession, base: str, out_dir: str | None = None) -> DataFrame:
    """Shape the raw log into the typed log and append it to a date-partitioned table.

    Returns the table read back.
    """
    out_dir = out_dir or work_dir(spark, "log")
    append_log(tr.typed_log(logs(spark, base)), f"{out_dir}/log")
    return read_log_table(spark, f"{out_dir}/log")


def append_log(typed: DataFrame, path: str) -> None:
    """Append typed log rows to a table partitioned by date."""
    typed.write.mode("append").partitionBy("date").parquet(path)


def read_log_table(spark: SparkSession, path: str) -> DataFrame:
    """Read a date-partitioned log table with its columns in log order."""
    t = spark.read.parquet(path)
    return t.select(
        "seq", "ts", "date", "query_type", "query", "response", "user_id", "is_admin"
    )


LOG_INGEST_SQL = f"""
SELECT seq, {_TS_SQL} AS ts, CAST({_TS_SQL} AS DATE) AS date, query_type, query, response,
       CASE WHEN user_id = 'None' THEN NULL ELSE user_id END AS user_id,
       CASE WHEN lower(trim(user_type)) IN ('true', '1') THEN true
            WHEN lower(trim(user_type)) IN ('false', '0') THEN false END AS is_admin
FROM request_logs
"""


def book_views(spark: SparkSession, base: str, prefix: str = "B") -> DataFrame:
    """One row per logged book view."""
    return tr.book_views(logs(spark, base), prefix)


_LAST_SEGMENT_SQL = "regexp_extract(query, '[^/]*$')"

BOOK_VIEWS_SQL = f"""
SELECT seq, {_LAST_SEGMENT_SQL} AS asin, user_id FROM request_logs
WHERE starts_with({_LAST_SEGMENT_SQL}, 'B')
"""


def daily_book_views(spark: SparkSession, base: str, prefix: str = "B") -> DataFrame:
    """Views per book per day."""
    return tr.daily_book_views(logs(spark, base), prefix)


DAILY_BOOK_VIEWS_SQL = f"""
SELECT CAST({_TS_SQL} AS DATE) AS date, {_LAST_SEGMENT_SQL} AS asin, count(*) AS views
FROM request_logs WHERE starts_with({_LAST_SEGMENT_SQL}, 'B') GROUP BY ALL
"""


def daily_traffic(spark: SparkSession, base: str) -> DataFrame:
    """Events per calendar day."""
    return tr.daily_traffic(logs(spark, base))


DAILY_TRAFFIC_SQL = f"""
SELECT CAST({_TS_SQL} AS DATE) AS date, count(*) AS cnt FROM request_logs GROUP BY ALL
"""


def daily_traffic_filled(
    spark: SparkSession, base: str, start=DEFAULT_TREND_START, end=DEFAULT_TREND_END
) -> DataFrame:
    """Events per day from start to end - 1, empty days as 0."""
    return tr.daily_traffic_filled(logs(spark, base), start, end)


DAILY_TRAFFIC_FILLED_SQL = f"""
WITH d AS (SELECT CAST(unnest(generate_series(DATE '{DEFAULT_TREND_START}', DATE '{DEFAULT_TREND_END}' - INTERVAL 1 DAY, INTERVAL 1 DAY)) AS DATE) AS date),
c AS ({DAILY_TRAFFIC_SQL})
SELECT d.date, coalesce(c.cnt, 0) AS cnt FROM d LEFT JOIN c ON c.date = d.date
"""


def filter_logs(
    spark: SparkSession, base: str, as_of=DEFAULT_AS_OF, user: str | None = None
) -> DataFrame:
    """Log rows of the recent window, optionally of one user."""
    return tr.filter_logs(logs(spark, base), as_of, user)


FILTER_LOGS_SQL = f"""
SELECT seq, {_TS_SQL} AS ts, query, user_id FROM request_logs
WHERE {_TS_SQL} >= CAST(DATE '{DEFAULT_AS_OF}' - INTERVAL 8 DAY AS TIMESTAMP)
"""


def heatmap_events(
    spark: SparkSession, base: str, recent: bool = False, as_of=DEFAULT_AS_OF
) -> DataFrame:
    """One weekday-and-hour record per event."""
    return tr.heatmap_events(logs(spark, base), recent, as_of)


HEATMAP_EVENTS_SQL = f"""
SELECT seq, CAST(isodow({_TS_SQL}) AS INTEGER) AS day, CAST(hour({_TS_SQL}) AS INTEGER) AS hour, 1 AS value
FROM request_logs
"""


def top_viewed_books(spark: SparkSession, base: str, k: int = 5) -> DataFrame:
    """The k most-viewed books with catalogue details."""
    return tr.top_viewed_books(logs(spark, base), read_table(spark, base, "books"), k)


TOP_VIEWED_BOOKS_SQL = f"""
WITH v AS ({BOOK_VIEWS_SQL}),
c AS (SELECT asin, count(*) AS views, min(seq) AS first_seq FROM v GROUP BY asin),
r AS (SELECT CAST(row_number() OVER (ORDER BY views DESC, first_seq) AS INTEGER) AS rank, asin, views FROM c),
d AS (SELECT asin, arg_min(title, seq) AS title, arg_min(price, seq) AS price FROM books GROUP BY asin)
SELECT r.rank, r.asin, r.views, d.title, d.price FROM r JOIN d ON r.asin = d.asin WHERE r.rank <= 5
"""


def top_viewed_per_user(spark: SparkSession, base: str, k: int = 5) -> DataFrame:
    """Each signed-in user's k most-viewed books."""
    return tr.top_viewed_per_user(logs(spark, base), k)


TOP_VIEWED_PER_USER_SQL = f"""
WITH v AS ({BOOK_VIEWS_SQL}),
c AS (SELECT user_id, asin, count(*) AS views, min(seq) AS first_seq FROM v
      WHERE user_id IS NOT NULL AND user_id <> 'None' GROUP BY user_id, asin),
r AS (SELECT user_id, CAST(row_number() OVER (PARTITION BY user_id ORDER BY views DESC, first_seq) AS INTEGER) AS rank,
             asin, views FROM c)
SELECT * FROM r WHERE rank <= 5
"""


def dashboard(
    spark: SparkSession,
    base: str,
    start=DEFAULT_TREND_START,
    end=DEFAULT_TREND_END,
    k: int = 5,
    out_dir: str | None = None,
) -> tuple[DataFrame, DataFrame, DataFrame]:
    """The traffic dashboard: classified heat-map grid, daily trend, most-viewed books.

    All three are stored under `out_dir` and returned as read back; the grid
    is also written as a TSV headed day, hour, value.
    """
    out_dir = out_dir or work_dir(spark, "dashboard")
    log = logs(spark, base)
    grid = tr.heatmap_classes(tr.heatmap_grid(tr.heatmap_events(log)))
    stored = files.materialize(grid, f"{out_dir}/grid")
    files.write_heatmap_tsv(stored, f"{out_dir}/heatmap_tsv")
    trend = files.materialize(tr.daily_traffic_filled(log, start, end), f"{out_dir}/trend")
    top = files.materialize(
        tr.top_viewed_books(log, read_table(spark, base, "books"), k), f"{out_dir}/top_viewed"
    )
    return stored, trend, top


def traffic_dashboard(spark: SparkSession, base: str) -> DataFrame:
    """The dashboard's heat-map grid with intensity classes."""
    grid, _trend, _top = dashboard(spark, base)
    return grid


TRAFFIC_DASHBOARD_SQL = f"""
WITH e AS ({HEATMAP_EVENTS_SQL}),
g AS (SELECT d.day, h.hour FROM range(1, 8) d(day), range(0, 24) h(hour)),
s AS (SELECT day, hour, count(*) AS value FROM e GROUP BY day, hour),
c AS (SELECT CAST(g.day AS INTEGER) AS day, CAST(g.hour AS INTEGER) AS hour, coalesce(s.value, 0) AS value
      FROM g LEFT JOIN s ON s.day = g.day AND s.hour = g.hour),
m AS (SELECT list_sort([0.0, 8.0, max(value)::DOUBLE]) AS d FROM c),
t AS (SELECT list_transform(range(1, 9), lambda k: d[CAST(floor(2.0 * k / 9) AS INTEGER) + 1]
        + (d[least(CAST(floor(2.0 * k / 9) AS INTEGER) + 1, 2) + 1] - d[CAST(floor(2.0 * k / 9) AS INTEGER) + 1])
          * (2.0 * k / 9 - floor(2.0 * k / 9))) AS th FROM m)
SELECT c.day, c.hour, c.value, CAST(len(list_filter(t.th, lambda x: x <= c.value)) AS INTEGER) AS class
FROM c, t
"""


def search_keyword_counts(spark: SparkSession, base: str) -> DataFrame:
    """Searches per keyword and their mean result count."""
    return tr.search_keyword_counts(logs(spark, base))


def viewed_vs_reviewed(spark: SparkSession, base: str) -> DataFrame:
    """Per catalogue book: views next to review count and mean rating."""
    return tr.viewed_vs_reviewed(
        read_table(spark, base, "books"), read_table(spark, base, "reviews"), logs(spark, base)
    )


VIEWED_VS_REVIEWED_SQL = f"""
WITH v AS (SELECT asin, count(*) AS views FROM ({BOOK_VIEWS_SQL}) GROUP BY asin),
r AS (SELECT asin, count(*) AS review_count, avg(overall)::DOUBLE AS avg_rating FROM reviews GROUP BY asin),
b AS (SELECT DISTINCT asin FROM books)
SELECT b.asin, coalesce(v.views, 0) AS views, coalesce(r.review_count, 0) AS review_count, r.avg_rating
FROM b LEFT JOIN v ON v.asin = b.asin LEFT JOIN r ON r.asin = b.asin
"""


def approx_top_viewed_books(
    spark: SparkSession, base: str, share: float = 0.001, error: float = 0.0001
) -> DataFrame:
    """Viewed ids above a share of all views, with their counts."""
    return sketches.heavy_hitter_views(logs(spark, base), share, error)


def approx_book_rating_stats(spark: SparkSession, base: str) -> DataFrame:
    """Per book: mean rating and estimated distinct reviewers."""
    return sketches.approx_book_rating_stats(read_table(spark, base, "reviews"))


def approx_most_rated_books(spark: SparkSession, base: str, n: int = 20) -> DataFrame:
    """The n books with the most estimated distinct reviewers."""
    return sketches.approx_most_rated_books(read_table(spark, base, "reviews"), n)



def category_daily_views(spark: SparkSession, base: str) -> DataFrame:
    """Views per shelf category per day, for category trend charts."""
    return tr.category_daily_views(
        logs(spark, base),
        read_table(spark, base, "books"),
        read_table(spark, base, "shelf_categories"),
    )


CATEGORY_DAILY_VIEWS_SQL = f"""
WITH v AS (SELECT CAST({_TS_SQL} AS DATE) AS date, {_LAST_SEGMENT_SQL} AS asin FROM request_logs
           WHERE starts_with({_LAST_SEGMENT_SQL}, 'B')),
m AS (SELECT DISTINCT sc.category, b.asin
      FROM books b, unnest(b.categories) AS p(path), unnest(p.path) AS e(element), shelf_categories sc
      WHERE e.element = sc.category)
SELECT v.date, m.category, count(*) AS views FROM v JOIN m ON m.asin = v.asin GROUP BY v.date, m.category
"""


SEARCH_KEYWORD_COUNTS_SQL = """
WITH s AS (
  SELECT response FROM request_logs
  WHERE json_valid(response) AND json_type(response) = 'OBJECT'
    AND list_contains(json_keys(response), 'search_keyword'))
SELECT json_extract_string(response, '$.search_keyword') AS keyword, count(*) AS searches,
       avg(CASE WHEN json_type(response, '$.results_length') IN ('BIGINT', 'UBIGINT', 'HUGEINT', 'DOUBLE')
                THEN CAST(json_extract(response, '$.results_length') AS DOUBLE) END) AS avg_results
FROM s GROUP BY 1
"""


def recent_traffic_heatmap(spark: SparkSession, base: str, as_of=None, out_dir: str | None = None) -> DataFrame:
    """The heat map of requests since midnight eight days before `as_of`, with intensity classes.

    `as_of` is by default the day of the latest request. The grid is also
    written as a TSV, in place of the one that `out_dir` held.
    """
    out_dir = out_dir or work_dir(spark, "recent-traffic")
    log = logs(spark, base)
    events = tr.heatmap_events(log, recent=True, as_of=tr.latest_day(log) if as_of is None else as_of)
    grid = files.materialize(tr.heatmap_classes(tr.heatmap_grid(events)), f"{out_dir}/grid")
    files.write_heatmap_tsv(grid, f"{out_dir}/heatmap_tsv")
    return grid


RECENT_TRAFFIC_HEATMAP_SQL = f"""
WITH l AS (SELECT {_TS_SQL} AS ts FROM request_logs),
e AS (SELECT isodow(ts) AS day, hour(ts) AS hour FROM l
      WHERE ts >= (SELECT CAST(max(ts) AS DATE) FROM l) - INTERVAL 8 DAY),
s AS (SELECT day, hour, count(*) AS value FROM e GROUP BY ALL),
c AS (SELECT d.day, h.hour, coalesce(s.value, 0) AS value
      FROM range(1, 8) d(day) CROSS JOIN range(0, 24) h(hour) LEFT JOIN s ON s.day = d.day AND s.hour = h.hour),
m AS (SELECT least(8, max(value)) AS low, greatest(8, max(value)) AS high FROM c)
SELECT CAST(day AS INTEGER) AS day, CAST(hour AS INTEGER) AS hour, value,
       CAST(len(list_filter(range(1, 9), lambda k: CASE WHEN k <= 4 THEN 2 * k * low
            ELSE 9 * low + (2 * k - 9) * (high - low) END <= 9 * value)) AS INTEGER) AS class
FROM c, m
"""


def log_export_load(spark: SparkSession, export: str, out_dir: str | None = None) -> DataFrame:
    """Load exported request records into a typed log partitioned by date.

    Appends to the log in `out_dir` and keeps unreadable lines in a table next
    to it. Returns the log.
    """
    out_dir = out_dir or work_dir(spark, "log-export")
    records, unreadable = files.split_malformed(files.read_log_export(spark, export), work_dir(spark, "log-scan"))
    unreadable.write.mode("append").parquet(f"{out_dir}/unreadable")
    typed = tr.typed_export(records)
    append_log(typed, f"{out_dir}/log")
    return spark.read.parquet(f"{out_dir}/log").select(typed.columns)
