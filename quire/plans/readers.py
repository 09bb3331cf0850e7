"""Jobs on what signed-in readers do, over the stored request log.

The `*_SQL` constants state the same results in plain SQL for the tests.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from quire.operators import readers as rd
from quire.sources import files
from quire.sources.tables import read_table, work_dir


def site_visits(spark: SparkSession, base: str, pause: float = rd.PAUSE, out_dir: str | None = None) -> DataFrame:
    """Every signed-in user's visits; also writes daily figures of them."""
    out_dir = out_dir or work_dir(spark, "visits")
    parts = files.materialize(rd.visit_parts(read_table(spark, base, "request_logs"), pause), f"{out_dir}/parts")
    visits = files.materialize(rd.site_visits(parts, pause), f"{out_dir}/visits")
    rd.daily_visits(visits).write.mode("overwrite").parquet(f"{out_dir}/daily")
    return visits


def next_viewed_books(spark: SparkSession, base: str, k: int = 5, pause: float = rd.PAUSE) -> DataFrame:
    """For each book, the books that readers most often open next."""
    views = rd.catalogue_views(read_table(spark, base, "request_logs"), read_table(spark, base, "books"))
    return rd.next_viewed_books(views, k, pause)


def reader_recommendations(spark: SparkSession, base: str, k: int = 5) -> DataFrame:
    """Books recommended to every signed-in reader."""
    tables = [read_table(spark, base, t) for t in ("request_logs", "reviews", "books")]
    return rd.reader_recommendations(*tables, k=k)


_SIGNED_IN_SQL = """
SELECT *, regexp_extract(query, '[^/]*$') AS id FROM request_logs WHERE user_id <> 'None'
"""

SITE_VISITS_SQL = f"""
WITH l AS ({_SIGNED_IN_SQL}),
w AS (SELECT *, coalesce(time_stamp - lag(time_stamp) OVER (PARTITION BY user_id ORDER BY time_stamp, seq) <= 1800, false) AS goes_on FROM l),
v AS (SELECT *, sum(CASE WHEN goes_on THEN 0 ELSE 1 END) OVER (PARTITION BY user_id ORDER BY time_stamp, seq) AS visit FROM w)
SELECT user_id, CAST(visit AS BIGINT) AS visit, min(time_stamp) AS started, max(time_stamp) AS ended, count(*) AS requests,
       count(DISTINCT CASE WHEN starts_with(id, 'B') THEN id END) AS books,
       first(query ORDER BY time_stamp, seq) AS entry_query, last(query ORDER BY time_stamp, seq) AS exit_query
FROM v GROUP BY user_id, visit
"""

NEXT_VIEWED_BOOKS_SQL = f"""
WITH l AS (SELECT * FROM ({_SIGNED_IN_SQL}) WHERE starts_with(id, 'B') AND id IN (SELECT asin FROM books)),
n AS (SELECT id AS asin, lead(id) OVER w AS next_asin, lead(time_stamp) OVER w - time_stamp AS waited
      FROM l WINDOW w AS (PARTITION BY user_id ORDER BY time_stamp, seq)),
c AS (SELECT asin, next_asin, count(*) AS times FROM n WHERE asin <> next_asin AND waited <= 1800 GROUP BY ALL),
r AS (SELECT asin, CAST(row_number() OVER (PARTITION BY asin ORDER BY times DESC, next_asin) AS INTEGER) AS rank, next_asin, times FROM c)
SELECT * FROM r WHERE rank <= 5
"""

READER_RECOMMENDATIONS_SQL = f"""
WITH l AS ({_SIGNED_IN_SQL}),
known AS (SELECT user_id, id AS asin FROM l WHERE starts_with(id, 'B') AND id IN (SELECT asin FROM books)
          UNION SELECT reviewerID, asin FROM reviews WHERE reviewerID IN (SELECT user_id FROM l)),
listed AS (SELECT asin, unnest(list_concat(related.also_bought, related.also_viewed, related.buy_after_viewing, related.bought_together)) AS other FROM books),
links AS (SELECT DISTINCT asin, other FROM listed WHERE other IN (SELECT asin FROM books)),
votes AS (SELECT k.user_id, other AS asin, count(*) AS votes FROM known k JOIN links USING (asin) GROUP BY ALL),
r AS (SELECT user_id, CAST(row_number() OVER (PARTITION BY user_id ORDER BY votes DESC, asin) AS INTEGER) AS rank, asin, votes
      FROM votes ANTI JOIN known USING (user_id, asin))
SELECT * FROM r WHERE rank <= 5
"""
