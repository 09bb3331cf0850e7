"""Catalogue jobs over a folder of stored tables.

The `*_SQL` constants state the same results in plain SQL for the tests.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quire.operators import catalogue as cat
from quire.sources import files
from quire.sources.tables import read_table, work_dir

BOOK_COLUMNS = ["seq", "asin", "title", "author", "brand", "price"]


def books_by_id(spark: SparkSession, base: str) -> DataFrame:
    """Catalogue rows for every id in the scraped bookinfo table."""
    books = read_table(spark, base, "books")
    ids = read_table(spark, base, "bookinfo")
    return cat.books_by_id(books, ids).select(*BOOK_COLUMNS)


BOOKS_BY_ID_SQL = """
SELECT seq, asin, title, author, brand, price FROM books
WHERE asin IN (SELECT asin FROM bookinfo)
"""

# The keyword a search runs with when none is given.
DEFAULT_KEYWORD = "loved!"


def search_books(spark: SparkSession, base: str, keyword: str = DEFAULT_KEYWORD) -> DataFrame:
    """Keyword search over title, author, brand, asin and categories."""
    return cat.search_books(read_table(spark, base, "books"), keyword).select(
        "seq", "asin", "title"
    )


def search_books_sql(keyword: str = DEFAULT_KEYWORD) -> str:
    kw = cat.strip_punctuation(keyword).lower().replace("'", "''")
    return f"""
SELECT seq, asin, title FROM books
WHERE coalesce(contains(lower(title), '{kw}'), false)
   OR coalesce(contains(lower(author), '{kw}'), false)
   OR coalesce(contains(lower(brand), '{kw}'), false)
   OR coalesce(contains(lower(asin), '{kw}'), false)
   OR coalesce(list_bool_or([coalesce(list_bool_or([coalesce(contains(lower(e), '{kw}'), false) FOR e IN p]), false) FOR p IN categories]), false)
"""


SEARCH_BOOKS_SQL = search_books_sql()


def books_in_category(spark: SparkSession, base: str) -> DataFrame:
    """Catalogue rows filed under each shelf category."""
    return cat.books_in_category(
        read_table(spark, base, "books"), read_table(spark, base, "shelf_categories")
    )


BOOKS_IN_CATEGORY_SQL = """
SELECT DISTINCT sc.category, b.seq, b.asin
FROM books b, unnest(b.categories) AS p(path), unnest(p.path) AS e(element), shelf_categories sc
WHERE e.element = sc.category
"""


def category_badges(spark: SparkSession, base: str) -> DataFrame:
    """One badge per book and category element below the root."""
    return cat.category_badges(read_table(spark, base, "books"))


def category_menu(spark: SparkSession, base: str) -> DataFrame:
    """Each parent category with its sorted children."""
    return cat.category_menu(read_table(spark, base, "books"))


def distinct_book_ids(spark: SparkSession, base: str) -> DataFrame:
    """Distinct catalogue ids."""
    return cat.distinct_book_ids(read_table(spark, base, "books"))


DISTINCT_BOOK_IDS_SQL = "SELECT DISTINCT asin FROM books"


def related_books(spark: SparkSession, base: str) -> DataFrame:
    """Related-id lists resolved into a catalogue edge table."""
    return cat.related_books(read_table(spark, base, "books"))


RELATED_BOOKS_SQL = """
WITH lists AS (
  SELECT asin, 'also_bought' AS relation, related.also_bought AS ids FROM books WHERE related IS NOT NULL
  UNION ALL SELECT asin, 'also_viewed', related.also_viewed FROM books WHERE related IS NOT NULL
  UNION ALL SELECT asin, 'buy_after_viewing', related.buy_after_viewing FROM books WHERE related IS NOT NULL
  UNION ALL SELECT asin, 'bought_together', related.bought_together FROM books WHERE related IS NOT NULL),
e AS (SELECT asin, relation, unnest(ids) AS related_asin FROM lists WHERE ids IS NOT NULL)
SELECT DISTINCT asin, relation, related_asin FROM e
WHERE related_asin IN (SELECT asin FROM books)
"""


def browse_pages(
    spark: SparkSession, base: str, category: str = "all", size: int = 100
) -> DataFrame:
    """The catalogue in seq order, cut into numbered pages."""
    return cat.browse_pages(read_table(spark, base, "books"), category, size)


BROWSE_PAGES_SQL = """
WITH r AS (SELECT seq, asin, row_number() OVER (ORDER BY seq) AS rn FROM books)
SELECT CAST(ceil(rn / 100.0) AS INTEGER) AS page,
       CAST(rn - 100 * (ceil(rn / 100.0) - 1) AS INTEGER) AS position, seq, asin
FROM r
"""


def assign_category_ranks(spark: SparkSession, base: str) -> DataFrame:
    """First ten books of each shelf category, ranked in storage order."""
    return cat.assign_category_ranks(
        read_table(spark, base, "books"), read_table(spark, base, "shelf_categories")
    )


ASSIGN_CATEGORY_RANKS_SQL = f"""
WITH m AS ({BOOKS_IN_CATEGORY_SQL}),
r AS (SELECT category, CAST(row_number() OVER (PARTITION BY category ORDER BY seq) AS INTEGER) AS rank, seq, asin FROM m)
SELECT * FROM r WHERE rank <= 10
"""


def ranked_books(spark: SparkSession, base: str) -> DataFrame:
    """Books with a salesRank map, empty ones included."""
    return cat.ranked_books(read_table(spark, base, "books"))


RANKED_BOOKS_SQL = """
SELECT seq, asin, CAST(cardinality(salesRank) AS INTEGER) AS n_ranks FROM books WHERE salesRank IS NOT NULL
"""


def home_page(
    spark: SparkSession, base: str, out_dir: str | None = None
) -> tuple[DataFrame, DataFrame]:
    """The home page's shelves and its list of ranked books, stored and read back."""
    out_dir = out_dir or work_dir(spark, "home_page")
    books = read_table(spark, base, "books")
    shelves = cat.category_shelves(books, read_table(spark, base, "shelf_categories"))
    return (
        files.materialize(shelves, f"{out_dir}/shelves"),
        files.materialize(cat.ranked_books(books), f"{out_dir}/ranked_books"),
    )


def home_page_shelves(spark: SparkSession, base: str) -> DataFrame:
    """Up to ten books per shelf category whose salesRank names it."""
    shelves, _ranked = home_page(spark, base)
    return shelves


HOME_PAGE_SHELVES_SQL = """
WITH e AS (SELECT b.seq, b.asin, sc.category, b.salesRank[sc.category] AS rank
           FROM books b JOIN shelf_categories sc ON list_contains(map_keys(b.salesRank), sc.category)),
r AS (SELECT category, CAST(row_number() OVER (PARTITION BY category ORDER BY seq) AS INTEGER) AS position, seq, asin, rank FROM e)
SELECT * FROM r WHERE position <= 10
"""


def catalogue_rank_assignment(
    spark: SparkSession, base: str, out_dir: str | None = None
) -> DataFrame:
    """Write shelf-category ranks into salesRank and store the updated catalogue.

    Returns `(seq, asin, salesRank)` for every catalogue row, read back from
    the new table.
    """
    out_dir = out_dir or work_dir(spark, "catalogue")
    books = read_table(spark, base, "books")
    updated = cat.apply_category_ranks(books, read_table(spark, base, "shelf_categories"))
    stored = files.materialize(updated, f"{out_dir}/books")
    return stored.select("seq", "asin", "salesRank")


def book_overview(spark: SparkSession, base: str) -> DataFrame:
    """Per catalogue book: the book page's data."""
    return cat.book_overview(
        read_table(spark, base, "books"), read_table(spark, base, "reviews")
    )


def category_badges_sql() -> str:
    return """
WITH p AS (SELECT seq, asin, generate_subscripts(categories, 1) - 1 AS path_pos, categories FROM books),
q AS (SELECT seq, asin, path_pos, categories[path_pos + 1] AS path FROM p),
e AS (SELECT seq, asin, path_pos, generate_subscripts(path, 1) - 1 AS depth, path FROM q WHERE path IS NOT NULL)
SELECT seq, asin, CAST(path_pos AS INTEGER) AS path_pos, CAST(depth AS INTEGER) AS depth, path[depth + 1] AS badge
FROM e WHERE depth >= 1
"""


CATEGORY_BADGES_SQL = category_badges_sql()

CATEGORY_MENU_SQL = """
WITH p AS (SELECT unnest(categories) AS path FROM books),
i AS (SELECT path, generate_subscripts(path, 1) AS k FROM p WHERE path IS NOT NULL),
pairs AS (SELECT path[k] AS parent, path[k + 1] AS child FROM i WHERE k >= 2 AND k + 1 <= len(path))
SELECT parent, list_sort(list(DISTINCT child)) AS children
FROM pairs WHERE parent IS NOT NULL AND child IS NOT NULL GROUP BY parent
"""


BOOK_OVERVIEW_SQL = """
WITH f AS (SELECT asin, title, price, related FROM (
             SELECT *, row_number() OVER (PARTITION BY asin ORDER BY seq) AS rn FROM books) WHERE rn = 1),
ids AS (SELECT DISTINCT asin FROM books),
r AS (SELECT asin, count(*) AS review_count,
             round_even(avg(overall)::DOUBLE * 100, 0) / 100 AS rating FROM reviews GROUP BY asin),
lists AS (
  SELECT asin, 'also_bought' AS rel, unnest(related.also_bought) AS rid FROM f WHERE related IS NOT NULL
  UNION ALL SELECT asin, 'also_viewed', unnest(related.also_viewed) FROM f WHERE related IS NOT NULL
  UNION ALL SELECT asin, 'buy_after_viewing', unnest(related.buy_after_viewing) FROM f WHERE related IS NOT NULL),
res AS (SELECT l.asin, l.rel, list_sort(list(DISTINCT l.rid)) AS ids
        FROM lists l JOIN ids ON ids.asin = l.rid GROUP BY l.asin, l.rel)
SELECT f.asin, f.title, f.price, coalesce(r.review_count, 0) AS review_count, r.rating,
       coalesce(ab.ids, []::VARCHAR[]) AS also_bought,
       coalesce(av.ids, []::VARCHAR[]) AS also_viewed,
       coalesce(bv.ids, []::VARCHAR[]) AS buy_after_viewing
FROM f LEFT JOIN r ON r.asin = f.asin
LEFT JOIN res ab ON ab.asin = f.asin AND ab.rel = 'also_bought'
LEFT JOIN res av ON av.asin = f.asin AND av.rel = 'also_viewed'
LEFT JOIN res bv ON bv.asin = f.asin AND bv.rel = 'buy_after_viewing'
"""

CATALOGUE_RANK_ASSIGNMENT_SQL = """
WITH m AS (
  SELECT DISTINCT sc.category, sc.pos, b.seq, b.asin
  FROM books b, unnest(b.categories) AS p(path), unnest(p.path) AS e(element), shelf_categories sc
  WHERE e.element = sc.category),
r AS (SELECT category, pos, asin, row_number() OVER (PARTITION BY category ORDER BY seq) AS rank FROM m),
w AS (SELECT asin, arg_max(category, pos * 100 + rank) AS category, arg_max(rank, pos * 100 + rank) AS rank
      FROM r WHERE rank <= 10 GROUP BY asin),
lo AS (SELECT asin, min(seq) AS seq FROM books GROUP BY asin)
SELECT b.seq, b.asin,
       CASE WHEN w.asin IS NOT NULL AND lo.seq = b.seq THEN MAP([w.category], [CAST(w.rank AS BIGINT)])
            ELSE b.salesRank END AS salesRank
FROM books b JOIN lo ON lo.asin = b.asin LEFT JOIN w ON w.asin = b.asin
"""
