"""Catalogue operators: lookup, search, category browsing, shelves and ranks.

Books are nested records: `categories` is a list of paths (root first),
`salesRank` maps a category to a rank and `related` holds four id lists.
Storage order is the `seq` column. Every operator keeps to built-in
expressions (`exists`, `posexplode`, higher-order functions), so the nested
values are handled inside generated code without Python.
"""

from __future__ import annotations

import string

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quire.functions import contains_ci
from quire.operators.ordering import with_row_number
from quire.sources.tables import RELATED_LISTS


def books_by_id(books: DataFrame, ids: DataFrame, id_col: str = "asin") -> DataFrame:
    """Every catalogue row whose asin equals one of the ids exactly."""
    wanted = ids.select(F.col(id_col).alias("asin")).where(F.col("asin").isNotNull()).distinct()
    return books.join(wanted, "asin", "left_semi")


def strip_punctuation(keyword: str) -> str:
    """Remove every ASCII punctuation character from a search keyword."""
    return keyword.translate(str.maketrans("", "", string.punctuation))


def search_books(books: DataFrame, keyword: str, strip: bool = True) -> DataFrame:
    """Catalogue rows whose title, author, brand, asin or any category holds the keyword.

    Matching is by substring and ignores case; the description is not
    searched, NULL values never match and an empty keyword matches all rows.
    """
    kw = F.lit(strip_punctuation(keyword) if strip else keyword)
    in_categories = F.coalesce(
        F.exists(
            "categories",
            lambda path: F.coalesce(
                F.exists(path, lambda e: contains_ci(e, kw)), F.lit(False)
            ),
        ),
        F.lit(False),
    )
    hit = (
        contains_ci("title", kw)
        | contains_ci("author", kw)
        | contains_ci("brand", kw)
        | contains_ci("asin", kw)
        | in_categories
    )
    return books.where(hit)


def category_elements(books: DataFrame) -> DataFrame:
    """`(seq, asin, element)` for every non-NULL element of every path, once per row."""
    paths = books.select("seq", "asin", F.explode("categories").alias("path"))
    elems = paths.select("seq", "asin", F.explode("path").alias("element"))
    return elems.where(F.col("element").isNotNull())


def books_in_category(books: DataFrame, categories: DataFrame) -> DataFrame:
    """`(category, seq, asin)`: catalogue rows holding each category at any depth.

    Matching is exact. A row matched by several paths appears once per
    category. `categories` is a table with a `category` column.
    """
    cats = categories.select("category").where(F.col("category").isNotNull()).distinct()
    hits = category_elements(books).join(
        cats, F.col("element") == F.col("category"), "inner"
    )
    return hits.select("category", "seq", "asin").dropDuplicates(["category", "seq"])


def holds_category(category: str):
    """Predicate: some path of `categories` holds `category` exactly."""
    return F.coalesce(
        F.exists(
            "categories",
            lambda path: F.coalesce(F.array_contains(path, F.lit(category)), F.lit(False)),
        ),
        F.lit(False),
    )


def category_badges(books: DataFrame) -> DataFrame:
    """One badge per row, path and element below the root (depth >= 1)."""
    paths = books.select(
        "seq", "asin", F.posexplode("categories").alias("path_pos", "path")
    )
    elems = paths.select(
        "seq", "asin", "path_pos", F.posexplode("path").alias("depth", "badge")
    )
    return elems.where(F.col("depth") >= 1).select(
        "seq",
        "asin",
        F.col("path_pos").cast("int").alias("path_pos"),
        F.col("depth").cast("int").alias("depth"),
        "badge",
    )


def category_menu(books: DataFrame) -> DataFrame:
    """Each parent category with the sorted set of its direct children.

    Pairs come from adjacent path elements below the root; NULL elements
    form no pair. Pairs are made distinct before grouping, so a parent's
    list is bounded by its distinct children, not by the number of books.
    """
    paths = books.select(F.explode("categories").alias("path"))
    # 0-based parent positions 1 .. size - 2; paths under three elements have none.
    positions = F.when(
        F.size("path") >= 3, F.sequence(F.lit(1), F.size("path") - 2)
    ).otherwise(F.array().cast("array<int>"))
    pairs = paths.select(
        F.explode(
            F.transform(
                positions,
                lambda i: F.struct(
                    F.element_at("path", i + 1).alias("parent"),
                    F.element_at("path", i + 2).alias("child"),
                ),
            )
        ).alias("p")
    ).select("p.parent", "p.child")
    pairs = pairs.where(F.col("parent").isNotNull() & F.col("child").isNotNull())
    return (
        pairs.distinct()
        .groupBy("parent")
        .agg(F.array_sort(F.collect_list("child")).alias("children"))
    )


def distinct_book_ids(books: DataFrame) -> DataFrame:
    """The distinct asins of the catalogue."""
    return books.select("asin").distinct()


def related_id_lists(books: DataFrame) -> DataFrame:
    """`(seq, asin, relation, related_asin)` for every id in every related list."""
    lists = F.array(
        *[
            F.struct(F.lit(n).alias("relation"), F.col("related").getField(n).alias("ids"))
            for n in RELATED_LISTS
        ]
    )
    per_list = books.where(F.col("related").isNotNull()).select(
        "seq", "asin", F.explode(lists).alias("r")
    )
    return per_list.select(
        "seq", "asin", "r.relation", F.explode("r.ids").alias("related_asin")
    ).where(F.col("related_asin").isNotNull())


def related_books(books: DataFrame) -> DataFrame:
    """Edge table `(asin, relation, related_asin)` resolved against the catalogue.

    Repeats collapse, unknown ids vanish and self references stay.
    """
    edges = related_id_lists(books).select("asin", "relation", "related_asin").distinct()
    known = distinct_book_ids(books).withColumnRenamed("asin", "related_asin")
    return edges.join(known, "related_asin", "left_semi").select(
        "asin", "relation", "related_asin"
    )


def browse_pages(books: DataFrame, category: str = "all", size: int = 100) -> DataFrame:
    """Number the (optionally category-filtered) catalogue in seq order into pages.

    Row r (from 1) is on page ceil(r / size) at position r - size * (page - 1).
    """
    if size < 1:
        raise ValueError("page size must be at least 1")
    rows = books if category == "all" else books.where(holds_category(category))
    numbered = with_row_number(rows.select("seq", "asin"), ["seq"], name="_r")
    page = F.ceil(F.col("_r") / F.lit(size)).cast("int")
    return numbered.select(
        page.alias("page"),
        (F.col("_r") - F.lit(size) * (page - 1)).cast("int").alias("position"),
        "seq",
        "asin",
    )


def browse_page(books: DataFrame, page: int, category: str = "all", size: int = 100) -> DataFrame:
    """One page of the catalogue, counted from 1."""
    if page < 1:
        raise ValueError("pages are counted from 1")
    rows = books if category == "all" else books.where(holds_category(category))
    return rows.orderBy("seq").offset(size * (page - 1)).limit(size)


def assign_category_ranks(
    books: DataFrame, categories: DataFrame, per_category: int = 10
) -> DataFrame:
    """First `per_category` rows of each category in seq order, ranked from 1.

    The per-category limit is applied map-side (WindowGroupLimit), so a hot
    category sends only a few rows per task through the shuffle.
    """
    hits = books_in_category(books, categories)
    w = Window.partitionBy("category").orderBy("seq")
    ranked = hits.withColumn("rank", F.row_number().over(w)).where(
        F.col("rank") <= per_category
    )
    return ranked.select("category", F.col("rank").cast("int"), "seq", "asin")


def ranked_books(books: DataFrame) -> DataFrame:
    """Rows with a salesRank map, empty maps included, with its entry count."""
    return books.where(F.col("salesRank").isNotNull()).select(
        "seq", "asin", F.size("salesRank").cast("int").alias("n_ranks")
    )


def category_shelves(
    books: DataFrame, categories: DataFrame, per_shelf: int = 10, by_rank: bool = False
) -> DataFrame:
    """Up to `per_shelf` rows per category whose salesRank has that key.

    Rows are in storage order (or by rank when `by_rank`), numbered as
    `position`; `rank` is the map's value for the category.
    """
    entries = books.where(F.col("salesRank").isNotNull()).select(
        "seq", "asin", F.explode("salesRank").alias("category", "rank")
    )
    cats = categories.select("category").distinct()
    shelved = entries.join(cats, "category", "inner")
    order = [F.col("rank").asc_nulls_last(), F.col("seq")] if by_rank else [F.col("seq")]
    w = Window.partitionBy("category").orderBy(*order)
    return (
        shelved.withColumn("position", F.row_number().over(w))
        .where(F.col("position") <= per_shelf)
        .select("category", F.col("position").cast("int"), "seq", "asin", "rank")
    )


def apply_category_ranks(
    books: DataFrame, categories: DataFrame, per_category: int = 10
) -> DataFrame:
    """Write category ranks into salesRank, returning every catalogue row.

    `categories` has `pos` and `category`. A rank goes to the lowest-seq row
    of its asin and replaces the whole map; when a row receives several, the
    later category in `pos` order wins, and within a category the higher rank.
    Rows receiving no rank keep their map as stored.
    """
    ranks = assign_category_ranks(books, categories, per_category).join(
        categories.select("category", "pos"), "category"
    )
    winner = ranks.groupBy("asin").agg(
        F.max_by(
            F.struct("category", "rank"), F.struct("pos", "rank")
        ).alias("w")
    )
    first_row = books.groupBy("asin").agg(F.min("seq").alias("seq"))
    target = first_row.join(winner, "asin").select(
        "seq",
        F.create_map(F.col("w.category"), F.col("w.rank").cast("bigint")).alias("_new"),
    )
    updated = books.join(target, "seq", "left").withColumn(
        "salesRank", F.coalesce("_new", "salesRank")
    )
    return updated.select(*books.columns)


def first_rows(books: DataFrame) -> DataFrame:
    """The lowest-seq catalogue row of each asin."""
    cols = [c for c in books.columns if c != "asin"]
    chosen = books.groupBy("asin").agg(
        F.min_by(F.struct(*cols), F.col("seq")).alias("r")
    )
    return chosen.select("asin", *[F.col("r").getField(c).alias(c) for c in cols])


def book_overview(books: DataFrame, reviews: DataFrame) -> DataFrame:
    """Per distinct asin: the book page's data.

    Title and price come from the lowest-seq row; `review_count` counts its
    reviews, `rating` is their mean rounded half-even to two places; the
    three displayed related lists are resolved to catalogue ids, made
    distinct and sorted. Reviews are reduced per asin and related lists per
    stored row before they meet the catalogue.
    """
    from quire.operators.reviews import book_rating

    chosen = first_rows(books.select("asin", "seq", "title", "price"))
    shown = ("also_bought", "also_viewed", "buy_after_viewing")
    edges = related_id_lists(books.where("asin is not null")).where(F.col("relation").isin(*shown))
    known = distinct_book_ids(books).withColumnRenamed("asin", "related_asin")
    # The join scatters each row's ids over all tasks; partial lists would be longer than the ids themselves.
    found = edges.select("seq", "relation", "related_asin").join(known, "related_asin", "left_semi").repartition("seq")
    resolved = found.groupBy("seq").agg(
        *[
            F.array_sort(
                F.collect_set(F.when(F.col("relation") == r, F.col("related_asin")))
            ).alias(r)
            for r in shown
        ]
    )
    empty = F.array().cast("array<string>")
    out = chosen.join(book_rating(reviews), "asin", "left").join(resolved, "seq", "left")
    return out.select(
        "asin",
        "title",
        "price",
        F.coalesce("review_count", F.lit(0)).cast("bigint").alias("review_count"),
        "rating",
        *[F.coalesce(r, empty).alias(r) for r in shown],
    )
