"""Review statistics and catalogue operators on hand-made rows with odd values."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from quire.operators import catalogue as cat
from quire.operators import reviews as rv
from quire.plans import catalogue as catalogue_plans
from quire.plans import reviews as review_plans
from quire.sources.tables import BOOKS_SCHEMA, read_table


def _reviews(spark, rows):
    return spark.createDataFrame(
        rows, "idx long, asin string, overall int, reviewText string, reviewerID string"
    )


def test_two_place_rating_rounds_half_even_on_binary_values(spark):
    # Means 4.125, 1.015 and 1.225 -> 4.12, 1.01 and 1.23; a NULL rating is skipped.
    rows = []
    for asin, ratings in {
        "a": [4, 4, 4, 4, 4, 4, 4, 5],
        "b": [1] * 197 + [4],
        "c": [1, 1, 1, 2] * 10,
        "d": [None],
    }.items():
        rows += [(i, asin, r, "x", f"u{i}") for i, r in enumerate(ratings)]
    got = {r.asin: (r.review_count, r.rating) for r in rv.book_rating(_reviews(spark, rows)).collect()}
    assert got["a"] == (8, 4.12)
    assert got["b"] == (198, 1.02)  # 1.0151... is above the tie
    assert got["c"] == (40, 1.25)
    assert got["d"] == (1, None)
    tie = spark.createDataFrame([(1.015,), (1.225,), (4.125,)], "x double")
    from quire.functions import round_half_even

    assert [r.y for r in tie.select(round_half_even(F.col("x"), 2).alias("y")).collect()] == [
        1.01,
        1.23,
        4.12,
    ]


def test_reviewer_counts_and_boards(spark):
    rows = []
    for n, asin in [(4, "four"), (5, "five"), (6, "six")]:
        rows += [(len(rows) + i, asin, 5, "t", f"r{i}") for i in range(n)]
    rows += [(100 + i, "same", 3, "t", "one") for i in range(5)]
    rows += [(200, "five", 1, "t", None)]
    stats = rv.leaderboard_stats(_reviews(spark, rows))
    got = {r.asin: (r.avg_rating, r.rate_count) for r in stats.collect()}
    assert got["five"] == (round(26 / 6, 4), 5)
    assert got["same"] == (3.0, 1)
    high = [r.asin for r in rv.highest_rated(stats).orderBy("rank").collect()]
    assert high == ["six", "five"]
    most = [(r.asin, r.rank) for r in rv.most_rated(stats, n=2).collect()]
    assert sorted(most, key=lambda x: x[1]) == [("six", 1), ("five", 2)]


def test_pearson_is_null_without_spread(spark):
    schema = "asin string, price double, avg_len double"
    empty = spark.createDataFrame([], schema)
    one = spark.createDataFrame([("a", 1.0, 2.0)], schema)
    flat = spark.createDataFrame([("a", 3.0, 2.0), ("b", 3.0, 5.0)], schema)
    for df, n in [(empty, 0), (one, 1), (flat, 2)]:
        r = rv.price_length_correlation(df).first()
        assert (r.n_books, r.pearson) == (n, None)


def test_pearson_of_hand_made_rows(spark):
    reviews = _reviews(
        spark,
        [
            (0, "B1", 5, "good good book", "u"),
            (1, "B1", 5, "Good  read", "u"),
            (2, "B2", 5, None, "u"),
            (3, "B2", 5, "bad book ", "u"),
            (4, "03", 5, "book", "u"),
            (5, "B4", 5, "good, book", "u"),
        ],
    )
    books = spark.createDataFrame(
        [("B1", 10.0), ("B2", 4.0), ("03", 1.0), ("B4", None), ("B5", 7.0)],
        "asin string, price double",
    )
    pairs = rv.price_and_review_length(books, reviews)
    assert sorted((r.asin, r.price, r.avg_len) for r in pairs.collect()) == [
        ("03", 1.0, 1.0),
        ("B1", 10.0, 3.0),
        ("B2", 4.0, 1.5),
    ]
    assert rv.price_length_correlation(pairs).first().pearson == pytest.approx(0.9958705949, abs=1e-10)


BOOKS = [
    # asin, title, author, brand, categories, salesRank, related, seq
    ("B1", "Love & War", None, "Acme", [["Books", "Romance", "Love"]], {"Romance": 3}, None, 1),
    ("B2", None, "Ann Lovelace", None, None, {}, {"also_bought": ["B1", "B1", "X9", None]}, 2),
    ("B3", "Plain", None, "LOVEly", [None, ["Books"], ["Books", None, "Crime"]], None, {"also_viewed": ["B3"]}, 3),
    ("B4", "Other", "Bo", "Z", [["Store", "love"]], {"Crime": 1, "Romance": 2}, {}, 4),
    ("B1", "Love & War (copy)", None, "Acme", [["Books", "Romance"]], None, None, 5),
]


def _books(spark):
    rows = []
    for asin, title, author, brand, cats, rank, related, seq in BOOKS:
        rel = None
        if related is not None:
            rel = tuple(related.get(k) for k in ("also_bought", "also_viewed", "buy_after_viewing", "bought_together"))
        rows.append((asin, title, author, brand, "About", 1.0, None, cats, rank, rel, seq))
    return spark.createDataFrame(rows, BOOKS_SCHEMA)


def test_search_matches_fields_and_categories(spark):
    books = _books(spark)

    def hits(kw):
        return sorted(r.seq for r in cat.search_books(books, kw).collect())

    assert hits("love") == [1, 2, 3, 4, 5]
    assert hits("LOVE & war") == []  # punctuation is removed from the keyword only
    assert hits("crime") == [3]
    assert hits("!!!") == [1, 2, 3, 4, 5]
    assert hits("about") == []  # the description is not searched


def test_category_membership_badges_and_menu(spark):
    books = _books(spark)
    shelves = spark.createDataFrame([(1, "Romance"), (2, "Crime"), (3, "Books")], "pos int, category string")
    members = {(r.category, r.seq) for r in cat.books_in_category(books, shelves).collect()}
    assert members == {("Romance", 1), ("Romance", 5), ("Crime", 3), ("Books", 1), ("Books", 3), ("Books", 5)}
    badges = sorted((r.seq, r.path_pos, r.depth, r.badge) for r in cat.category_badges(books).collect())
    assert badges == [
        (1, 0, 1, "Romance"), (1, 0, 2, "Love"), (3, 2, 1, None), (3, 2, 2, "Crime"),
        (4, 0, 1, "love"), (5, 0, 1, "Romance"),
    ]
    menu = {r.parent: r.children for r in cat.category_menu(books).collect()}
    assert menu == {"Romance": ["Love"]}


def test_related_edges_and_overview(spark):
    books = _books(spark)
    edges = {tuple(r) for r in cat.related_books(books).collect()}
    assert edges == {("B2", "also_bought", "B1"), ("B3", "also_viewed", "B3")}
    reviews = _reviews(spark, [(1, "B1", 4, "x", "u"), (2, "B1", None, "y", "v"), (3, "B9", 1, "z", "w")])
    ov = {r.asin: r for r in cat.book_overview(books, reviews).collect()}
    assert set(ov) == {"B1", "B2", "B3", "B4"}
    assert (ov["B1"].title, ov["B1"].review_count, ov["B1"].rating) == ("Love & War", 2, 4.0)
    assert (ov["B2"].review_count, ov["B2"].rating, ov["B2"].also_bought) == (0, None, ["B1"])
    assert ov["B3"].also_viewed == ["B3"] and ov["B4"].also_bought == []


def test_ranks_shelves_and_rank_assignment(spark):
    books = _books(spark)
    shelves = spark.createDataFrame([(1, "Romance"), (2, "Crime")], "pos int, category string")
    ranks = sorted(tuple(r) for r in cat.assign_category_ranks(books, shelves, per_category=1).collect())
    assert ranks == [("Crime", 1, 3, "B3"), ("Romance", 1, 1, "B1")]
    ranked = {r.seq: r.n_ranks for r in cat.ranked_books(books).collect()}
    assert ranked == {1: 1, 2: 0, 4: 2}
    shelf = sorted((r.category, r.position, r.seq, r.rank) for r in cat.category_shelves(books, shelves).collect())
    assert shelf == [("Crime", 1, 4, 1), ("Romance", 1, 1, 3), ("Romance", 2, 4, 2)]
    applied = {r.seq: r.salesRank for r in cat.apply_category_ranks(books, shelves).collect()}
    # B1 is ranked 1 (seq 1) and 2 (its copy, seq 5) in one category: the
    # higher rank wins and goes to its lowest-seq row; the copy keeps its map.
    assert applied == {1: {"Romance": 2}, 2: {}, 3: {"Crime": 1}, 4: {"Crime": 1, "Romance": 2}, 5: None}


def test_later_category_wins_rank_assignment(spark):
    books = spark.createDataFrame(
        [("A", None, None, None, None, None, None, [["x", "P", "Q"]], None, None, 1)], BOOKS_SCHEMA
    )
    shelves = spark.createDataFrame([(1, "Q"), (2, "P")], "pos int, category string")
    applied = cat.apply_category_ranks(books, shelves).first().salesRank
    assert applied == {"P": 1}


@pytest.mark.parametrize("size", [1, 7, 100])
def test_pages_cover_the_catalogue_once(spark, sf001, size):
    books = read_table(spark, sf001, "books")
    pages = cat.browse_pages(books, size=size)
    rows = pages.collect()
    n = books.count()
    assert len(rows) == n
    assert sorted(r.seq for r in rows) == sorted(r.seq for r in books.select("seq").collect())
    by_seq = sorted(rows, key=lambda r: r.seq)
    for i, r in enumerate(by_seq):
        assert (r.page, r.position) == (i // size + 1, i % size + 1)
    with pytest.raises(ValueError):
        cat.browse_page(books, 0)
    assert cat.browse_page(books, (n // size) + 2, size=size).count() == 0


def test_category_page_filters(spark, sf001):
    books = read_table(spark, sf001, "books")
    shelf = read_table(spark, sf001, "shelf_categories").orderBy("pos").first().category
    pages = catalogue_plans.browse_pages(spark, sf001, category=shelf, size=10)
    members = cat.books_in_category(books, read_table(spark, sf001, "shelf_categories")).where(
        F.col("category") == shelf
    )
    assert pages.count() == members.count()


def test_profile_lists_every_column(spark, sf001):
    prof = review_plans.table_profile(spark, sf001).collect()
    reviews = read_table(spark, sf001, "reviews")
    rows = [r for r in prof if r.table_name == "reviews"]
    assert [r.column_name for r in sorted(rows, key=lambda r: r.position)] == reviews.columns
    assert {r.row_count for r in rows} == {reviews.count()}
    books = {r.column_name: r.column_type for r in prof if r.table_name == "books"}
    assert books["salesRank"] == "map<string,bigint>"
