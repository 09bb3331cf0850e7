"""Batch updates, id lists, page extraction and review enrichment."""

from __future__ import annotations

import pytest

from quire.functions.html import element_text
from quire.operators import enrich as en
from quire.operators import updates as up
from quire.plans import updates as update_plans
from quire.sources.tables import BOOKS_SCHEMA, REVIEW_SUBMISSIONS_SCHEMA, read_table


def test_review_submissions(spark):
    stored = spark.createDataFrame([(7, "B1"), (3, "B2")], "idx long, asin string")
    # Made-up submissions, one holding SQL-like text.
    subs = spark.createDataFrame(
        [
            (5, "B1", " 4 ", "fine", None, "12", None, "t", None),
            (1, None, "5", "x", None, "12", "Ann", "t", None),
            (2, "B9", "five", "x", None, "12", None, "t", None),
            (3, "", "3", "x", None, "12", None, "t", None),
            (4, "B2", "3.0", "x", None, "12", None, "t", None),
            (6, "B2", "1", "'); DROP TABLE reviews; --", None, None, "Bo", "t", "1700000000"),
            (7, "B3", "6", "x", None, "12", None, "t", None),
        ],
        REVIEW_SUBMISSIONS_SCHEMA,
    )
    result, new_rows = up.review_submission(subs, stored, "2024-05-02")
    got = {r.seq: (r.accepted, r.reason, r.idx, r.overall, r.reviewerName, r.reviewTime) for r in result.collect()}
    assert got == {
        1: (False, "missing_asin", None, None, "Ann", None),
        2: (False, "bad_rating", None, None, "Guest", None),
        3: (False, "missing_asin", None, None, "Guest", None),
        4: (False, "bad_rating", None, None, "Guest", None),
        5: (True, None, 8, 4, "Guest", "05 02, 2024"),
        6: (True, None, 9, 1, "Bo", "05 02, 2024"),
        7: (False, "bad_rating", None, None, "Guest", None),
    }
    added = {r.idx: (r.reviewText, r.unixReviewTime) for r in new_rows.collect()}
    assert added == {8: ("fine", None), 9: ("'); DROP TABLE reviews; --", 1700000000)}


def test_account_registration_reasons(spark):
    # Made-up accounts and sign-ups; the passwords are placeholders.
    accounts = spark.createDataFrame(
        [(4, "Alice", "p", False), (9, "bob", "p", True)], "id long, username string, password string, isadmin boolean"
    )
    regs = spark.createDataFrame(
        [
            (1, "ALICE  ", "p", None),
            (2, "carol", "p", None),
            (3, "Carol ", "p", True),
            (4, "", "p", None),
            (5, None, "p", None),
            (6, "dan", None, None),
            (7, "dan", "p", True),
            (8, "Émile", "p", None),
            (9, "émile", "p", None),
        ],
        "seq long, username string, password string, isadmin boolean",
    )
    result, new_rows = up.account_registration(regs, accounts)
    got = {r.seq: (r.accepted, r.reason, r.id, r.isadmin) for r in result.collect()}
    assert got == {
        1: (False, "name_taken", None, None),
        2: (True, None, 10, False),
        3: (False, "duplicate_in_batch", None, True),
        4: (False, "missing_name", None, None),
        5: (False, "missing_name", None, None),
        6: (False, "missing_password", None, None),
        7: (True, None, 11, True),
        8: (True, None, 12, False),
        9: (False, "duplicate_in_batch", None, None),
    }
    assert sorted(r.id for r in new_rows.collect()) == [10, 11, 12]
    again, more = up.account_registration(regs, accounts.unionByName(new_rows))
    assert more.count() == 0  # repeating the batch adds nothing


def test_book_submission_shapes_and_reasons(spark):
    books = spark.createDataFrame(
        [("B1", None, None, None, None, 1.0, None, None, None, None, 10)], BOOKS_SCHEMA
    )
    cols = "seq long, asin string, title string, brand string, price string, imUrl string, also_bought string, also_viewed string, buy_after_viewing string, bought_together string, category string"
    subs = spark.createDataFrame(
        [
            (1, "N1", "t", "b", "12.99", "u", "B1  B2 B1", "", None, " ", "Crime Fiction"),
            (2, "N1", "t", "b", " 7 ", "u", None, None, None, None, ""),
            (3, "B1", "t", "b", "1e3", "u", None, None, None, None, None),
            (4, "N2", "t", "b", "abc", "u", None, None, None, None, None),
            (5, "N3", "t", "b", "12,99", "u", None, None, None, None, None),
            (6, None, "t", "b", "1", "u", None, None, None, None, None),
            (7, "N4", "t", "b", "NaN", "u", None, None, None, None, None),
            (8, "N5", "t", "b", "-3.50", "u", None, None, None, None, None),
            (9, "N6", "t", "b", None, "u", None, None, None, None, None),
        ],
        cols,
    )
    result, new_rows = up.book_submission(subs, books)
    got = {r.seq: (r.accepted, r.reason) for r in result.collect()}
    assert got == {
        1: (True, None),
        2: (False, "duplicate_in_batch"),
        3: (False, "exists"),
        4: (False, "bad_price"),
        5: (False, "bad_price"),
        6: (False, "missing_asin"),
        7: (True, None),
        8: (True, None),
        9: (False, "bad_price"),
    }
    first = result.where("seq = 1").first()
    assert (first.price, first.also_bought, first.also_viewed, first.bought_together, first.categories) == (
        12.99, ["B1", "B2", "B1"], [], [], [["Crime", "Fiction"]],
    )
    new = {r.asin: (r.seq, r.salesRank) for r in new_rows.collect()}
    assert new == {"N1": (11, {}), "N4": (12, {}), "N5": (13, {})}


def test_id_lists(spark):
    lines = spark.createDataFrame([(1, "A,B,,C, D,"), (2, "E")], "line_no long, value string")
    got = [tuple(r) for r in up.load_id_list(lines, n=5).orderBy("line_no", "pos").collect()]
    assert got == [(1, 0, "A"), (1, 1, "B"), (1, 2, ""), (1, 3, "C"), (1, 4, " D"), (2, 0, "E")]
    info = spark.createDataFrame([("B", "t", "a")], "asin string, title string, author string")
    kept = sorted(tuple(r) for r in up.drop_scraped_ids(lines, info).collect())
    assert kept == [(1, 0, "A"), (1, 3, "C"), (1, 4, " D"), (2, 0, "E")]


# Made-up product pages with the usual dirt.
PAGE = """<html><head><script>var s = '<h1 id="title">Decoy</h1>';</script></head>
<body><h1 id="title">The <b>Long</b>
Way &amp; Home</h1><h1 id="title">Second</h1>
<span class="author">Not him</span><span class="author notFaded">Jane <i>Q.</i> Doe</span>
<span class="author notFaded">Other</span></body></html>"""


def test_element_text_edges():
    assert element_text(PAGE, "h1", "id", "title") == "The LongWay & Home"
    assert element_text(PAGE, "span", "class", "author notFaded") == "Jane Q. Doe"
    assert element_text("<h2 id='title'>Only h2</h2>", "h1", "id", "title") is None
    assert element_text("<h1 id='title'>Unclosed <span>x", "h1", "id", "title") == "Unclosed x"
    assert element_text(None, "h1", "id", "title") is None


def test_scrape_statuses(spark):
    pages = spark.createDataFrame(
        [
            ("B1", "2024-01-01 00:00:00", "<h1 id='title'>Old</h1>"),
            ("B1", "2024-02-01 00:00:00", PAGE),
            ("B2", "2024-01-01 00:00:00", "<h1 id='title'>T</h1>"),
            ("B3", "2024-01-01 00:00:00", "<p>Not found</p>"),
        ],
        "asin string, fetched_at string, html string",
    ).selectExpr("asin", "CAST(fetched_at AS TIMESTAMP) AS fetched_at", "html")
    lines = spark.createDataFrame([(1, "B1,B2,,B3,B4,B1")], "line_no long, value string")
    got = {r.pos: (r.asin, r.status, r.title, r.author) for r in en.scrape_bookinfo(lines, pages).collect()}
    assert got == {
        0: ("B1", "ok", "The LongWay & Home", "Jane Q. Doe"),
        1: ("B2", "no_author", None, None),
        3: ("B3", "no_title", None, None),
        4: ("B4", "no_page", None, None),
        5: ("B1", "ok", "The LongWay & Home", "Jane Q. Doe"),
    }


def test_enrichment_picks_smallest_pair(spark):
    reviews = spark.createDataFrame(
        [(1, "B1", "x"), (2, "B2", "y"), (3, "B1", "z"), (3, "B1", "z")], "idx long, asin string, summary string"
    )
    info = spark.createDataFrame(
        [("B1", "Zed", "A"), ("B1", "", "B"), ("B1", "Zed", ""), ("B3", "T", "U")],
        "asin string, title string, author string",
    )
    got = sorted(tuple(r) for r in en.enrich_reviews(reviews, info).collect())
    assert got == [(1, "B1", None, "B", "x"), (2, "B2", None, None, "y"), (3, "B1", None, "B", "z"), (3, "B1", None, "B", "z")]


def test_resolve_accounts_on_stored_tables(spark, sf001):
    regs = read_table(spark, sf001, "registrations")
    got = update_plans.resolve_accounts(spark, sf001)
    assert got.count() == regs.count()


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_batches_split_into_accepted_and_rejected(spark, data_root, folder):
    base = f"{data_root}/{folder}"
    for job, batch in [
        (update_plans.review_submission, "review_submissions"),
        (update_plans.account_registration, "registrations"),
        (update_plans.book_submission, "book_submissions"),
    ]:
        out = job(spark, base)
        n = read_table(spark, base, batch).count()
        assert out.count() == n
        assert out.where("accepted").count() + out.where("NOT accepted").count() == n
        assert out.where("accepted AND reason IS NOT NULL").count() == 0
