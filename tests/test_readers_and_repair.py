"""Visits, next books, recommendations, importance, and keeping the stores in step."""

from __future__ import annotations

import json

import numpy as np

from quire.operators import graph, readers, repair
from quire.operators import traffic as tr
from quire.plans import repair as repair_plans
from quire.plans import traffic as traffic_plans
from quire.sources import files
from quire.sources.tables import BOOKS_SCHEMA, REVIEWS_SCHEMA, read_table
from tests.conftest import assert_same_rows, duck

LOGS = "seq long, time_stamp double, query_type string, query string, response string, user_id string, user_type string"


def _views(spark, rows):
    """Requests made up for the test: (seq, time, last part of the address, user)."""
    return spark.createDataFrame([(s, float(t), "GET", f"/book/{b}", None, u, None) for s, t, b, u in rows], LOGS)


def _books(spark, related):
    rows = [
        {"asin": a, "seq": i, "related": {"also_bought": ids, "also_viewed": None, "buy_after_viewing": [], "bought_together": ids[:1]}}
        for i, (a, ids) in enumerate(related)
    ]
    return spark.createDataFrame([tuple(r.get(c) for c in BOOKS_SCHEMA.fieldNames()) for r in rows], BOOKS_SCHEMA)


def test_visits_end_after_a_pause(spark):
    rows = [(1, 0, "B1", "7"), (2, 1800, "B1", "7"), (3, 3600, "x", "7"), (5, 5400.5, "B2", "7"), (4, 5400.5, "B3", "7"), (6, 9, "B1", "None")]
    got = [tuple(r) for r in readers.site_visits(readers.visit_parts(_views(spark, rows))).orderBy("visit").collect()]
    assert got == [
        ("7", 1, 0.0, 3600.0, 3, 1, "/book/B1", "/book/x"),
        ("7", 2, 5400.5, 5400.5, 2, 2, "/book/B3", "/book/B2"),
    ]


def test_next_books_are_the_very_next_within_a_pause(spark):
    books = _books(spark, [("B1", []), ("B2", []), ("B2", []), ("B3", [])])
    rows = [(1, 0, "B1", "7"), (2, 10, "unknown", "7"), (3, 1800, "B2", "7"), (4, 1801, "B2", "7"), (5, 3602, "B3", "7"), (6, 0, "B1", "8"), (7, 0, "B3", "8")]
    got = {tuple(r) for r in readers.next_viewed_books(readers.catalogue_views(_views(spark, rows), books)).collect()}
    assert got == {("B1", 1, "B2", 1), ("B1", 2, "B3", 1)}


def test_known_books_are_not_recommended(spark):
    books = _books(spark, [("B1", ["B2", "B3", "B9"]), ("B2", ["B3", "B4"]), ("B3", []), ("B4", [])])
    reviews = spark.createDataFrame([(1, "B2", "7"), (2, "B2", "9")], "idx long, asin string, reviewerID string")
    got = {tuple(r) for r in readers.reader_recommendations(_views(spark, [(1, 0, "B1", "7"), (2, 0, "B1", "7")]), reviews, books).collect()}
    assert got == {("7", 1, "B3", 2), ("7", 2, "B4", 1)}


def test_importance_solves_its_equation(spark, odd):
    made_up = _books(spark, [("A", ["B", "C", "A", "Z"]), ("B", ["C"]), ("C", []), ("D", ["C", "A"]), ("D", ["B"]), ("E", [])])
    for books in (made_up, read_table(spark, odd, "books")):
        ids = sorted(r.asin for r in books.select("asin").distinct().collect())
        place = {a: i for i, a in enumerate(ids)}
        n = len(ids)
        links = np.zeros((n, n))
        for r in graph.related_edges(books).collect():
            links[place[r.dst], place[r.src]] = 1
        out = links.sum(0)
        move = np.where(out > 0, links / np.maximum(out, 1), 1 / n)
        expected = np.linalg.solve(np.eye(n) - 0.85 * move, np.full(n, 0.15 / n))
        got = {r.asin: r for r in graph.book_importance(books).collect()}
        assert len(got) == n
        np.testing.assert_allclose([got[a].score for a in ids], expected, rtol=1e-4)
        assert [got[a].links_in for a in ids] == links.sum(1).tolist()
    assert graph.book_importance(made_up.limit(0)).count() == 0


def test_lost_reviews(spark):
    def post(seq, address, **response):
        return seq, 1709270950.5, "POST", address, json.dumps(response), "7", None

    # Posts made up for the test.
    logs = spark.createDataFrame(
        [
            post(1, "/book/B1", user_comment="kept", rating="5"),
            post(2, "/book/B1?x=/book/B2", user_comment='a "b"\n', rating=4),
            post(3, "/book/B1?x=/book/B2", user_comment='a "b"\n', rating=4),
            post(4, "/book/", user_comment="no book", rating="5"),
            post(5, "/book/B1/x", user_comment="bad rating", rating="5 "),
            post(6, "/book/B3", user_comment=None, rating="1"),
            post(7, "/book/B3", rating="1"),
        ],
        LOGS,
    )
    stored = [{"idx": 9, "asin": "B1", "reviewText": "kept", "reviewTime": "03 01, 2024", "reviewerID": "7"}]
    reviews = spark.createDataFrame([tuple(r.get(c) for c in REVIEWS_SCHEMA.fieldNames()) for r in stored], REVIEWS_SCHEMA)
    lost = repair.lost_reviews(logs, reviews, spark.createDataFrame([(7, "Ann")], "id long, username string"))
    good = lost.where(repair.recoverable())
    got = {(r.seq, r.asin, r.overall, r.reviewText, r.reviewTime, r.reviewerName) for r in good.collect()}
    assert got == {(2, "B1", 4, 'a "b"\n', "03 01, 2024", "Ann"), (6, "B3", 1, None, "03 01, 2024", "Ann")}
    assert {r.seq for r in lost.where(~repair.recoverable()).collect()} == {4, 5}
    assert {(r.idx, r.asin) for r in repair.as_review_rows(good, reviews).collect()} == {(10, "B1"), (11, "B3")}


def test_repaired_catalogue(spark, odd, tmp_path):
    got = repair_plans.catalogue_repair(spark, odd, str(tmp_path)).drop("categories").toPandas()
    assert_same_rows(got, duck(odd).execute(f"SELECT * EXCLUDE (categories) FROM ({repair_plans.CATALOGUE_REPAIR_SQL})").df())
    dropped = spark.read.parquet(f"{tmp_path}/dropped")
    assert dropped.count() == (got["copies"] - 1).sum()
    again = repair.repaired_catalogue(spark.read.parquet(f"{tmp_path}/books").drop("copies"), read_table(spark, odd, "bookinfo"))
    assert_same_rows(again.drop("categories", "copies").toPandas(), got.drop(columns="copies"))


def test_consistency_findings_of_empty_stores(spark, odd):
    tables = [read_table(spark, odd, t).limit(0) for t in ("books", "reviews", "accounts", "bookinfo", "request_logs")]
    got = {tuple(r) for r in repair.consistency_summary(repair.consistency_findings(*tables)).collect()}
    assert got == {(c, 0, 0) for c in repair.CHECKS}


def test_export_details_need_the_right_kind(spark, tmp_path):
    # Records made up for the test; the third line is cut off.
    lines = [
        '{"seq": 1, "time_stamp": 1709270950.5, "user_id": "None", "user_type": 1, "response": {"rating": NaN, "results_length": 3.0, "bookNumber": 5}}',
        '{"seq": 2, "time_stamp": 1709270950.5, "user_id": "7", "user_type": "true", "response": {"rating": "4.5", "results_length": "3", "search_keyword": "a"}}',
        '{"seq": 3, "time_stamp": 1709270950.5, "user_id": "7", "resp',
        '{"seq": 4, "time_stamp": 1709270950.5, "user_id": "7", "user_type": false, "response": "{\\"rating\\": 1}"}',
    ]
    spark.createDataFrame([(x,) for x in lines], "value string").write.text(f"{tmp_path}/lines")
    out = traffic_plans.log_export_load(spark, f"{tmp_path}/lines", f"{tmp_path}/out")
    got = {(r.seq, r.user_id, r.is_admin, r.search_keyword, r.results_length, r.bookNumber, r.rating) for r in out.collect()}
    assert got == {(1, None, True, None, 3, None, None), (2, "7", None, "a", None, None, 4.5), (4, "7", False, None, None, None, None)}
    assert [r[files.CORRUPT_COLUMN] for r in spark.read.parquet(f"{tmp_path}/out/unreadable").collect()] == [lines[2]]


def test_recent_heat_map_starts_eight_days_back(spark):
    day = 86400.0
    logs = _views(spark, [(1, 2 * day - 1, "x", "7"), (2, 2 * day, "x", "7"), (3, 10 * day + 5, "x", "7")])
    assert tr.heatmap_events(logs, recent=True, as_of=tr.latest_day(logs)).count() == 2
