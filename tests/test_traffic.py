"""Traffic operators: time buckets, heat-map classes, views and top lists."""

from __future__ import annotations

import datetime as dt
from collections import Counter

import pytest

from quire.operators import sketches
from quire.operators import traffic as tr
from quire.plans import traffic as traffic_plans
from quire.sources.tables import read_table

SCHEMA = "seq long, time_stamp double, query_type string, query string, response string, user_id string, user_type string"


def _epoch(y, m, d, hh=0, mm=0, ss=0.0):
    return dt.datetime(y, m, d, hh, mm, tzinfo=dt.timezone.utc).timestamp() + ss


def _logs(spark, rows):
    return spark.createDataFrame(rows, SCHEMA)


def test_weekday_hour_and_recent_window(spark):
    rows = [
        (1, _epoch(2024, 3, 10, 23, 59, 59.5), "GET", "/book/B1", None, "7", "true"),  # Sunday
        (2, _epoch(2024, 3, 11, 0, 0), "GET", "/book/B1", None, "7", "1"),  # Monday
        (3, _epoch(2024, 3, 2, 23, 59), "GET", "/login", None, "None", None),
        (4, _epoch(2024, 3, 3, 0, 0), "GET", "/login", None, "None", "false"),
    ]
    logs = _logs(spark, rows)
    got = {r.seq: (r.day, r.hour) for r in tr.heatmap_events(logs).collect()}
    assert got == {1: (7, 23), 2: (1, 0), 3: (6, 23), 4: (7, 0)}
    recent = {r.seq for r in tr.filter_logs(logs, "2024-03-11").collect()}
    assert recent == {1, 2, 4}  # from midnight eight days before 11 March
    assert {r.seq for r in tr.filter_logs(logs, "2024-03-11", user="7").collect()} == {1, 2}
    assert tr.filter_logs(logs, "2024-03-11", user="None").count() == 0
    typed = {r.seq: (r.user_id, r.is_admin, str(r.date)) for r in tr.typed_log(logs).collect()}
    assert typed == {
        1: ("7", True, "2024-03-10"),
        2: ("7", True, "2024-03-11"),
        3: (None, None, "2024-03-02"),
        4: (None, False, "2024-03-03"),
    }


def test_filled_days_and_empty_range(spark):
    rows = [
        (1, _epoch(2024, 3, 1, 5), "GET", "/x", None, "1", None),
        (2, _epoch(2024, 3, 3, 5), "GET", "/x", None, "1", None),
        (3, _epoch(2024, 3, 4, 0), "GET", "/x", None, "1", None),
    ]
    logs = _logs(spark, rows)
    got = sorted((str(r.date), r.cnt) for r in tr.daily_traffic_filled(logs, "2024-03-01", "2024-03-04").collect())
    assert got == [("2024-03-01", 1), ("2024-03-02", 0), ("2024-03-03", 1)]
    assert tr.daily_traffic_filled(logs, "2024-03-04", "2024-03-04").count() == 0


def test_heatmap_classes_interpolate_thresholds(spark):
    cells = [(d, h, 0) for d in range(1, 8) for h in range(24)]
    cells[0] = (1, 0, 102)
    cells[1] = (1, 1, 8)
    cells[2] = (1, 2, 2)
    cells[3] = (1, 3, 82)
    grid = spark.createDataFrame(cells, "day int, hour int, value long")
    got = {(r.day, r.hour): r["class"] for r in tr.heatmap_classes(grid).collect()}
    # Thresholds for a maximum of 102: 1.78, 3.56, 5.33, 7.11, 18.44, 39.33, 60.22, 81.11.
    assert got[(1, 0)] == 8 and got[(1, 1)] == 4 and got[(1, 2)] == 1 and got[(1, 3)] == 8
    assert got[(2, 0)] == 0
    small = spark.createDataFrame([(1, 0, 5), (1, 1, 0)], "day int, hour int, value long")
    got = {(r.day, r.hour): r["class"] for r in tr.heatmap_classes(small).collect()}
    # Maximum under 8: the sorted list is [0, 5, 8].
    assert got == {(1, 0): 4, (1, 1): 0}


def test_grid_sums_to_event_count(spark, sf001):
    logs = read_table(spark, sf001, "request_logs")
    grid = tr.heatmap_grid(tr.heatmap_events(logs))
    assert grid.count() == 168
    assert grid.agg({"value": "sum"}).first()[0] == logs.count()


def test_views_and_top_lists(spark):
    rows = [
        (1, 1.0, "GET", "http://h/book/B2", None, "u1", None),
        (2, 2.0, "GET", "http://h/book/B1", None, "u1", None),
        (3, 3.0, "GET", "http://h/book/B1", None, "None", None),
        (4, 4.0, "GET", "http://h/book/B2", None, "u2", None),
        (5, 5.0, "GET", "http://h/book/0123456789", None, "u2", None),
        (6, 6.0, "GET", "http://h/bookinfo/1/Business", None, "u2", None),
        (7, 7.0, "GET", "http://h/book/B1/", None, "u2", None),
        (8, 8.0, "GET", "http://h/book/B3?ref=x", None, None, None),
    ]
    logs = _logs(spark, rows)
    views = {r.seq: r.asin for r in tr.book_views(logs).collect()}
    assert views == {1: "B2", 2: "B1", 3: "B1", 4: "B2", 6: "Business", 8: "B3?ref=x"}
    books = spark.createDataFrame(
        [("B1", "One", 1.0, 2), ("B2", "Two", 2.0, 1), ("B1", "Copy", 9.0, 0)],
        "asin string, title string, price double, seq long",
    )
    top = sorted(tuple(r) for r in tr.top_viewed_books(logs, books, k=3).collect())
    # B2 and B1 tie on two views; B2 was seen first. Business ranks 3 but is no book.
    assert top == [(1, "B2", 2, "Two", 2.0), (2, "B1", 2, "Copy", 9.0)]
    per_user = sorted(tuple(r) for r in tr.top_viewed_per_user(logs, k=1).collect())
    assert per_user == [("u1", 1, "B2", 1), ("u2", 1, "B2", 1)]


def test_heavy_hitters_meet_their_bounds(spark, sf001):
    logs = read_table(spark, sf001, "request_logs")
    views = [r.asin for r in tr.book_views(logs).collect()]
    counts, v = Counter(views), len(views)
    got = {r.asin: r.est_views for r in sketches.heavy_hitter_views(logs).collect()}
    for asin, c in counts.items():
        if c >= 0.001 * v:
            assert asin in got
        if c < (0.001 - 0.0001) * v:
            assert asin not in got
    for asin, est in got.items():
        assert counts[asin] - 0.0001 * v <= est <= counts[asin]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_approximate_distinct_reviewers(spark, data_root, folder):
    base = f"{data_root}/{folder}"
    reviews = read_table(spark, base, "reviews").collect()
    true = {}
    for r in reviews:
        true.setdefault(r.asin, set())
        if r.reviewerID is not None:
            true[r.asin].add(r.reviewerID)
    got = {r.asin: r.approx_reviewers for r in traffic_plans.approx_book_rating_stats(spark, base).collect()}
    assert set(got) == set(true)
    close = sum(abs(got[a] - len(s)) <= 0.05 * len(s) for a, s in true.items())
    assert close >= 0.99 * len(true)
    top = traffic_plans.approx_most_rated_books(spark, base).collect()
    ranked = sorted((len(s) for s in true.values()), reverse=True)
    c = ranked[min(19, len(ranked) - 1)]
    chosen = {r.asin for r in top}
    assert len(chosen) == min(20, len(true))
    assert all(len(true[a]) >= 0.9 * c for a in chosen)
    assert all(a in chosen for a, s in true.items() if len(s) > 1.1 * c)


def test_search_keywords_from_payloads(spark):
    rows = [
        (1, 1.0, "GET", "/search", '{"search_keyword": "Love", "results_length": 3}', "1", None),
        (2, 2.0, "GET", "/search", '{"search_keyword": "Love", "results_length": 5}', "1", None),
        (3, 3.0, "GET", "/search", '{"search_keyword": "love", "results_length": "7"}', "1", None),
        (4, 4.0, "GET", "/search", '{"search_keyword": "", "results_length": 0}', "1", None),
        (5, 5.0, "GET", "/x", '"all_book_returned"', "1", None),
        (6, 6.0, "GET", "/x", "{not json", "1", None),
        (7, 7.0, "GET", "/x", None, "1", None),
    ]
    got = {r.keyword: (r.searches, r.avg_results) for r in tr.search_keyword_counts(_logs(spark, rows)).collect()}
    assert got == {"Love": (2, 4.0), "love": (1, None), "": (1, 0.0)}
