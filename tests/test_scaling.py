"""What large tables send between tasks and hold in memory: as little as the job needs."""

from __future__ import annotations

import re
from collections import Counter

import pytest
from pyspark.sql import DataFrame

from quire.operators import catalogue, communities, coordination, graph, readers
from quire.operators import text as tx
from quire.plans import text
from quire.sources import files
from quire.sources.tables import BOOKS_SCHEMA


def _plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture
def checkpoints(spark, monkeypatch):
    """The plans of all checkpoints that a job makes."""
    plans, checkpoint = [], type(spark.range(1)).checkpoint
    monkeypatch.setattr(type(spark.range(1)), "checkpoint", lambda df, *args, **named: (plans.append(_plan(df)), checkpoint(df, *args, **named))[1])
    return plans


def _books(spark):
    related = {"A": ["B", "C"], "B": ["C"], "C": ["A", "D"], "D": None, "E": ["A", "X"]}
    rows = [(a, None, None, None, None, None, None, None, None, (r, None, None, None), i) for i, (a, r) in enumerate(related.items())]
    return spark.createDataFrame(rows, BOOKS_SCHEMA)


def test_importance_steps_send_numbers_not_names(spark, checkpoints):
    found = {r.asin: (r.score, r.links_in) for r in graph.book_importance(_books(spark)).collect()}
    assert {a: n for a, (_, n) in found.items()} == {"A": 2, "B": 1, "C": 2, "D": 1, "E": 0}
    assert sum(s for s, _ in found.values()) == pytest.approx(1) and min(found, key=lambda a: found[a][0]) == "E"
    assert "share" in checkpoints[-1] and "asin" not in checkpoints[-1]


def test_votes_are_counted_after_known_books_are_left_out(spark):
    # Requests and reviews made up for the test.
    views = [("/book/BA", "7"), ("/book/BA", "7"), ("/book/BB", "7"), ("/book/BX", "7"), ("/book/BA", "None"), ("/book/BB", None), ("/login", "9")]
    logs = spark.createDataFrame([(i, float(i), q, u) for i, (q, u) in enumerate(views)], "seq long, time_stamp double, query string, user_id string")
    reviews = spark.createDataFrame([("9", "BB"), ("9", "BB"), ("9", None), (None, "BA"), ("8", "BA")], "reviewerID string, asin string")
    related = [("BA", ["BB", "BC", None, "BZ", "BA"]), ("BA", ["BC", "BD"]), ("BB", ["BC", "BC", "BA"]), ("BC", None), ("BD", [])]
    rows = [(a, None, None, None, None, None, None, None, None, (r, None, r, None), i) for i, (a, r) in enumerate(related)]
    found = readers.reader_recommendations(logs, reviews, spark.createDataFrame(rows, BOOKS_SCHEMA))
    assert sorted(map(tuple, found.collect())) == [("7", 1, "BC", 2), ("7", 2, "BD", 1), ("9", 1, "BA", 1), ("9", 2, "BC", 1)]
    # The tasks that make the votes only pass them on.
    assert "partial_count" not in _plan(found).split("LeftAnti")[-1]


def test_overview_sends_related_ids_without_their_lists(spark):
    lists = {0: ("A", ["B", "B", None, "X"], ["C"]), 1: ("A", ["C"], None), 2: ("B", None, []), 3: ("C", ["C", "A"], ["B", "A"]), 4: ("D", None, None), 5: (None, ["A"], ["B"])}
    # The first row of A is stored twice.
    rows = [(a, f"title {i}", None, None, None, float(i), None, None, None, (x, None, y, ["A"]) if a != "D" else None, i) for i, (a, x, y) in [*lists.items(), (0, lists[0])]]
    reviews = spark.createDataFrame([("A", 4), ("A", None), (None, 1), ("X", 2)], "asin string, overall int")
    found = catalogue.book_overview(spark.createDataFrame(rows, BOOKS_SCHEMA), reviews)
    plan = _plan(found)
    assert sorted(map(tuple, found.collect()), key=lambda r: r[1]) == [
        ("A", "title 0", 0.0, 2, 4.0, ["B"], [], ["C"]),
        ("B", "title 2", 2.0, 0, None, [], [], []),
        ("C", "title 3", 3.0, 0, None, ["A", "C"], [], ["A", "B"]),
        ("D", "title 4", 4.0, 0, None, [], [], []),
        (None, "title 5", 5.0, 0, None, [], [], []),
    ]
    assert not [line for line in plan.splitlines() if "min_by" in line and "related" in line]


def test_large_exports_become_several_files(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(files, "ROWS_PER_FILE", 5)
    rows = [(i, f'0{i}', f'a "quoted",\nline {i}') for i in range(12)]
    files.write_csv(spark.createDataFrame(rows, "idx long, asin string, reviewText string").coalesce(1), str(tmp_path / "csv"))
    assert len(list((tmp_path / "csv").glob("*.csv"))) == 3
    assert sorted(map(tuple, files.read_reviews_csv(spark, str(tmp_path / "csv")).collect())) == rows


@pytest.mark.parametrize("h", [1, 2, 3])
def test_reached_books_travel_as_lists(spark, checkpoints, h):
    found = graph.within_hops(graph.related_edges(_books(spark)), h)
    steps = {("A", "B"): 1, ("A", "C"): 1, ("A", "D"): 2, ("B", "C"): 1, ("B", "A"): 2, ("B", "D"): 2, ("C", "A"): 1, ("C", "D"): 1, ("C", "B"): 2}
    steps |= {("E", "A"): 1, ("E", "B"): 2, ("E", "C"): 2, ("E", "D"): 3}
    assert sorted(map(tuple, found.collect())) == sorted((a, b, n) for (a, b), n in steps.items() if n <= h)
    assert not any(re.search(r"hashpartitioning\(asin#\d+, reached_asin", p) for p in [*checkpoints, _plan(found)])


def test_community_options_are_sent_once(spark, monkeypatch):
    plans, settled = [], communities.settled
    monkeypatch.setattr(communities, "settled", lambda df, name: (plans.append(_plan(df)), settled(df, name))[1])
    ends = [(a, b) for group in ("ABCD", "EFGH") for a in group for b in group if a < b] + [("D", "E")]
    nodes = spark.createDataFrame([(n,) for n in "ABCDEFGH"], "node string")
    found = {r.node: r.community for r in communities.communities(nodes, spark.createDataFrame(ends, "src string, dst string")).collect()}
    assert found == dict.fromkeys("ABCD", "A") | dict.fromkeys("EFGH", "E")
    assert plans and not any(re.search(r"hashpartitioning\(node#\d+, community", p) for p in plans)


@pytest.mark.parametrize("query", [text.term_idf, text.tfidf_map_by_review, text.tfidf_score_submissions, text.vocabulary, text.tfidf_export])
def test_terms_are_counted_within_their_row(spark, tmp_path, monkeypatch, query):
    texts = ["b a  b", None, "", " \t", "A a c ", "b a  b"]
    rows = [(i, "B1", "R1", "01 1, 2014", t) for i, t in enumerate(texts)]
    spark.createDataFrame(rows, "idx long, asin string, reviewerID string, reviewTime string, reviewText string").write.parquet(str(tmp_path / "reviews.parquet"))
    spark.createDataFrame([(1, "a a b")], "seq long, reviewText string").write.parquet(str(tmp_path / "review_submissions.parquet"))
    counted, materialize = [], tx.materialize
    monkeypatch.setattr(tx, "materialize", lambda df, path: (counted.append(df), materialize(df, path))[1])
    assert query(spark, str(tmp_path)).count() > 0
    assert "Exchange" not in _plan(counted[0]) and "Aggregate" not in _plan(counted[0])
    found = Counter((r.term, r.tf) for r in counted[0].collect())
    assert found == {("b", 2): 2, ("a", 1): 2, ("", 1): 4, ("a", 2): 1, ("c", 1): 1}


@pytest.mark.parametrize("query", [text.tfidf_map_by_review, text.tfidf_export])
def test_counts_are_not_sent_by_term(spark, tmp_path, query):
    rows = [(i, "B1", "R1", "01 1, 2014", "the the book") for i in range(9)]
    spark.createDataFrame(rows, "idx long, asin string, reviewerID string, reviewTime string, reviewText string").write.parquet(str(tmp_path / "reviews.parquet"))
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    try:
        found = query(spark, str(tmp_path))
        assert found.count() == 9 and "hashpartitioning(term" not in _plan(found)
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")


def test_several_ratings_of_one_book_do_not_pair_its_reviewers(spark, monkeypatch):
    kept, checkpoint = [], type(spark.range(1)).checkpoint
    monkeypatch.setattr(type(spark.range(1)), "checkpoint", lambda df: (kept.append(checkpoint(df)), kept[-1])[1])
    ratings = [(f"r{i}", "much reviewed", stars) for i in range(30) for stars in (1, 2, 3, 4)] + [(f"r{i}", f"b{i // 2}-{b}", 5) for i in range(4) for b in range(2)]
    found = coordination.reviewer_links(spark.createDataFrame(ratings, "reviewerID string, asin string, overall int"), 3)
    assert {tuple(r) for r in found.collect()} == {("r0", "r1"), ("r1", "r0"), ("r2", "r3"), ("r3", "r2")}
    assert kept[0].where("place >= 3").count() == 4 and kept[0].where("place >= 3 and asin = 'much reviewed'").isEmpty()
