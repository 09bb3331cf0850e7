"""Graph jobs against brute force, file round trips, global numbering and streams."""

from __future__ import annotations

import os
import random
from collections import defaultdict, deque

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from quire.operators import graph as gr
from quire.operators.ordering import with_row_number
from quire.operators import reviews as rv
from quire.operators import traffic as tr
from quire.plans import enrich as enrich_plans
from quire.sources import files
from quire.sources.tables import REVIEWS_SCHEMA, read_table
from quire.streaming import jobs


def _python_components(nodes, edges):
    adj = defaultdict(set)
    for a, b in edges:
        adj[a].add(b)
        adj[b].add(a)
    comp = {}
    for n in sorted(nodes):
        if n in comp:
            continue
        seen, todo = {n}, [n]
        while todo:
            x = todo.pop()
            for y in adj[x]:
                if y not in seen:
                    seen.add(y)
                    todo.append(y)
        label = min(seen)
        for x in seen:
            comp[x] = (label, len(seen))
    return comp


def _python_hops(edges, h):
    adj = defaultdict(set)
    for a, b in edges:
        adj[a].add(b)
    out = {}
    for s in list(adj):
        dist, q = {s: 0}, deque([s])
        while q:
            x = q.popleft()
            if dist[x] == h:
                continue
            for y in adj[x]:
                if y not in dist:
                    dist[y] = dist[x] + 1
                    q.append(y)
        for t, d in dist.items():
            if t != s:
                out[(s, t)] = d
    return out


def test_components_of_a_long_chain(spark):
    n = 40
    edges = [(f"n{i:03d}", f"n{i + 1:03d}") for i in range(n - 1)] + [("x1", "x2")]
    nodes = spark.createDataFrame([(f"n{i:03d}",) for i in range(n)] + [("x1",), ("x2",), ("solo",)], "node string")
    e = spark.createDataFrame(edges, "src string, dst string")
    got = {r.node: r.label for r in gr.connected_components(nodes, e).collect()}
    assert set(got.values()) == {"n000", "x1", "solo"}
    assert got["n039"] == "n000"


def test_components_of_a_chain_in_falling_order_settle_quickly(spark, monkeypatch):
    n = 400
    chain = [0, *range(n - 1, 0, -1)]
    e = spark.createDataFrame(list(zip(chain, chain[1:])), "src long, dst long")
    rounds = []
    step = gr._link_smaller
    monkeypatch.setattr(gr, "_link_smaller", lambda links: rounds.append(1) or step(links))
    got = gr.connected_components(spark.range(n).toDF("node"), e).collect()
    assert {r.label for r in got} == {0} and len(got) == n
    assert len(rounds) < 15


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_graph_jobs_match_brute_force(spark, data_root, folder):
    base = f"{data_root}/{folder}"
    books = read_table(spark, base, "books")
    edges = [(r.src, r.dst) for r in gr.related_edges(books).collect()]
    nodes = {r.asin for r in books.select("asin").distinct().collect()}
    expected = _python_components(nodes, edges)
    got = {r.asin: (r.component, r.size) for r in enrich_plans.related_book_components(spark, base).collect()}
    assert got == expected
    hops = {(r.asin, r.reached_asin): r.hops for r in enrich_plans.related_books_within_hops(spark, base, h=2).collect()}
    assert hops == _python_hops(edges, 2)


def test_global_numbering_matches_a_single_window(spark):
    random.seed(7)
    rows = [(random.randint(0, 50), f"k{i}") for i in range(3000)]
    df = spark.createDataFrame(rows, "a int, k string").repartition(7)
    got = {r.k: r.n for r in with_row_number(df, [F.desc("a"), "k"], name="n", num_partitions=5).collect()}
    w = Window.orderBy(F.desc("a"), "k")
    expected = {r.k: r.n for r in df.select("k", F.row_number().over(w).alias("n")).collect()}
    assert got == expected


def test_review_csv_round_trip(spark, tmp_path):
    # Made-up reviews holding quotes, commas, CR/LF, leading zeros and blanks.
    rows = [
        (1, "0012345678", None, 5, 'say ""hi"", ok', "01 2, 2014", "U1", 'Ann "A", B', "s", 1388620800),
        (2, "B000000001", None, 3, "line one\nline two\r\nend", "01 3, 2014", None, None, None, None),
        (3, "B000000002", "[1, 2]", None, "  padded  ", "01 4, 2014", "U3", "Émile", "汉字 😀", 1388793600),
        (4, "B000000003", None, 1, "", "01 5, 2014", "U4", "x", "", 1),
    ]
    df = spark.createDataFrame(rows, REVIEWS_SCHEMA)
    path = str(tmp_path / "reviews_csv")
    files.write_csv(df.coalesce(1), path)
    back = files.load_reviews_csv(spark, path, str(tmp_path / "reviews_table"))
    assert back.columns == df.columns
    expected = sorted(tuple(None if v == "" else v for v in r) for r in df.collect())
    assert sorted(tuple(r) for r in back.collect()) == expected
    scanned = files.scan_reviews_lenient(spark, path + "/" + [f for f in os.listdir(path) if f.endswith(".csv")][0])
    good, bad = files.split_malformed(scanned, str(tmp_path / "scan"))
    assert good.count() == 4 and bad.count() == 0
    assert set(good.dtypes) == {(c, "string") for c in df.columns}


def test_lenient_scan_flags_malformed_records(spark, tmp_path):
    path = tmp_path / "m.csv"
    path.write_text('a,b,c\n1,x,y\n2,"p ""q"", r",z\n3,too,many,fields\n4,few\n5,"multi\nline",w\n6,,""\n')
    kept_nulls, bad = files.split_malformed(files.scan_reviews_lenient(spark, str(path)), str(tmp_path / "s1"))
    assert sorted(tuple(r) for r in kept_nulls.collect()) == [
        ("1", "x", "y"), ("2", 'p "q", r', "z"), ("5", "multi\nline", "w"), ("6", None, None),
    ]
    assert bad.count() == 2
    kept, _ = files.split_malformed(
        files.scan_reviews_lenient(spark, str(path), keep_empty_strings=True), str(tmp_path / "s2")
    )
    assert ("6", None, "") in [tuple(r) for r in kept.collect()]


def test_books_json_and_bookinfo_csv_round_trips(spark, odd, tmp_path):
    books = read_table(spark, odd, "books")
    files.write_books_json(books, str(tmp_path / "books"))
    back = files.read_books_json(spark, str(tmp_path / "books"))
    def key(r):
        return r.seq

    assert sorted(back.collect(), key=key) == sorted(books.collect(), key=key)
    info = read_table(spark, odd, "bookinfo")
    files.append_bookinfo_csv(info, str(tmp_path / "info"))
    files.append_bookinfo_csv(info, str(tmp_path / "info"))
    read = files.read_bookinfo_csv(spark, str(tmp_path / "info"))
    expected = sorted(tuple(None if v == "" else v for v in r) for r in info.collect()) * 2
    assert sorted(tuple(r) for r in read.collect()) == sorted(expected)


def _land(df, folder, parts):
    bounds = df.agg(F.min("seq"), F.max("seq")).first()
    lo, hi = bounds[0], bounds[1]
    width = (hi - lo) // parts + 1
    steps = []
    for i in range(parts):
        a, b = lo + i * width, lo + (i + 1) * width
        steps.append(lambda a=a, b=b: df.where((F.col("seq") >= a) & (F.col("seq") < b)).coalesce(1).write.mode("append").parquet(folder))
    return steps


def test_streams_equal_their_batch_twins_across_a_restart(spark, odd, tmp_path):
    logs = read_table(spark, odd, "request_logs")
    landing = str(tmp_path / "landing")
    steps = _land(logs, landing, 4)
    runs = {
        "daily": lambda: jobs.stream_daily_traffic(spark, landing, str(tmp_path / "d"), str(tmp_path / "dc")),
        "heat": lambda: jobs.stream_heatmap(spark, landing, str(tmp_path / "h"), str(tmp_path / "hc")),
        "top": lambda: jobs.stream_top_viewed(spark, landing, str(tmp_path / "t"), str(tmp_path / "tc")),
        "user": lambda: jobs.stream_top_viewed_per_user(spark, landing, str(tmp_path / "u"), str(tmp_path / "uc")),
        "ingest": lambda: jobs.stream_log_ingest(spark, landing, str(tmp_path / "i"), str(tmp_path / "ic")),
    }
    for s in steps[:2]:
        s()
    for run in runs.values():
        run()
    for s in steps[2:]:
        s()
    out = {name: run() for name, run in runs.items()}
    daily = {(r.window_start.date(), r.cnt) for r in out["daily"].collect()}
    assert daily == {(r.date, r.cnt) for r in tr.daily_traffic(logs).collect()}
    heat = {(r.day, r.hour, r.value) for r in out["heat"].collect()}
    grid = tr.heatmap_grid(tr.heatmap_events(logs)).where("value > 0")
    assert heat == {tuple(r) for r in grid.collect()}
    top = {tuple(r) for r in out["top"].collect()}
    counts = tr.view_counts(logs).orderBy(F.desc("views"), "first_seq").limit(5).collect()
    assert top == {(i + 1, r.asin, r.views) for i, r in enumerate(counts)}
    user = {tuple(r) for r in out["user"].collect()}
    assert user == {tuple(r) for r in tr.top_viewed_per_user(logs).collect()}
    ingest = sorted(tuple(r) for r in out["ingest"].collect())
    assert ingest == sorted(tuple(r) for r in tr.typed_log(logs).collect())


def test_review_streams_equal_batch(spark, odd, tmp_path):
    reviews = read_table(spark, odd, "reviews")
    landing = str(tmp_path / "reviews")
    reviews.withColumn("seq", F.col("idx")).drop("seq").write.parquet(landing + "/part0")
    got = jobs.stream_book_rating(spark, landing + "/part0", str(tmp_path / "o"), str(tmp_path / "c"))
    assert {tuple(r) for r in got.collect()} == {tuple(r) for r in rv.book_rating(reviews).collect()}
    subs = read_table(spark, odd, "review_submissions")
    sub_landing = str(tmp_path / "subs")
    steps = _land(subs, sub_landing, 3)
    steps[0]()

    table = str(tmp_path / "table")
    reviews.write.parquet(table)

    def run():
        return jobs.stream_review_append(
            spark, sub_landing, table, str(tmp_path / "ra"), str(tmp_path / "rc"), "2024-05-02"
        )

    run()
    for s in steps[1:]:
        s()
    streamed = sorted(tuple(r) for r in run().collect())
    from quire.operators.updates import review_submission

    batch, new_rows = review_submission(subs, reviews, "2024-05-02")
    assert streamed == sorted(tuple(r) for r in batch.collect())
    grown, expected = spark.read.parquet(table), reviews.unionByName(new_rows)
    assert grown.exceptAll(expected).isEmpty() and expected.exceptAll(grown).isEmpty()
