"""Search, linkage, communities, coordination, origins, sharing, forecast and bursts."""

from __future__ import annotations

import hashlib
import hmac
import json
import math
import random
import re
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from quire.operators import bursts, communities, coordination, forecast, history, linkage
from quire.plans import enrich
from quire.sources.tables import REQUEST_LOG_SCHEMA, read_table
from quire.streaming import jobs


def test_origin_skips_own_book_across_days(spark):
    posted = '{"user_comment": "fine", "rating": "4"}'
    rows = [
        (1, 10.0, "GET", "http://x/search", None, "7", None),
        (2, 90_000.0, "GET", "http://x/book/B1", None, "7", None),
        (3, 180_000.0, "GET", "http://x/book/B1?ref=a", None, "7", None),
        (4, 270_000.0, "POST", "http://x/book/B1", posted, "7", None),
        (5, 270_000.0, "POST", "http://x/book/B1", posted, "7", None),
        (6, 270_000.0, "GET", "http://x/bookinfo/1/all", None, "7", None),
        (7, 280_000.0, "POST", "http://x/book/B2", posted, "7", None),
        (8, 1.0, "POST", "http://x/book/B1", posted, "8", None),
    ]
    from quire.operators.origins import review_origins

    found = {r.seq: (r.origin, r.origin_seq) for r in review_origins(spark.createDataFrame(rows, REQUEST_LOG_SCHEMA)).collect()}
    assert found == {4: ("search", 1), 7: ("category", 6), 8: (None, None)}


def _words(text):
    return [w for w in re.split(r"[ \t\n\x0b\f\r!-/:-@\[-`{-~]+", (text or "").lower()) if w]


def _one_away(a, b):
    if abs(len(a) - len(b)) > 1 or a == b:
        return False
    i = next((i for i, (x, y) in enumerate(zip(a, b)) if x != y), min(len(a), len(b)))
    return a[i + 1 :] == b[i + 1 :] or a[i:] == b[i + 1 :] or a[i + 1 :] == b[i:]


def _catalogue(spark, rows):
    return spark.createDataFrame(rows, "asin string, title string, author string, categories array<array<string>>, price double")


def test_records_of_one_work_are_linked(spark):
    rng = random.Random(3)
    names = [f"{a}{b}" for a in ("mor", "tel", "kan", "ziv", "pur", "hol") for b in ("ina", "eso", "uri", "ata", "ek")]
    one, two = [], []
    for i in range(300):
        title, author = " ".join(rng.choices(names, k=4)).title(), f"{rng.choice(names).title()} {rng.choice(names).title()}" if i % 3 else None
        paths = [["Books", rng.choice("ABCDEFG")]]
        if i % 4 != 1:
            one.append((f"B{i}", title, author, paths, 1.0))
        if i % 4 != 0:
            at = rng.randrange(len(title))
            two.append((f"N{i}", title[:at].upper() + title[at + 1 :], author and ", ".join(reversed(author.split())), paths, None))
    # Two equal records each: nothing tells which belongs to which.
    one += [("B900", "Same", None, [["Books"]], 1.0), ("B901", "Same", None, [["Books"]], 1.0), ("B902", None, None, None, 1.0)]
    two += [("N900", "Same", None, [["Books"]], None), ("N901", "Same", None, [["Books"]], None), ("N902", None, None, None, None)]
    a, b = _catalogue(spark, one), _catalogue(spark, two)
    links = linkage.link_records(a, b)
    found = links.collect()
    right = sum(r.asin[1:] == r.other_asin[1:] for r in found)
    assert right >= 0.95 * len(found) and right >= 0.9 * 150
    assert all(0.6 <= r.probability <= 1 for r in found) and not {"B900", "B901", "B902"} & {r.asin for r in found}
    assert len({r.asin for r in found}) == len({r.other_asin for r in found}) == len(found)
    merged = linkage.merge_catalogues(a, b, links)
    assert merged.count() == len(one) + len(two) - len(found)
    assert linkage.link_records(a.limit(0), b).count() == 0


def _modularity(label, edges):
    inside, degree = Counter(), Counter()
    for a, b in edges:
        inside[label[a]] += label[a] == label[b]
        degree[label[a]] += 1
        degree[label[b]] += 1
    return sum(inside[c] / len(edges) - (degree[c] / 2 / len(edges)) ** 2 for c in degree)


def test_communities_find_planted_groups(spark):
    rng = random.Random(1)
    nodes = [f"n{i:03}" for i in range(120)]
    edges = {tuple(sorted(rng.sample(nodes[g * 12 : g * 12 + 12], 2))) for g in range(10) for _ in range(60)} | {tuple(sorted(rng.sample(nodes, 2))) for _ in range(60)}
    frame = spark.createDataFrame([(x,) for x in [*nodes, "alone"]], "node string")
    links = spark.createDataFrame([e[:: rng.choice((1, -1))] for e in edges], "src string, dst string")
    found = communities.communities(frame, links)
    label = {r.node: r.community for r in found.collect()}
    planted = {n: i // 12 for i, n in enumerate(nodes)}
    value = _modularity(label, edges)
    assert value >= 0.95 * _modularity(planted, edges) and label["alone"] == "alone"
    assert communities.modularity(found, links).first().modularity == pytest.approx(value)
    for c in set(label.values()):
        members = {n for n in label if label[n] == c}
        reached, front = {c}, {c}
        while front:
            front = {b for e in edges for a, b in (e, e[::-1]) if a in front and b in members} - reached
            reached |= front
        assert reached == members and c == min(members)
    assert communities.communities(frame, links.limit(0)).where("node != community").count() == 0


@pytest.mark.parametrize("shared", [2, 3])
def test_coordinated_reviewers_match_all_pairs(spark, shared):
    rng = random.Random(shared)
    rows = [(f"r{rng.randrange(60)}", f"b{int(rng.paretovariate(0.7)) % 40}", rng.choice([1, 5, 5])) for _ in range(700)]
    rows += [(f"copy{i}", f"b{b}", 3) for i in range(5) for b in range(4)] + [("twice", "b1", 3), ("twice", "b2", 3), ("twice", "b2", 4), ("again", "b1", 3), ("again", "b2", 3), ("again", "b2", 4)]
    rated = defaultdict(set)
    for who, book, stars in rows:
        rated[who].add((book, stars))
    near = {a: {b for b in rated if a != b and len({x for x, _ in rated[a] & rated[b]}) >= shared} for a in rated}
    left = set(rated)
    while drop := {a for a in left if len(near[a] & left) < 2}:
        left -= drop
    expected = set()
    for a in left:
        group, front = {a}, {a}
        while front:
            front = set().union(*(near[x] & left for x in front)) - group
            group |= front
        expected.add((a, min(group), len(group), len(near[a] & left)))
    reviews = spark.createDataFrame([*rows, (None, "b1", 5), ("r1", "b2", None)], "reviewerID string, asin string, overall int")
    assert {tuple(r) for r in coordination.coordinated_reviewers(reviews, shared).collect()} == expected


def test_forecast_beats_repeating_the_last_week(spark, data_root):
    for folder in ("sf0.01", "sf0.1"):
        hourly = forecast.hourly_requests(read_table(spark, f"{data_root}/{folder}", "request_logs")).cache()
        found = forecast.traffic_forecast(hourly)
        rows = found.collect()
        assert Counter(r.part for r in rows) == {"test": 336, "future": 336} and all(0 <= r.lower <= r.forecast <= r.upper for r in rows)
        error = forecast.forecast_error(found, hourly).first()
        width = sum(r.upper - r.lower for r in rows if r.part == "test") / 336
        assert error.mean_squared_error <= 0.8 * error.repeating_last_week
        assert error.within_bounds >= 0.8 and width <= 5 * error.mean_squared_error**0.5


def test_forecast_without_requests(spark):
    assert forecast.traffic_forecast(forecast.hourly_requests(spark.createDataFrame([], REQUEST_LOG_SCHEMA))).count() == 0


def _bursts(times, least, width):
    """Bursts of one user by looking at every window."""
    times = sorted(times)
    parts = [(i, i + least - 1) for i in range(len(times) - least + 1) if times[i + least - 1][0] - times[i][0] <= width]
    out = []
    for a, b in parts:
        if out and a <= out[-1][1]:
            out[-1][1] = b
        else:
            out.append([a, b])
    return {(times[a][0], times[b][0], b - a + 1) for a, b in out}


@pytest.mark.parametrize("least", [2, 3, 5])
def test_bursts_match_every_window(spark, least):
    rng = random.Random(least)
    rows = [(str(u), float(rng.choice([0, 3600, 7200]) + rng.randrange(-300, 300)), i * 10 + u) for u in range(8) for i in range(rng.randrange(80))]
    found = bursts.request_bursts(spark.createDataFrame(rows, "user_id string, time_stamp double, seq long"), least, 20.0).collect()
    expected = {(u, *b) for u in {r[0] for r in rows} for b in _bursts([r[1:] for r in rows if r[0] == u], least, 20.0)}
    assert {tuple(r) for r in found} == expected and len(found) == len(expected)


def test_alerts_come_with_the_batch_that_completes_a_burst(spark, tmp_path):
    def land(*rows):
        frame = spark.createDataFrame([(seq, at, "GET", "u", None, user, None) for seq, at, user in rows], REQUEST_LOG_SCHEMA)
        frame.coalesce(1).write.mode("append").parquet(f"{tmp_path}/landing")

    def run():
        return {tuple(r) for r in jobs.stream_request_bursts(spark, f"{tmp_path}/landing", f"{tmp_path}/out", f"{tmp_path}/checkpoint").collect()}

    land((1, 86_390.0, "7"), (2, 86_410.0, "7"), (3, 5.0, "None"))
    assert run() == set()
    land((4, 86_400.0, "7"), (5, 90_000.0, "7"))
    assert run() == {("7", 86_390.0, 86_410.0, 3)}
    land((6, 86_460.0, "7"))
    assert run() == {("7", 86_390.0, 86_460.0, 4)}
    alerts = spark.read.parquet(f"{tmp_path}/out/alerts").collect()
    assert {(r.batch, r.requests) for r in alerts} == {(1, 3), (2, 4)}


def test_periods_of_scraped_details(spark):
    def page(title, author="A"):
        return None if title is None else f'<h1 id="title">{title}</h1><span class="author notFaded">{author}</span>'

    # Made-up pages: seconds since 1970, in no order.
    fetches = [("B1", 50, "New"), ("B1", 10, "Old"), ("B1", 20, "Old"), ("B1", 30, None), ("B1", 70, "Old"), ("B2", 10, "Other"), ("B2", 10, "Another"), ("B3", 5, None), (None, 5, "x"), ("B4", None, "x"), ("7", 1, "Number")]
    pages = spark.createDataFrame([(a, t, page(x)) for a, t, x in fetches], "asin string, t long, html string").select("asin", F.timestamp_seconds("t").alias("fetched_at"), "html")
    views = [("B1", 9.5), ("B1", 10.0), ("B1", 49.999), ("B1", 50.0), ("B1", 1e6), ("B2", 9.0), ("B3", 9.0), ("B1", None), ("B1", float("nan")), ("7/?ref=x", 60.0), ("8", 60.0)]
    requests = [("GET", t, f"http://shop.test/book/{a}") for a, t in views] + [("POST", 60.0, "http://shop.test/book/B1"), ("GET", 60.0, None)]
    logs = spark.createDataFrame(requests, "query_type string, time_stamp double, query string")
    found = history.views_in_periods(history.detail_history(pages), logs)
    rows = found.select("asin", "title", "author", F.unix_seconds("valid_from"), F.unix_seconds("valid_to"), "views").collect()
    assert sorted(map(tuple, rows)) == [("7", "Number", "A", 1, None, 1), ("B1", "New", "A", 50, 70, 1), ("B1", "Old", "A", 10, 50, 2), ("B1", "Old", "A", 70, None, 1), ("B2", "Other", "A", 10, None, 0)]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_stored_pages_have_gapless_periods(spark, data_root, folder):
    base = f"{data_root}/{folder}"
    found = enrich.scraped_detail_history(spark, base).toPandas().sort_values(["asin", "valid_from"])
    assert len(found)
    for _, periods in found.groupby("asin"):
        assert list(periods.valid_to[:-1]) == list(periods.valid_from[1:]) and periods.valid_to.isna().iloc[-1]
    first = dict(found.groupby("asin").valid_from.min())
    requests = read_table(spark, base, "request_logs").select("query_type", "query", F.timestamp_seconds("time_stamp").alias("at")).collect()
    viewed = [(m[1], r["at"]) for r in requests if r.query_type == "GET" and (m := re.search("/book/([^/?]*)", r.query or ""))]
    assert found.views.sum() == sum(a in first and at is not None and at >= first[a] for a, at in viewed) > 0
