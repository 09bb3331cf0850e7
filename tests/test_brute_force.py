"""Whole-table checks against plain-Python versions of the same rules."""

from __future__ import annotations

import json
import math
from collections import defaultdict

import numpy as np
import pytest

from quire.plans import catalogue as catalogue_plans
from quire.plans import traffic as traffic_plans
from quire.sources.tables import read_table

LISTS = ("also_bought", "also_viewed", "buy_after_viewing")


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_book_overview(spark, data_root, folder):
    base = f"{data_root}/{folder}"
    books = read_table(spark, base, "books").collect()
    reviews = read_table(spark, base, "reviews").select("asin", "overall").collect()
    ids = {b.asin for b in books}
    first = {}
    for b in sorted(books, key=lambda b: b.seq):
        first.setdefault(b.asin, b)
    counts, ratings = defaultdict(int), defaultdict(list)
    for r in reviews:
        counts[r.asin] += 1
        if r.overall is not None:
            ratings[r.asin].append(r.overall)
    got = {r.asin: r for r in catalogue_plans.book_overview(spark, base).collect()}
    assert set(got) == ids
    for asin, b in first.items():
        g = got[asin]
        assert (g.title, g.price) == (b.title, b.price)
        assert g.review_count == counts[asin]
        expected = float(np.round(np.mean(ratings[asin]) * 100) / 100) if ratings[asin] else None
        assert g.rating == expected
        for name in LISTS:
            lst = b.related[name] if b.related is not None else None
            want = sorted({x for x in (lst or []) if x in ids})
            assert getattr(g, name) == want


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_catalogue_rank_assignment(spark, data_root, folder):
    base = f"{data_root}/{folder}"
    books = sorted(read_table(spark, base, "books").collect(), key=lambda b: b.seq)
    shelves = sorted(read_table(spark, base, "shelf_categories").collect(), key=lambda s: s.pos)
    lowest = {}
    for b in books:
        lowest.setdefault(b.asin, b.seq)
    received = defaultdict(list)  # seq -> [(pos, rank, category)]
    for s in shelves:
        holders = [
            b for b in books
            if any(p is not None and s.category in p for p in (b.categories or []))
        ][:10]
        for rank, b in enumerate(holders, start=1):
            received[lowest[b.asin]].append((s.pos, rank, s.category))
    got = {r.seq: r.salesRank for r in catalogue_plans.catalogue_rank_assignment(spark, base).collect()}
    assert set(got) == {b.seq for b in books}
    for b in books:
        if received[b.seq]:
            pos, rank, category = max(received[b.seq])
            assert got[b.seq] == {category: rank}
        else:
            assert got[b.seq] == b.salesRank


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_search_keyword_counts(spark, data_root, folder):
    base = f"{data_root}/{folder}"
    logs = read_table(spark, base, "request_logs").select("response").collect()
    searches, results = defaultdict(int), defaultdict(list)
    for r in logs:
        try:
            payload = json.loads(r.response) if r.response is not None else None
        except ValueError:
            continue
        if not isinstance(payload, dict) or "search_keyword" not in payload:
            continue
        kw = payload["search_keyword"]
        kw = None if kw is None else (kw if isinstance(kw, str) else json.dumps(kw))
        searches[kw] += 1
        n = payload.get("results_length")
        if isinstance(n, (int, float)) and not isinstance(n, bool):
            results[kw].append(float(n))
    got = {r.keyword: (r.searches, r.avg_results) for r in traffic_plans.search_keyword_counts(spark, base).collect()}
    assert set(got) == set(searches)
    for kw, n in searches.items():
        avg = sum(results[kw]) / len(results[kw]) if results[kw] else None
        assert got[kw][0] == n
        if avg is None:
            assert got[kw][1] is None
        else:
            assert math.isclose(got[kw][1], avg, rel_tol=1e-9)
