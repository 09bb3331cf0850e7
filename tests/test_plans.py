"""Physical plans stay scalable: no cartesian products, Python only for page
parsing, and single-partition exchanges only over aggregates or limits."""

from __future__ import annotations

import re

import pytest

from quire.operators import enrich as enrich_ops
from quire.plans import catalogue, enrich, reviews, text, traffic, updates
from quire.sources.tables import read_table


def _scrape(spark, base):
    return enrich_ops.scrape_bookinfo(
        read_table(spark, base, "scrape_lists"), read_table(spark, base, "book_pages")
    )


JOBS = {
    "books_by_id": catalogue.books_by_id,
    "search_books": catalogue.search_books,
    "books_in_category": catalogue.books_in_category,
    "category_badges": catalogue.category_badges,
    "category_menu": catalogue.category_menu,
    "related_books": catalogue.related_books,
    "browse_pages": catalogue.browse_pages,
    "assign_category_ranks": catalogue.assign_category_ranks,
    "home_page_shelves": catalogue.home_page_shelves,
    "book_overview": catalogue.book_overview,
    "category_leaderboard": reviews.category_leaderboard,
    "correlation": reviews.price_review_length_correlation_tables,
    "book_rating_stats": reviews.book_rating_stats,
    "account_review_counts": reviews.account_review_counts,
    "reviews_for_books": reviews.reviews_for_books,
    "daily_traffic_filled": traffic.daily_traffic_filled,
    "top_viewed_books": traffic.top_viewed_books,
    "top_viewed_per_user": traffic.top_viewed_per_user,
    "viewed_vs_reviewed": traffic.viewed_vs_reviewed,
    "search_keyword_counts": traffic.search_keyword_counts,
    "approx_top_viewed_books": traffic.approx_top_viewed_books,
    "approx_most_rated_books": traffic.approx_most_rated_books,
    "heatmap": traffic.traffic_dashboard,
    "review_tfidf": text.review_tfidf,
    "tfidf_export": text.tfidf_export,
    "tfidf_maps": text.tfidf_map_by_review,
    "vocabulary": text.vocabulary,
    "score_submissions": text.tfidf_score_submissions,
    "review_submission": updates.review_submission,
    "account_registration": updates.account_registration,
    "book_submission": updates.book_submission,
    "drop_scraped_ids": updates.drop_scraped_ids,
    "enrichment": enrich.bookinfo_enrichment_tables,
    "scrape_bookinfo": _scrape,
}

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "MapInPandas", "FlatMapGroupsInPandas")
SAFE_BELOW_SINGLE_PARTITION = (
    "HashAggregate",
    "ObjectHashAggregate",
    "SortAggregate",
    "TakeOrderedAndProject",
    "GlobalLimit",
    "LocalLimit",
    "CollectLimit",
)


def _plan_lines(df) -> list[str]:
    return df._jdf.queryExecution().executedPlan().toString().splitlines()


def _node(line: str) -> str:
    return re.sub(r"^[\s:+\-|*()0-9]*", "", line)


@pytest.mark.parametrize("name", sorted(JOBS))
def test_plan_shape(spark, data_root, name):
    df = JOBS[name](spark, f"{data_root}/sf0.001")
    lines = _plan_lines(df)
    nodes = [_node(ln) for ln in lines]
    assert not any(n.startswith(("CartesianProduct", "BroadcastNestedLoopJoin")) for n in nodes)
    uses_python = any(n.startswith(PYTHON_NODES) for n in nodes)
    assert uses_python == (name == "scrape_bookinfo")
    for i, n in enumerate(nodes):
        if n.startswith("Exchange SinglePartition"):
            below = nodes[i + 1]
            assert below.startswith(SAFE_BELOW_SINGLE_PARTITION), "\n".join(lines)
