"""Every job with a SQL statement of its result agrees with DuckDB running it."""

from __future__ import annotations

import pytest

from quire.plans import catalogue, enrich, readers, repair, reviews, text, traffic, updates
from tests.conftest import assert_same_rows, duck

CASES = {
    "books_by_id": (catalogue.books_by_id, catalogue.BOOKS_BY_ID_SQL),
    "search_books": (catalogue.search_books, catalogue.SEARCH_BOOKS_SQL),
    "books_in_category": (catalogue.books_in_category, catalogue.BOOKS_IN_CATEGORY_SQL),
    "category_badges": (catalogue.category_badges, catalogue.CATEGORY_BADGES_SQL),
    "category_menu": (catalogue.category_menu, catalogue.CATEGORY_MENU_SQL),
    "distinct_book_ids": (catalogue.distinct_book_ids, catalogue.DISTINCT_BOOK_IDS_SQL),
    "related_books": (catalogue.related_books, catalogue.RELATED_BOOKS_SQL),
    "browse_pages": (catalogue.browse_pages, catalogue.BROWSE_PAGES_SQL),
    "assign_category_ranks": (catalogue.assign_category_ranks, catalogue.ASSIGN_CATEGORY_RANKS_SQL),
    "ranked_books": (catalogue.ranked_books, catalogue.RANKED_BOOKS_SQL),
    "home_page_shelves": (catalogue.home_page_shelves, catalogue.HOME_PAGE_SHELVES_SQL),
    "category_leaderboard": (reviews.category_leaderboard, reviews.CATEGORY_LEADERBOARD_SQL),
    "leaderboard_refresh": (reviews.leaderboard_refresh, reviews.LEADERBOARD_REFRESH_SQL),
    "avg_review_length": (reviews.avg_review_length, reviews.AVG_REVIEW_LENGTH_SQL),
    "price_and_review_length": (reviews.price_and_review_length, reviews.PRICE_AND_REVIEW_LENGTH_SQL),
    "price_review_length_correlation": (
        reviews.price_review_length_correlation_tables,
        reviews.PRICE_REVIEW_LENGTH_CORRELATION_SQL,
    ),
    "book_rating": (reviews.book_rating, reviews.BOOK_RATING_SQL),
    "book_rating_stats": (reviews.book_rating_stats, reviews.BOOK_RATING_STATS_SQL),
    "reviews_for_books": (reviews.reviews_for_books, reviews.REVIEWS_FOR_BOOKS_SQL),
    "account_review_counts": (reviews.account_review_counts, reviews.ACCOUNT_REVIEW_COUNTS_SQL),
    "viewed_vs_reviewed": (traffic.viewed_vs_reviewed, traffic.VIEWED_VS_REVIEWED_SQL),
    "log_ingest": (traffic.log_ingest, traffic.LOG_INGEST_SQL),
    "book_views": (traffic.book_views, traffic.BOOK_VIEWS_SQL),
    "daily_book_views": (traffic.daily_book_views, traffic.DAILY_BOOK_VIEWS_SQL),
    "daily_traffic": (traffic.daily_traffic, traffic.DAILY_TRAFFIC_SQL),
    "daily_traffic_filled": (traffic.daily_traffic_filled, traffic.DAILY_TRAFFIC_FILLED_SQL),
    "filter_logs": (traffic.filter_logs, traffic.FILTER_LOGS_SQL),
    "heatmap_events": (traffic.heatmap_events, traffic.HEATMAP_EVENTS_SQL),
    "top_viewed_books": (traffic.top_viewed_books, traffic.TOP_VIEWED_BOOKS_SQL),
    "top_viewed_per_user": (traffic.top_viewed_per_user, traffic.TOP_VIEWED_PER_USER_SQL),
    "traffic_dashboard": (traffic.traffic_dashboard, traffic.TRAFFIC_DASHBOARD_SQL),
    "term_idf": (text.term_idf, text.TERM_IDF_SQL),
    "vocabulary": (text.vocabulary, text.VOCABULARY_SQL),
    "account_registration": (updates.account_registration, updates.ACCOUNT_REGISTRATION_SQL),
    "resolve_accounts": (updates.resolve_accounts, updates.RESOLVE_ACCOUNTS_SQL),
    "load_id_list": (updates.load_id_list, updates.LOAD_ID_LIST_SQL),
    "drop_scraped_ids": (updates.drop_scraped_ids, updates.DROP_SCRAPED_IDS_SQL),
    "bookinfo_enrichment": (enrich.bookinfo_enrichment_tables, enrich.BOOKINFO_ENRICHMENT_SQL),
    "most_helpful_reviews": (reviews.most_helpful_reviews, reviews.MOST_HELPFUL_REVIEWS_SQL),
    "category_daily_views": (traffic.category_daily_views, traffic.CATEGORY_DAILY_VIEWS_SQL),
    "reviewer_activity": (reviews.reviewer_activity, reviews.REVIEWER_ACTIVITY_SQL),
    "book_overview": (catalogue.book_overview, catalogue.BOOK_OVERVIEW_SQL),
    "review_tokens": (text.review_tokens, text.REVIEW_TOKENS_SQL),
    "tfidf_map_by_review": (text.tfidf_map_by_review, text.TFIDF_MAP_BY_REVIEW_SQL),
    "review_submission": (updates.review_submission, updates.REVIEW_SUBMISSION_SQL),
    "book_submission": (updates.book_submission, updates.BOOK_SUBMISSION_SQL),
    "tfidf_score_submissions": (text.tfidf_score_submissions, text.TFIDF_SCORE_SUBMISSIONS_SQL),
    "term_counts": (text.term_counts, text.TERM_COUNTS_SQL),
    "review_tfidf": (text.review_tfidf, text.REVIEW_TFIDF_SQL),
    "related_book_components": (
        enrich.related_book_components,
        enrich.RELATED_BOOK_COMPONENTS_SQL,
    ),
    "related_books_within_hops": (
        enrich.related_books_within_hops,
        enrich.RELATED_BOOKS_WITHIN_TWO_HOPS_SQL,
    ),
    "search_keyword_counts": (traffic.search_keyword_counts, traffic.SEARCH_KEYWORD_COUNTS_SQL),
    "reader_recommendations": (readers.reader_recommendations, readers.READER_RECOMMENDATIONS_SQL),
    "recover_lost_reviews": (repair.recover_lost_reviews, repair.RECOVER_LOST_REVIEWS_SQL),
    "recent_traffic_heatmap": (traffic.recent_traffic_heatmap, traffic.RECENT_TRAFFIC_HEATMAP_SQL),
    "site_visits": (readers.site_visits, readers.SITE_VISITS_SQL),
    "store_consistency_check": (repair.store_consistency_check, repair.STORE_CONSISTENCY_CHECK_SQL),
    "next_viewed_books": (readers.next_viewed_books, readers.NEXT_VIEWED_BOOKS_SQL),
    "catalogue_rank_assignment": (
        catalogue.catalogue_rank_assignment,
        catalogue.CATALOGUE_RANK_ASSIGNMENT_SQL,
    ),
}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_job_matches_sql(spark, data_root, folder, name):
    base = f"{data_root}/{folder}"
    job, sql = CASES[name]
    actual = job(spark, base).toPandas()
    expected = duck(base).execute(sql).df()
    assert_same_rows(actual, expected)
