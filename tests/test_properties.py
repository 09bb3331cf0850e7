"""Properties: tokenisation against plain Python, results independent of partitioning,
idempotent batch inserts."""

from __future__ import annotations

import re

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from quire.functions import review_length, review_tokens
from quire.operators import catalogue as cat
from quire.operators import reviews as rv
from quire.operators import text as tx
from quire.operators import traffic as tr
from quire.operators import updates as up
from quire.sources.tables import read_table, work_dir

SEPARATORS = " \t\n\x0b\f\r"


def _python_tokens(text):
    t = (text or "").lower()
    if t and all(ch in SEPARATORS for ch in t):
        return []
    return re.split(r"[ \t\n\x0b\f\r]", re.sub(r"[ \t\n\x0b\f\r]+$", "", t))


def _python_length(text):
    return 0 if text is None else len(text.split(" "))


texts = st.lists(
    st.one_of(
        st.none(),
        st.text(alphabet=st.sampled_from(list("aB, .é " + SEPARATORS)), max_size=12),
    ),
    min_size=1,
    max_size=25,
)


@settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(texts)
def test_tokens_and_lengths_match_plain_python(spark, values):
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "i int, t string")
    rows = df.select("i", review_tokens("t").alias("toks"), review_length("t").alias("n")).collect()
    for r in rows:
        assert r.toks == _python_tokens(values[r.i])
        assert r.n == _python_length(values[r.i])


def _rows(df):
    return sorted(tuple(str(v) for v in r) for r in df.collect())


def test_results_do_not_depend_on_partitioning(spark, odd):
    books = read_table(spark, odd, "books")
    reviews = read_table(spark, odd, "reviews")
    logs = read_table(spark, odd, "request_logs")
    shelves = read_table(spark, odd, "shelf_categories")
    jobs = [
        lambda b, r, l: rv.book_rating_stats(r),
        lambda b, r, l: rv.price_and_review_length(b, r),
        lambda b, r, l: cat.browse_pages(b, size=7),
        lambda b, r, l: cat.assign_category_ranks(b, shelves),
        lambda b, r, l: cat.book_overview(b, r),
        lambda b, r, l: tr.top_viewed_per_user(l),
        lambda b, r, l: tr.heatmap_grid(tr.heatmap_events(l)),
        lambda b, r, l: tx.rank_vocabulary(tx.term_totals(tx.build_corpus(r, work_dir(spark, "terms")).tf), 50),
    ]
    for job in jobs:
        base = _rows(job(books, reviews, logs))
        shuffled = _rows(
            job(
                books.repartition(5, F.rand(1)),
                reviews.repartition(3, F.rand(2)),
                logs.repartition(7, F.rand(3)),
            )
        )
        assert base == shuffled


def test_repeating_a_book_batch_adds_nothing(spark, odd):
    books = read_table(spark, odd, "books")
    subs = read_table(spark, odd, "book_submissions")
    _, new_rows = up.book_submission(subs, books)
    grown = books.unionByName(new_rows)
    _, again = up.book_submission(subs, grown)
    assert again.count() == 0
    result, _ = up.book_submission(subs, books)
    assert result.count() == subs.count()


# Made-up page text: letters, spaces, entities' characters and line breaks.
titles = st.text(alphabet=st.sampled_from(list("ab Zé&<>\"'\n")), min_size=0, max_size=20)


@settings(max_examples=50, deadline=None)
@given(titles, titles)
def test_page_extraction_recovers_escaped_text(title, author):
    import html

    from quire.functions.html import element_text

    page = (
        "<html><head><script>var x = '<h1 id=\"title\">decoy</h1>';</script></head><body>"
        f"<h1 id=\"title\"><b>{html.escape(title)}</b></h1>"
        f"<span class=\"author\">no</span><span class=\"author notFaded\">{html.escape(author)}</span>"
        "</body></html>"
    )
    assert element_text(page, "h1", "id", "title") == title.replace("\n", "")
    assert element_text(page, "span", "class", "author notFaded") == author.replace("\n", "")
