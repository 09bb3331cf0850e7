"""Scraped book details: page extraction and review enrichment.

Title and author are taken from stored product pages. Only this step runs
Python on the executors (an HTML parser per page, in Arrow batches through
`mapInPandas`); everything around it is built-in Spark.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quire.functions.html import element_texts
from quire.operators.updates import id_list_pieces

# Where the product page keeps its details: (tag, attribute, exact value).
TITLE_SELECTOR = ("h1", "id", "title")
AUTHOR_SELECTOR = ("span", "class", "author notFaded")


def latest_pages(pages: DataFrame) -> DataFrame:
    """The most recently fetched page of each asin (ties broken by the page text)."""
    return pages.groupBy("asin").agg(
        F.max_by("html", F.struct("fetched_at", "html")).alias("html")
    )


def extract_title_author(
    pages: DataFrame,
    title_selector: tuple[str, str, str] = TITLE_SELECTOR,
    author_selector: tuple[str, str, str] = AUTHOR_SELECTOR,
    keep: tuple[str, ...] = ("asin",),
) -> DataFrame:
    """`title` and `author` of each page beside the columns to `keep`; NULL where the element is missing."""

    def extract(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for b in batches:
            found = [element_texts(h, title_selector, author_selector) for h in b["html"]]
            yield b[list(keep)].assign(title=[t for t, _ in found], author=[a for _, a in found])

    text = F.lit(None).cast("string")
    schema = pages.select(*keep, text.alias("title"), text.alias("author")).schema
    return pages.select(*keep, "html").mapInPandas(extract, schema)


def scrape_bookinfo(lines: DataFrame, pages: DataFrame) -> DataFrame:
    """For every listed id: status and extracted title and author.

    Ids are the non-empty comma-separated pieces of each line. Only
    listed pages are parsed, each once, however often its id is listed. status is 'ok', or the first
    failure of 'no_page', 'no_title', 'no_author'; failures carry no values.
    """
    ids = id_list_pieces(lines, keep_empty=False)
    listed = latest_pages(pages.join(ids, "asin", "left_semi"))
    details = extract_title_author(listed).withColumn("_page", F.lit(True))
    joined = ids.join(details, "asin", "left")
    status = (
        F.when(F.col("_page").isNull(), F.lit("no_page"))
        .when(F.col("title").isNull(), F.lit("no_title"))
        .when(F.col("author").isNull(), F.lit("no_author"))
        .otherwise(F.lit("ok"))
    )
    out = joined.withColumn("status", status)
    ok = F.col("status") == "ok"
    return out.select(
        "line_no",
        "pos",
        "asin",
        "status",
        F.when(ok, F.col("title")).alias("title"),
        F.when(ok, F.col("author")).alias("author"),
    )


def choose_bookinfo(bookinfo: DataFrame) -> DataFrame:
    """One `(asin, title, author)` per asin: the smallest pair, empty text as NULL."""
    cleaned = bookinfo.select(
        "asin",
        F.when(F.col("title") != "", F.col("title")).alias("title"),
        F.when(F.col("author") != "", F.col("author")).alias("author"),
    )
    return cleaned.groupBy("asin").agg(F.min(F.struct("title", "author")).alias("p")).select(
        "asin", "p.title", "p.author"
    )


def enrich_reviews(reviews: DataFrame, bookinfo: DataFrame) -> DataFrame:
    """Every review with its book's scraped title and author (NULL when unknown)."""
    info = choose_bookinfo(bookinfo)
    cols = reviews.columns
    joined = reviews.join(info, "asin", "left")
    after_asin = cols[: cols.index("asin") + 1] + ["title", "author"] + cols[cols.index("asin") + 1 :]
    return joined.select(*after_asin)
