"""Jobs over files end to end: exports in, stored results and text out."""

from __future__ import annotations

import glob
import os

import pytest

from quire.plans import catalogue as catalogue_plans
from quire.plans import reviews as review_plans
from quire.plans import traffic as traffic_plans
from quire.sources import files
from quire.sources.tables import BOOKS_SCHEMA, REVIEWS_SCHEMA, read_table


def test_correlation_job_over_exported_files(spark, tmp_path):
    books = spark.createDataFrame(
        [
            (a, None, None, None, None, p, None, None, None, None, i)
            for i, (a, p) in enumerate([("B1", 10.0), ("B2", 4.0), ("03", 1.0), ("B4", None), ("B5", 7.0)])
        ],
        BOOKS_SCHEMA,
    )
    reviews = spark.createDataFrame(
        [
            (0, "B1", None, 5, "good good book", "01 1, 2014", "u", "n", "s", 1),
            (1, "B1", None, 5, "Good  read", "01 1, 2014", "u", "n", "s", 1),
            (2, "B2", None, 5, None, "01 1, 2014", "u", "n", "s", 1),
            (3, "B2", None, 5, "bad book ", "01 1, 2014", "u", "n", "s", 1),
            (4, "03", None, 5, "book", "01 1, 2014", "u", "n", "s", 1),
            (5, "B4", None, 5, "good, book", "01 1, 2014", "u", "n", "s", 1),
        ],
        REVIEWS_SCHEMA,
    )
    files.write_books_json(books, str(tmp_path / "books"))
    files.write_csv(reviews.coalesce(1), str(tmp_path / "reviews"))
    written = glob.glob(str(tmp_path / "reviews" / "*.csv"))[0]
    csv = str(tmp_path / "reviews_with_bad_line.csv")
    with open(written, encoding="utf-8", newline="") as src, open(
        csv, "w", encoding="utf-8", newline=""
    ) as dst:
        dst.write(src.read())
        # A made-up malformed record (too many fields) that must be dropped.
        dst.write("9,B1,,1,x,y,z,w,v,u,extra\n")
    out = str(tmp_path / "out")
    result = review_plans.price_review_correlation_job(spark, str(tmp_path / "books"), csv, out)
    row = result.first()
    assert row.n_books == 3
    assert row.pearson == pytest.approx(0.9958705949, abs=1e-10)
    line = open(glob.glob(os.path.join(out, "line", "part-*"))[0], encoding="utf-8").read()
    assert line.strip() == f"Pearson Correlation: {row.pearson}"


def test_dashboard_stores_every_part(spark, odd, tmp_path):
    out = str(tmp_path / "dash")
    grid, trend, top = traffic_plans.dashboard(
        spark, odd, start="2024-03-01", end="2024-03-15", out_dir=out
    )
    logs = read_table(spark, odd, "request_logs")
    tsv = files.read_heatmap_tsv(spark, os.path.join(out, "heatmap_tsv"))
    assert tsv.count() == 168
    assert tsv.agg({"value": "sum"}).first()[0] == logs.count()
    assert sorted(tuple(r) for r in tsv.collect()) == sorted(
        (r.day, r.hour, r.value) for r in grid.collect()
    )
    assert trend.count() == 14
    assert 0 < top.count() <= 5


def test_home_page_stores_ranked_list(spark, odd, tmp_path):
    shelves, ranked = catalogue_plans.home_page(spark, odd, out_dir=str(tmp_path / "home"))
    books = read_table(spark, odd, "books")
    assert ranked.count() == books.where("salesRank IS NOT NULL").count()
    assert shelves.groupBy("category").count().where("count > 10").count() == 0
