"""Results that must not depend on the session's time zone or on line ends inside text."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from quire.functions.numeric import parse_form_number
from quire.functions.text import fold_name, review_tokens
from quire.functions.traffic import admin_flag
from quire.operators import traffic as tr
from quire.sources import files
from quire.sources.tables import work_dir


@pytest.fixture
def los_angeles(spark):
    spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
    yield spark
    spark.conf.set("spark.sql.session.timeZone", "UTC")


def test_days_and_hours_are_utc(los_angeles):
    # 2024-03-05 00:30, 2024-03-05 23:59:59.5 and 2024-03-06 00:00 UTC
    rows = [(1, 1709598600.0), (2, 1709683199.5), (3, 1709683200.0)]
    logs = los_angeles.createDataFrame(rows, "seq long, time_stamp double").withColumns({"query": F.lit("/book/B1"), "user_id": F.lit("7")})
    days = {str(r.date): r.cnt for r in tr.daily_traffic(logs).collect()}
    assert days == {"2024-03-05": 2, "2024-03-06": 1}
    filled = {str(r.date): r.cnt for r in tr.daily_traffic_filled(logs, "2024-03-04", "2024-03-06").collect()}
    assert filled == {"2024-03-04": 0, "2024-03-05": 2}
    assert {r.seq: (r.day, r.hour) for r in tr.heatmap_events(logs).collect()} == {1: (2, 0), 2: (2, 23), 3: (3, 0)}
    assert {r.seq for r in tr.filter_logs(logs, "2024-03-14").collect()} == {3}


def test_day_filter_reaches_the_scan(spark, data_root, capsys):
    logs = spark.read.parquet(f"{data_root}/sf0.01/request_logs.parquet")
    tr.daily_traffic_filled(logs, "2024-03-04", "2024-03-06").explain()
    assert "GreaterThanOrEqual(time_stamp" in capsys.readouterr().out


def test_only_the_end_of_a_text_is_its_end(spark):
    def one(column):
        return spark.range(1).select(column).first()[0]

    assert one(review_tokens(F.lit("abc  "))) == ["abc", " "]
    assert one(review_tokens(F.lit(" \u0085"))) == ["", "\u0085"]
    assert one(fold_name(F.lit("A \n"))) == "a \n"
    assert one(parse_form_number(F.lit("\t12\n"))) == 12.0
    assert one(parse_form_number(F.lit("12\u0085"))) is None
    assert one(admin_flag(F.lit("true\t"))) is True


def test_search_counts_take_only_whole_objects_and_numbers(spark):
    texts = ['{"search_keyword": "a", "results_length": 4}', '{"search_keyword": "a", "results_length": "NaN"}', '{"search_keyword": "a", "results_length": 9} junk', "x", None]
    logs = spark.createDataFrame([(t,) for t in texts], "response string")
    assert [tuple(r) for r in tr.search_keyword_counts(logs).collect()] == [("a", 2, 4.0)]


def test_bookinfo_fields_keep_their_line_breaks(spark):
    rows = [("B1", 'a\nb\r\nc "q", d', "x\r"), ("B2", " spaced ", "é")]
    path = work_dir(spark, "bookinfo-round-trip")
    files.append_bookinfo_csv(spark.createDataFrame(rows, "asin string, title string, author string"), path)
    assert sorted(map(tuple, files.read_bookinfo_csv(spark, path).collect())) == rows
