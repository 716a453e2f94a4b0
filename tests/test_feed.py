"""Typing raw feed lines: dirty lines, the CSV reader, quarantine reasons and
the message round trip."""

from __future__ import annotations

import csv
import io

from pyspark.sql import functions as F

from skyledger.config import read_table
from skyledger.functions.text import unquote_fields
from skyledger.plans.exports import validate_feed
from skyledger.schema import CSV_HEADER, FEED_SCHEMA, FLIGHT_COLUMNS
from skyledger.sources import feed
from tests.compare import same_rows

GOOD = "2008,3,4,2,900,855,1000,950,X1,1,60,55,40,10,5,AAA,BBB,300,0"

# Made-up feed messages covering the dirty cases a topic delivers.
LINES = [
    (1, "Year,Month,DayofMonth,DayOfWeek,DepTime,CRSDepTime,ArrTime,CRSArrTime,UniqueCarrier,"
        "FlightNum,ActualElapsedTime,CRSElapsedTime,AirTime,ArrDelay,DepDelay,Origin,Dest,"
        "Distance,Cancelled\n"),
    (2, GOOD + "\n"),
    (3, GOOD.replace(",0", ",1.00") + "\r\n"),
    (4, GOOD.replace(",10,5,", ",NA,12.00,")),
    (5, "\n"),
    (6, "2008,3,4,2,900\n"),
    (7, GOOD + ",extra\n"),
    (8, GOOD.replace("X1", '"X, Inc"') + "\n"),
    (9, GOOD.replace("X1", '"X9"') + "\n"),
    (10, GOOD.replace(",10,5,", ",inf,-inf,") + "\n"),
    (11, "YEAR,b,c,d,e,f,g,h,i,j,k,l,m,n,o,p,q,r,s\n"),
    (12, GOOD.replace("2008,", "20x8,", 1) + "\n"),
    (13, GOOD.replace(",AAA,", ",,") + "\n"),
    (2, GOOD + "\n"),
]


def _feed(spark):
    rows = [(o, 0, None, v, None) for o, v in LINES]
    return spark.createDataFrame(rows, FEED_SCHEMA)


def test_parse_flight_lines_keeps_good_lines_once(spark):
    got = {r["msg_offset"]: r for r in feed.parse_flight_lines(_feed(spark)).collect()}
    assert sorted(got) == [2, 3, 4, 9, 10]
    assert got[3]["cancelled"] == 1
    assert got[4]["arr_delay"] is None and got[4]["dep_delay"] == 12.0
    assert got[9]["carrier"] == "X9"
    assert got[10]["arr_delay"] is None and got[10]["dep_delay"] is None


def test_quarantine_reasons_cover_the_rest(spark):
    got = {r["msg_offset"]: r["reason"] for r in feed.quarantine(_feed(spark)).collect()}
    assert got == {1: "header", 5: "blank", 6: "short", 7: "long", 8: "long", 11: "header",
                   12: "bad_field", 13: "bad_field"}


def test_no_reason_is_looked_for_in_good_lines(spark):
    plan = feed.quarantine(_feed(spark))._jdf.queryExecution().optimizedPlan().toString()
    condition = next(line for line in plan.splitlines() if "Filter" in line and "regexp_replace" in line)
    assert "RLIKE" in condition[:condition.index("regexp_replace")]


def test_csv_reader_keeps_quoted_commas(spark):
    got = {r["msg_offset"]: r for r in feed.parse_flight_csv(_feed(spark)).collect()}
    assert sorted(got) == [2, 3, 4, 8, 9, 10]
    assert got[8]["carrier"] == "X, Inc"


def test_both_parsers_agree_without_quotes(spark, sf001):
    lines = read_table(spark, sf001, "flight_feed").where(~F.col("value").contains('"'))
    a = feed.parse_flight_lines(lines)
    b = feed.parse_flight_csv(lines)
    assert same_rows(a, b)


def test_each_field_loses_one_pair_of_quotes(spark):
    # Made-up fields; only whole pairs around a field go.
    fields = ['"a"', '""', '"', '"""', 'b"', '"c', '"d"e"', "", ' "f"', '"g"\u2028', '"h\ni"', '"j"']
    want = [f[1:-1] if len(f) >= 2 and f[0] == f[-1] == '"' else f for f in fields]
    lines = spark.createDataFrame([(",".join(fields),), (",".join(fields[::-1]),)], "line string")
    assert [r[0].split(",") for r in lines.select(unquote_fields(F.col("line"))).collect()] == [want, want[::-1]]


def test_dates_are_read_without_a_second_look(spark):
    """Made-up lines; looking at each number again took half of the time to read them."""
    lines = spark.createDataFrame([(1, GOOD.replace("2008,3,4,2", '"+2008",03,4,2') + "\r\n\n"),
                                   (2, GOOD.replace("2008", "99999999999")), (3, GOOD.replace(",3,4,", ",3.0,4,"))],
                                  "msg_offset long, value string")
    dates = feed.typed_lines(lines).select("msg_offset", "year", "month", "day_of_month", "day_of_week")
    assert [tuple(r) for r in dates.orderBy("msg_offset").collect()] == [(1, 2008, 3, 4, 2), (2, None, 3, 4, 2)]
    assert dates._jdf.queryExecution().optimizedPlan().toString().count("RLIKE") == 1


def test_strict_reading_fails_on_a_malformed_line(spark, tmp_path):
    import pytest
    from pyspark.errors import PySparkException
    good = tmp_path / "good"
    good.mkdir()
    (good / "part.txt").write_text(LINES[0][1] + GOOD + "\n\n")
    assert feed.read_flight_lines(spark, str(good), strict=True).count() == 1
    bad = tmp_path / "bad"
    bad.mkdir()
    # a made-up line cut short after five fields
    (bad / "part.txt").write_text(GOOD + "\n" + "2008,3,4,2,900\n")
    assert feed.read_flight_lines(spark, str(bad)).count() == 1
    with pytest.raises(PySparkException):
        feed.read_flight_lines(spark, str(bad), strict=True).count()


def test_csv_keeps_flights_with_unreadable_numbers(spark, tmp_path):
    """Made-up flights: each has one odd number, and none may be lost."""
    plain = {"year": "2008", "month": "1", "day_of_month": "3", "day_of_week": "4", "carrier": "KA",
             "origin": "AAA", "dest": "BBB", "cancelled": "0", "arr_delay": "5", "distance": "300"}
    odd = [{}, {"cancelled": "1.00"}, {"arr_delay": "inf"}, {"distance": "300.0"}, {"carrier": '"K, 1"', "arr_delay": "x"}]
    (tmp_path / "flights.csv").write_text("\n".join(
        [CSV_HEADER, *(",".join({**plain, **o}.get(c, "NA") for c in FLIGHT_COLUMNS) for o in odd)]) + "\n")
    flights = feed.read_flights_csv(spark, str(tmp_path))
    for columns in (["origin"], ["cancelled"], flights.columns):
        assert len(flights.select(*columns).collect()) == 5
    rows = flights.collect()
    assert [r.cancelled for r in rows] == [0, 1, 0, 0, 0] and [r.distance for r in rows] == [300] * 5
    assert [r.arr_delay for r in rows] == [5, 5, None, 5, None] and rows[4].carrier == "K, 1"


def test_rejected_lines_are_counted_by_reason(spark, tmp_path):
    lines = spark.createDataFrame([(1, "year,x"), (2, "a,b"), (3, "c"), (3, "c"), (4, " ")], "msg_offset long, value string")
    counts = validate_feed(spark, lines, str(tmp_path / "out"))
    assert {r["reason"]: r["count"] for r in counts.collect()} == {"header": 1, "short": 2, "blank": 1}
    assert spark.read.parquet(str(tmp_path / "out/reasons")).count() == 3
