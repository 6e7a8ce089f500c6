"""Parsing, splitting, encoding and calendar edges, on small rows built here."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from clickpulse.functions import calendar, wire
from clickpulse.operators import clicks


def _one(spark, expr, value):
    return spark.createDataFrame([(value,)], "v string").select(expr(F.col("v")).alias("x")).first()["x"]


@pytest.mark.parametrize(
    "text,expected",
    [
        ("2018-02-30 00:00:00", dt.datetime(2018, 3, 2)),
        ("2018-06-01 24:00:00", dt.datetime(2018, 6, 2)),
        ("2018-6-1 0:0:0", dt.datetime(2018, 6, 1)),
        ("2018-06-01 00:00:00.789", dt.datetime(2018, 6, 1)),
        ("2026-03-01 33:05:07", dt.datetime(2026, 3, 2, 9, 5, 7)),
        ("2026-13-01 00:00:00", dt.datetime(2027, 1, 1)),
        ("2026-00-00 00:00:00", dt.datetime(2025, 11, 30)),
        ("2018-06-01T00:00:00", None),
        ("1772442153", None),
        ("garbage", None),
        ("", None),
        (None, None),
    ],
)
def test_lenient_timestamp(spark, text, expected):
    assert _one(spark, wire.lenient_timestamp, text) == expected


@pytest.mark.parametrize(
    "text,strict",
    [
        ("2018-06-01 00:00:00", True),
        ("2020-02-29 23:59:59", True),
        ("2018-02-30 00:00:00", False),
        ("2018-06-01 24:00:00", False),
        ("2018-6-1 0:0:0", False),
        ("2018-06-01 00:00:00.789", False),
        ("2018-06-01 00:00:60", False),
        ("2018-06-01 00:00:00\n", False),
    ],
)
def test_strict_time(spark, text, strict):
    assert _one(spark, wire.strict_time_ok, text) is strict


@pytest.mark.parametrize(
    "line,fields",
    [
        ("a,b,c", ["a", "b", "c"]),
        ("a,b,,", ["a", "b"]),
        (",a,,b", ["", "a", "", "b"]),
        ("", [""]),
        (",,,", []),
        ("a,b,,\r", ["a", "b", "", "\r"]),
        ("a,b\n,", ["a", "b\n"]),
        ("x, THE,NASSAU", ["x", " THE", "NASSAU"]),
    ],
)
def test_split_fields(spark, line, fields):
    assert _one(spark, wire.split_fields, line) == fields


# Wire lines made up for the test, including names with commas and non-ASCII letters.
GOLDEN = [
    "2018-06-01 00:00:00,US,Austin",
    "2018-06-01 00:00:00,US,Austin",
    "2018-06-01 00:00:00,US,Dallas",
    "2018-06-01 00:00:01,COLOMBIA,BOGOTÁ",
    "2017-01-01 00:00:00,BAHAMAS, THE,NASSAU",
    "2017-12-31 23:59:59,UNITED STATES,WASHINGTON, D.C.",
    "2018-01-01 01:00:00,FRANCE,PARIS",
    "2018-07-31 00:00:00,SOUTH AFRICA,BLOEMFONTEIN, CAPE TOWN, PRETORIA",
]


def _golden_clicks(spark):
    lines = spark.createDataFrame([(f"f", i + 1, v) for i, v in enumerate(GOLDEN)], "source_file string, line_no long, value string")
    return clicks.enrich_calendar(clicks.line_clicks(lines, "drop"))


def test_golden_counters(spark):
    from clickpulse.operators import counters

    rows = {(r.counter, r.key1, r.key2): r.click_count for r in counters.counter_increments(_golden_clicks(spark)).collect()}
    assert {k[1]: v for k, v in rows.items() if k[0] == "day"} == {"Friday": 4, "Sunday": 2, "Monday": 1, "Tuesday": 1}
    assert {k[1]: v for k, v in rows.items() if k[0] == "hour"} == {"0": 6, "1": 1, "23": 1}
    assert {k[1]: v for k, v in rows.items() if k[0] == "month"} == {"June": 4, "January": 2, "July": 1, "December": 1}
    assert {k[1]: v for k, v in rows.items() if k[0] == "week"} == {"1": 1, "22": 4, "31": 1, "52": 2}
    assert {k[1]: v for k, v in rows.items() if k[0] == "day_of_year"} == {"1": 2, "152": 4, "212": 1, "365": 1}
    assert {k[1]: v for k, v in rows.items() if k[0] == "day_of_month"} == {"1": 6, "31": 2}
    assert {k[1]: v for k, v in rows.items() if k[0] == "year"} == {"2017": 2, "2018": 6}
    places = {(k[1], k[2]): v for k, v in rows.items() if k[0] == "country_city"}
    assert places[("US", "Austin")] == 2
    assert places[("BAHAMAS", " THE")] == 1
    assert places[("UNITED STATES", "WASHINGTON")] == 1
    assert places[("SOUTH AFRICA", "BLOEMFONTEIN")] == 1
    for name, _ in counters.COUNTERS:
        assert sum(v for k, v in rows.items() if k[0] == name) == 8


def test_golden_second_counts(spark):
    from clickpulse.operators import windows

    got = {str(r.click_time): r.click_count for r in windows.second_counts(_golden_clicks(spark)).collect()}
    assert got == {
        "2018-06-01 00:00:01": 3,
        "2017-01-01 00:00:01": 1,
        "2018-01-01 00:00:00": 1,
        "2018-01-01 01:00:01": 1,
        "2018-06-01 00:00:02": 1,
        "2018-07-31 00:00:01": 1,
    }


@pytest.mark.parametrize(
    "day,month,weekday,year,week,doy",
    [
        (dt.date(2017, 1, 1), "January", "Sunday", 2017, 52, 1),
        (dt.date(2018, 12, 31), "December", "Monday", 2018, 1, 365),
        (dt.date(2020, 2, 29), "February", "Saturday", 2020, 9, 60),
        (dt.date(2020, 12, 31), "December", "Thursday", 2020, 53, 366),
        (dt.date(2021, 1, 1), "January", "Friday", 2021, 53, 1),
        (dt.date(2024, 12, 30), "December", "Monday", 2024, 1, 365),
        (dt.date(2027, 1, 1), "January", "Friday", 2027, 53, 1),
    ],
)
def test_calendar_edges(spark, day, month, weekday, year, week, doy):
    t = dt.datetime.combine(day, dt.time(23, 30))
    row = spark.createDataFrame([(t,)], "click_time timestamp").select(*calendar.calendar_columns()).first()
    assert (row.month, row.day, row.year, row.week, row.day_of_year, row.hour) == (month, weekday, year, week, doy, 23)


def test_calendar_ignores_session_zone(spark):
    t = dt.datetime(2024, 12, 31, 23, 30)
    df = spark.createDataFrame([(t,)], "click_time timestamp")
    spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
    try:
        shifted = df.select(F.unix_seconds("click_time").alias("s"), *calendar.calendar_columns()).first()
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    utc = df.select(F.unix_seconds("click_time").alias("s"), *calendar.calendar_columns()).first()
    # The same instant has the same UTC calendar attributes whatever the session zone.
    assert shifted.s == utc.s
    assert (shifted.year, shifted.month, shifted.hour) == (utc.year, utc.month, utc.hour)


def test_encode_round_trip(spark):
    lines = spark.createDataFrame(
        [("f", 1, "2018-6-1 0:0:0,US,Austin"), ("f", 2, "2018-06-01 00:00:00,,"), ("f", 3, "2018-06-01 00:00:00,,Austin"),
         ("f", 4, "2018-06-01 00:00:00,CHAD,N'DJAMENA")],
        "source_file string, line_no long, value string",
    )
    parsed = clicks.line_clicks(lines, "drop")
    encoded = parsed.select("line_no", "click_time", "country", "city", wire.encode_click_line("click_time", "country", "city").alias("line"))
    back = clicks.line_clicks(encoded.select(F.lit("g").alias("source_file"), "line_no", F.col("line").alias("value")))
    assert sorted(map(tuple, parsed.select("line_no", "click_time", "country", "city").collect())) == sorted(
        map(tuple, back.select("line_no", "click_time", "country", "city").collect())
    )
    assert {r.line_no: r.line for r in encoded.collect()}[1] == "2018-06-01 00:00:00,US,Austin"


def test_malformed_fails_with_location(spark):
    # A made-up message that is not a click line.
    lines = spark.createDataFrame([("f", 7, "2018-06-01 00:00:00,US")], "source_file string, line_no long, value string")
    with pytest.raises(Exception, match="too_few_fields"):
        clicks.line_clicks(lines, on_error="fail").collect()


def test_quarantine_reasons(spark):
    from clickpulse.schemas import STORED_MESSAGE

    ts = dt.datetime(2026, 3, 2, 9)
    values = [None, b"", b"2026-03-02 09:00:00,US", b"2026-03-02T09:00:00,US,Austin", b"2026-03-02 09:00:00,US,Austin"]
    msgs = spark.createDataFrame([("t", 0, i, None, v, ts, 0) for i, v in enumerate(values)], STORED_MESSAGE)
    got = {r.offset: r.reason for r in clicks.malformed_messages(msgs).collect()}
    assert got == {0: "empty", 1: "empty", 2: "too_few_fields", 3: "bad_time"}
