"""Properties of the watermark model and the counters on generated clicks."""

from __future__ import annotations

import datetime as dt

from hypothesis import given, settings
from hypothesis import strategies as st

from clickpulse.operators import counters, lateness, windows
from clickpulse.operators import clicks as click_ops

START = dt.datetime(2026, 3, 2, 9)


@settings(max_examples=5, deadline=None)
@given(
    gaps=st.lists(st.integers(min_value=0, max_value=90), min_size=1, max_size=60),
    delays=st.lists(st.integers(min_value=0, max_value=59), min_size=60, max_size=60),
)
def test_no_late_data_drops_nothing(spark, gaps, delays):
    # Click times never go backwards and arrive under a minute later: nothing is late.
    rows, t = [], START
    for i, gap in enumerate(gaps):
        t = t + dt.timedelta(seconds=gap)
        rows.append(("web-clicks", 0, i, t + dt.timedelta(seconds=delays[i]), t, "X", "Y"))
    df = spark.createDataFrame(rows, "topic string, partition int, offset long, timestamp timestamp, click_time timestamp, country string, city string")
    judged = lateness.kept_and_dropped(df).collect()
    assert sum(r.dropped for r in judged) == 0
    plain = {r.click_time: r.click_count for r in windows.second_counts(df).collect()}
    assert {r.click_time: r.kept for r in judged} == plain


@settings(max_examples=5, deadline=None)
@given(hours=st.lists(st.integers(min_value=0, max_value=10_000), min_size=1, max_size=80))
def test_every_counter_sums_to_the_clicks(spark, hours):
    rows = [("f", i, START + dt.timedelta(hours=h, seconds=i), f"C{h % 3}", f"T{h % 5}") for i, h in enumerate(hours)]
    df = spark.createDataFrame(rows, "source_file string, line_no long, click_time timestamp, country string, city string")
    totals = {}
    for r in counters.counter_increments(click_ops.enrich_calendar(df)).collect():
        totals[r.counter] = totals.get(r.counter, 0) + r.click_count
    assert totals == {name: len(hours) for name, _ in counters.COUNTERS}


def _jvm_split(line: str) -> list[str]:
    # String.split(","): split at every comma, then drop trailing empty strings.
    parts = line.split(",")
    while parts and parts[-1] == "":
        parts.pop()
    return parts if line != "" else [""]


@settings(max_examples=8, deadline=None)
@given(st.lists(st.text(alphabet=st.sampled_from([",", "a", "B", " ", "\r", "é", "'"]), max_size=12), min_size=1, max_size=40))
def test_split_matches_jvm_rule(spark, lines):
    from pyspark.sql import functions as F

    from clickpulse.functions import wire

    df = spark.createDataFrame([(i, v) for i, v in enumerate(lines)], "i int, v string")
    got = {r.i: r.f for r in df.select("i", wire.split_fields("v").alias("f")).collect()}
    assert got == {i: _jvm_split(v) for i, v in enumerate(lines)}


def _lenient(y, mo, d, h, mi, s):
    # Month overflow carries into the year, then days, hours, minutes and seconds add up.
    months = y * 12 + mo - 1
    base = dt.datetime(months // 12, months % 12 + 1, 1)
    return base + dt.timedelta(days=d - 1, hours=h, minutes=mi, seconds=s)


@settings(max_examples=8, deadline=None)
@given(
    st.lists(
        st.tuples(
            st.integers(1900, 2100), st.integers(0, 99), st.integers(0, 99),
            st.integers(0, 99), st.integers(0, 99), st.integers(0, 99), st.booleans(),
        ),
        min_size=1, max_size=40,
    )
)
def test_lenient_time_matches_calendar_arithmetic(spark, parts):
    from clickpulse.functions import wire

    texts = []
    for y, mo, d, h, mi, s, pad in parts:
        fmt = "{:04d}-{:02d}-{:02d} {:02d}:{:02d}:{:02d}" if pad else "{}-{}-{} {}:{}:{}"
        texts.append(fmt.format(y, mo, d, h, mi, s) + (".5" if pad else ""))
    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, t string")
    got = {r.i: r.c for r in df.select("i", wire.lenient_timestamp("t").alias("c")).collect()}
    assert got == {i: _lenient(*p[:6]) for i, p in enumerate(parts)}
