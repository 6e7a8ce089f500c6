"""Queries without a plain-SQL answer: checked against exact or brute-force versions."""

from __future__ import annotations

import datetime as dt
import math
import os
import tempfile

from pyspark.sql import functions as F

from clickpulse.operators import approx, clicks, windows
from clickpulse.plans import live, offsets
from clickpulse.sources import generate
from clickpulse.sources.landed import read_landed_lines
from clickpulse.sources.tables import read_table


def test_approx_distinct_within_five_percent(spark, sf001):
    exact = {r.hour_start: r.places for r in live.distinct_places_per_hour(spark, sf001).collect()}
    est = {r.hour_start: r.places for r in live.approx_distinct_places_per_hour(spark, sf001).collect()}
    assert set(est) == set(exact)
    for hour, n in exact.items():
        assert abs(est[hour] - n) <= 0.05 * n


def test_quantiles_rank_error(spark, sf001):
    counts = sorted(r.click_count for r in live.second_counts(spark, sf001).collect())
    row = live.second_count_quantiles(spark, sf001).first()
    n = len(counts)
    assert row.n_seconds == n
    for q, value in ((0.5, row.p50), (0.9, row.p90), (0.99, row.p99)):
        lo = sum(1 for c in counts if c < value)
        hi = sum(1 for c in counts if c <= value)
        target = q * n
        assert lo - 0.01 * n <= target <= hi + 0.01 * n


def test_heavy_hitters_tolerance(spark, sf001):
    c = clicks.message_clicks(read_table(spark, sf001, "click_messages"), "drop")
    exact = {(r.country, r.city): r.click_count for r in c.groupBy("country", "city").count().withColumnRenamed("count", "click_count").collect()}
    n = sum(exact.values())
    found = {(r.country, r.city): r.click_count for r in live.heavy_hitter_places(spark, sf001).collect()}
    for place, k in exact.items():
        if k >= 0.01 * n:
            assert place in found
        if k < 0.009 * n:
            assert place not in found
    for place, k in found.items():
        assert abs(k - exact[place]) <= 0.001 * n


def test_sample_is_seeded_and_unbiased(spark, sf001):
    a = sorted(map(tuple, live.sampled_hourly_estimate(spark, sf001, seed=7).collect()))
    b = sorted(map(tuple, live.sampled_hourly_estimate(spark.newSession(), sf001, seed=7).collect()))
    assert a == b
    exact = {}
    for r in clicks.message_clicks(read_table(spark, sf001, "click_messages"), "drop").select(approx.hour_start().alias("h")).collect():
        exact[r.h] = exact.get(r.h, 0) + 1
    for hour, sampled, estimate in a:
        n = exact[hour]
        sd = math.sqrt(n * 0.01 * 0.99) / 0.01
        assert abs(estimate - n) <= 4 * sd


def test_sample_ignores_partitioning(spark, sf001):
    msgs = read_table(spark, sf001, "click_messages")
    one = approx.keep_sample(msgs.repartition(1), 0.05, 3, clicks.MESSAGE_KEY).select(*clicks.MESSAGE_KEY)
    many = approx.keep_sample(msgs.repartition(13), 0.05, 3, clicks.MESSAGE_KEY).select(*clicks.MESSAGE_KEY)
    assert sorted(map(tuple, one.collect())) == sorted(map(tuple, many.collect()))


def test_generated_live_clicks(spark, sf001):
    places = read_table(spark, sf001, "geo_places")
    a = generate.generate_live_clicks(spark, places, run_minutes=1, seed=5)
    rows = a.collect()
    bursts = {}
    for r in rows:
        bursts.setdefault(r.burst, []).append(r)
    assert sorted(bursts) == list(range(200))
    assert all(30 <= len(v) < 50 for v in bursts.values())
    assert all(len({r.click_time for r in v}) == 1 for v in bursts.values())
    assert bursts[4][0].click_time == dt.datetime(2026, 3, 2, 9, 0, 1)
    listed = {(r.country, r.city) for r in places.collect()}
    assert {(r.country, r.city) for r in rows} <= listed
    again = generate.generate_live_clicks(spark, places.repartition(7), run_minutes=1, seed=5)
    assert sorted(map(tuple, again.collect())) == sorted(map(tuple, rows))


def test_generated_random_time_clicks(spark, sf001):
    places = read_table(spark, sf001, "geo_places")
    df = generate.generate_random_time_clicks(spark, places, 20000, seed=9)
    stats = df.agg(F.min("click_time"), F.max("click_time"), F.countDistinct("id"), F.countDistinct("country", "city")).first()
    assert stats[0] >= dt.datetime(2017, 1, 1) and stats[1] <= dt.datetime(2018, 7, 31)
    assert stats[2] == 20000
    assert stats[3] == places.count()
    # Uniform places: no place is drawn far more often than the others.
    n_places = places.count()
    top = df.groupBy("country", "city").count().agg(F.max("count")).first()[0]
    assert top < 3 * 20000 / n_places
    assert offsets.generate_random_time_clicks(spark, sf001, n=10).count() == 10


def test_landed_lines_round_trip(spark):
    folder = tempfile.mkdtemp(prefix="clickpulse-landed-")
    # Made-up landed files, one with carriage returns and an empty line.
    files = {
        "a.txt": ["2024-01-01 00:00:00,US,Austin\r", "", "junk"] + [f"2024-01-01 00:00:{i % 60:02d},X,Y" for i in range(3000)],
        "b.txt": ["2025-05-05 05:05:05,FR,PARIS"],
    }
    for name, lines in files.items():
        with open(os.path.join(folder, name), "w", newline="") as fh:
            fh.write("\n".join(lines) + "\n")
    read = read_landed_lines(spark, folder)
    got = {(os.path.basename(r.source_file), r.line_no): r.value for r in read.collect()}
    want = {(name, i + 1): v for name, lines in files.items() for i, v in enumerate(lines)}
    assert got == want


def test_landed_lines_across_splits(spark):
    folder = tempfile.mkdtemp(prefix="clickpulse-landed-")
    lines = [f"2024-01-01 00:00:{i % 60:02d},COUNTRY{i},CITY{i}" for i in range(20000)]
    with open(os.path.join(folder, "big.txt"), "w") as fh:
        fh.write("\n".join(lines) + "\n")
    previous = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "65536")
    try:
        read = read_landed_lines(spark, folder)
        assert read.rdd.getNumPartitions() > 1
        got = {r.line_no: r.value for r in read.collect()}
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", previous)
    assert got == {i + 1: v for i, v in enumerate(lines)}


def _synthetic_clicks(spark, per_place):
    rows = []
    for (country, city), hours in per_place.items():
        for day in range(5):
            for h in hours:
                for m in range(3):
                    rows.append((dt.datetime(2024, 1, 1 + day, h, m * 7), country, city))
    return spark.createDataFrame(rows, "click_time timestamp, country string, city string")
