"""The place list producers draw from, how the wire format misreads it, and how clicks find
their place again.

A name with commas spreads over several fields of a line. Listed places are split the same
way, and a click belongs to the place whose fields its own begin with; the longest such place
wins. Case and blanks around fields do not count.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clickpulse.functions import wire

BLANKS = " \t\r\n"


def comma_corrupted_places(places: DataFrame) -> DataFrame:
    """Listed places that a naive comma split of ``country,city`` reads back differently."""
    fields = wire.split_fields(F.concat("country", F.lit(","), "city"))
    read = places.select(
        "place_id", "country", "city",
        wire.field(fields, 0).alias("read_country"),
        wire.field(fields, 1).alias("read_city"),
    )
    same = F.col("read_country").eqNullSafe(F.col("country")) & F.col("read_city").eqNullSafe(F.col("city"))
    return read.filter(~same)


def unknown_place_counts(place_counts: DataFrame, places: DataFrame) -> DataFrame:
    """Per-place counts of places missing from the place list (byte-for-byte match)."""
    return place_counts.join(places.select("country", "city"), ["country", "city"], "left_anti")


def _spelling(fields: Column | str) -> Column:
    """Fields as they are compared, joined by the comma that none of them holds."""
    return F.array_join(F.transform(fields, lambda x: F.lower(F.trim(x, F.lit(BLANKS)))), ",")


def match_places(names: DataFrame, places: DataFrame) -> DataFrame:
    """Add ``place_id`` to rows with distinct ``names``, the fields after the time; null if no place matches.

    An equality join on spellings of each length that a listed place has, so no name meets
    more than those few candidates.
    """
    listed = places.select("place_id", F.split(F.concat("country", F.lit(","), "city"), ",", -1).alias("fields"))
    listed = listed.groupBy(_spelling("fields").alias("spelling"), F.size("fields").alias("length")).agg(F.min("place_id").alias("place_id"))
    lengths = [r.length for r in listed.select("length").distinct().collect()] or [1]
    starts = F.array(*[F.struct(F.lit(n).alias("length"), _spelling(F.slice("names", 1, n)).alias("spelling")) for n in lengths])
    tried = names.select("names", F.inline(F.filter(starts, lambda s: s.length <= F.size("names"))))
    found = tried.join(listed, ["spelling", "length"]).groupBy("names").agg(F.max_by("place_id", "length").alias("place_id"))
    return names.join(found, "names", "left")


def place_clicks(names: DataFrame, places: DataFrame) -> DataFrame:
    """Clicks and misfiled clicks of every listed place, then those that match none, with null for the place.

    ``names`` has one row per click; equal ones are counted before they are matched. A click is
    misfiled if its first two names are not exactly the place's country and city.
    """
    counted = match_places(names.groupBy("names").agg(F.count(F.lit(1)).alias("clicks")), places)
    exact = (F.get("names", F.lit(0)) == F.col("country")) & (F.get("names", F.lit(1)) == F.col("city"))
    per_place = places.join(counted, "place_id", "left").groupBy("place_id", "country", "city").agg(
        F.coalesce(F.sum("clicks"), F.lit(0)).alias("click_count"),
        F.coalesce(F.sum(F.when(~exact, F.col("clicks"))), F.lit(0)).alias("misfiled"),
    )
    unmatched = counted.filter(F.col("place_id").isNull()).agg(F.coalesce(F.sum("clicks"), F.lit(0)).alias("click_count"))
    return per_place.unionByName(unmatched, allowMissingColumns=True)


def trending(live: DataFrame, past: DataFrame) -> DataFrame:
    """Each listed place's share of the live and the past clicks, and how far they differ beyond chance.

    Both inputs are results of ``place_clicks``. The score is that of two proportions with
    their common variance; it is null where there is nothing to compare.
    """
    rows = live.filter(F.col("place_id").isNotNull()).select("place_id", "country", "city", F.col("click_count").alias("live_clicks"))
    rows = rows.join(past.select("place_id", F.col("click_count").alias("past_clicks")), "place_id")
    totals = rows.agg(F.sum("live_clicks").alias("n"), F.sum("past_clicks").alias("k"))
    x, y, n, k = (F.col(c).cast("double") for c in ("live_clicks", "past_clicks", "n", "k"))
    p = F.try_divide(x + y, n + k)
    shares = F.try_divide(x, n), F.try_divide(y, k)
    spread = F.sqrt(p * (1 - p) * (F.try_divide(F.lit(1.0), n) + F.try_divide(F.lit(1.0), k)))
    return rows.crossJoin(totals).select(
        "place_id", "country", "city", "live_clicks", "past_clicks",
        shares[0].alias("live_share"), shares[1].alias("past_share"), F.try_divide(shares[0] - shares[1], spread).alias("z_score"),
    )
