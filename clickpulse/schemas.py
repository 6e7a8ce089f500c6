"""Record schemas of the click data and the layout of the serving tables."""

from __future__ import annotations

from pyspark.sql import types as T

# A message as the topic delivers it (the Kafka source schema).
MESSAGE = T.StructType(
    [
        T.StructField("key", T.BinaryType()),
        T.StructField("value", T.BinaryType()),
        T.StructField("topic", T.StringType()),
        T.StructField("partition", T.IntegerType()),
        T.StructField("offset", T.LongType()),
        T.StructField("timestamp", T.TimestampType()),
        T.StructField("timestampType", T.IntegerType()),
    ]
)

# The stored copy of the topic: same fields, snake-case timestamp type.
STORED_MESSAGE = T.StructType(
    [
        T.StructField("topic", T.StringType()),
        T.StructField("partition", T.IntegerType()),
        T.StructField("offset", T.LongType()),
        T.StructField("key", T.BinaryType()),
        T.StructField("value", T.BinaryType()),
        T.StructField("timestamp", T.TimestampType()),
        T.StructField("timestamp_type", T.IntegerType()),
    ]
)

# One line of a landed text file, with where it was read from.
LANDED_LINE = T.StructType(
    [
        T.StructField("source_file", T.StringType()),
        T.StructField("line_no", T.LongType()),
        T.StructField("value", T.StringType()),
    ]
)

# A typed click.
RAW_CLICK = T.StructType(
    [
        T.StructField("click_time", T.TimestampType()),
        T.StructField("country", T.StringType()),
        T.StructField("city", T.StringType()),
    ]
)

# Calendar columns appended to a click, in this order.
CALENDAR = T.StructType(
    [
        T.StructField("month", T.StringType()),
        T.StructField("day", T.StringType()),
        T.StructField("year", T.IntegerType()),
        T.StructField("hour", T.IntegerType()),
        T.StructField("week", T.IntegerType()),
        T.StructField("day_of_year", T.IntegerType()),
        T.StructField("day_of_month", T.IntegerType()),
    ]
)

# The per-second count series: window end and its count.
SERIES = T.StructType(
    [
        T.StructField("click_time", T.TimestampType()),
        T.StructField("click_count", T.IntegerType()),
    ]
)

# Write log of the per-second serving table.
INTERVAL_WRITE = T.StructType(
    [
        T.StructField("write_id", T.LongType()),
        T.StructField("run_id", T.StringType()),
        T.StructField("batch_id", T.LongType()),
        T.StructField("click_time", T.TimestampType()),
        T.StructField("click_count", T.IntegerType()),
        T.StructField("written_at", T.TimestampType()),
    ]
)

CONSUMER_OFFSET = T.StructType(
    [
        T.StructField("query_name", T.StringType()),
        T.StructField("batch_id", T.LongType()),
        T.StructField("topic", T.StringType()),
        T.StructField("partition", T.IntegerType()),
        T.StructField("start_offset", T.LongType()),
        T.StructField("end_offset", T.LongType()),
        T.StructField("committed_at", T.TimestampType()),
    ]
)

DASHBOARD_POLL = T.StructType(
    [
        T.StructField("poll_id", T.LongType()),
        T.StructField("browser_id", T.LongType()),
        T.StructField("as_of", T.TimestampType()),
    ]
)

GEO_PLACE = T.StructType(
    [
        T.StructField("place_id", T.IntegerType()),
        T.StructField("country", T.StringType()),
        T.StructField("city", T.StringType()),
    ]
)

# Long format shared by the eight all-time counters.
COUNTER_ROW = T.StructType(
    [
        T.StructField("counter", T.StringType()),
        T.StructField("key1", T.StringType()),
        T.StructField("key2", T.StringType()),
        T.StructField("click_count", T.LongType()),
    ]
)

# The eight all-time counter tables: counter name -> (table name, key columns).
COUNTER_TABLES = {
    "day": ("click_count_by_day", ["day"]),
    "hour": ("click_count_by_hour", ["hour"]),
    "month": ("click_count_by_month", ["month"]),
    "country_city": ("click_count_by_country_city", ["country", "city"]),
    "week": ("click_count_by_week", ["week"]),
    "day_of_year": ("click_count_by_day_of_year", ["day_of_year"]),
    "day_of_month": ("click_count_by_day_of_month", ["day_of_month"]),
    "year": ("click_count_by_year", ["year"]),
}

# Rows of the raw click table and the per-second table expire this long after their last write.
SERVING_TTL_SECONDS = 600

# Stored tables this package reads, by name.
TABLES = {
    "click_messages": STORED_MESSAGE,
    "click_lines": LANDED_LINE,
    "interval_count_writes": INTERVAL_WRITE,
    "consumer_offsets": CONSUMER_OFFSET,
    "dashboard_polls": DASHBOARD_POLL,
    "geo_places": GEO_PLACE,
}
