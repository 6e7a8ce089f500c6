"""Reference SQL (DuckDB dialect) for the live-topic queries, over a view ``click_messages``.

Each constant states in plain SQL what the matching query in ``live.py`` returns;
the tests run both and compare. The shared prefix spells out the click rule.
"""

# Distinct messages, split JVM-style and read with the lenient time rule.
MESSAGE_CLICKS_CTE = r"""
WITH msg AS (
    SELECT DISTINCT topic, "partition", "offset", "timestamp"::TIMESTAMP AS ts, decode(value) AS line
    FROM click_messages
), split AS (
    SELECT *,
           CASE WHEN line IS NULL THEN NULL
                WHEN regexp_full_match(line, ',+') THEN []::VARCHAR[]
                ELSE string_split(regexp_replace(line, ',+$', ''), ',') END AS fields
    FROM msg
), timed AS (
    SELECT *,
           regexp_extract(fields[1],
                          '^([0-9]{4})-([0-9]{1,2})-([0-9]{1,2}) ([0-9]{1,2}):([0-9]{1,2}):([0-9]{1,2})',
                          ['y', 'mo', 'd', 'h', 'mi', 's']) AS p
    FROM split
), parsed AS (
    SELECT *,
           CASE WHEN line IS NULL OR line = '' THEN 'empty'
                WHEN len(fields) < 3 THEN 'too_few_fields'
                WHEN p.y = '' THEN 'bad_time' END AS reason,
           CASE WHEN p.y <> '' THEN
               make_timestamp(TRY_CAST(p.y AS BIGINT), 1, 1, 0, 0, 0) + to_months(TRY_CAST(p.mo AS INT) - 1) + to_days(TRY_CAST(p.d AS INT) - 1)
               + to_hours(TRY_CAST(p.h AS INT)) + to_minutes(TRY_CAST(p.mi AS INT)) + to_seconds(TRY_CAST(p.s AS INT)) END AS click_time
    FROM timed
), clicks AS (
    SELECT topic, "partition", "offset", ts, click_time, fields[2] AS country, fields[3] AS city
    FROM parsed WHERE reason IS NULL
)
"""

READ_CLICK_STREAM = r"""
SELECT DISTINCT topic, "partition", "offset", "timestamp"::TIMESTAMP AS "timestamp", decode(value) AS value
FROM click_messages
"""

SPLIT_CLICK_FIELDS = MESSAGE_CLICKS_CTE + r"""
SELECT topic, "partition", "offset", len(fields)::INTEGER AS n_fields, fields
FROM split WHERE line IS NOT NULL
"""

PARSE_LENIENT_TIME = MESSAGE_CLICKS_CTE + r"""
SELECT topic, "partition", "offset",
       split_part(line, ',', 1) AS time_text,
       CASE WHEN t.y <> '' THEN
           make_timestamp(TRY_CAST(t.y AS BIGINT), 1, 1, 0, 0, 0) + to_months(TRY_CAST(t.mo AS INT) - 1) + to_days(TRY_CAST(t.d AS INT) - 1)
           + to_hours(TRY_CAST(t.h AS INT)) + to_minutes(TRY_CAST(t.mi AS INT)) + to_seconds(TRY_CAST(t.s AS INT)) END AS click_time,
       regexp_full_match(split_part(line, ',', 1), '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}')
           AND try_strptime(split_part(line, ',', 1), '%Y-%m-%d %H:%M:%S') IS NOT NULL AS strict
FROM (
    SELECT *, regexp_extract(split_part(line, ',', 1),
                             '^([0-9]{4})-([0-9]{1,2})-([0-9]{1,2}) ([0-9]{1,2}):([0-9]{1,2}):([0-9]{1,2})',
                             ['y', 'mo', 'd', 'h', 'mi', 's']) AS t
    FROM msg WHERE line <> ''
)
"""

PARSE_CLICK_MESSAGES = MESSAGE_CLICKS_CTE + r"""
SELECT topic, "partition", "offset", click_time, country, city FROM clicks
"""

QUARANTINE_MALFORMED_MESSAGES = MESSAGE_CLICKS_CTE + r"""
SELECT topic, "partition", "offset", ts AS "timestamp", line AS value, reason
FROM parsed WHERE reason IS NOT NULL
"""

ENRICH_CALENDAR = MESSAGE_CLICKS_CTE + r"""
SELECT topic, "partition", "offset", click_time, country, city,
       monthname(click_time) AS month, dayname(click_time) AS day, year(click_time)::INTEGER AS year,
       hour(click_time)::INTEGER AS hour, weekofyear(click_time)::INTEGER AS week,
       dayofyear(click_time)::INTEGER AS day_of_year, day(click_time)::INTEGER AS day_of_month
FROM clicks
"""

SECOND_COUNTS = MESSAGE_CLICKS_CTE + r"""
SELECT date_trunc('second', click_time) + INTERVAL 1 SECOND AS click_time, count(*)::INTEGER AS click_count
FROM clicks GROUP BY 1
"""

MINUTE_RATE_SUMMARY = MESSAGE_CLICKS_CTE + r"""
SELECT date_trunc('minute', s) AS minute_start, sum(n)::BIGINT AS clicks,
       count(*)::INTEGER AS active_seconds, max(n)::INTEGER AS peak_count
FROM (SELECT date_trunc('second', click_time) AS s, count(*) AS n FROM clicks GROUP BY 1)
GROUP BY 1
"""

SLIDING_MINUTE_COUNTS = MESSAGE_CLICKS_CTE + r"""
SELECT to_timestamp(w * 10)::TIMESTAMP AS window_start, to_timestamp(w * 10 + 60)::TIMESTAMP AS window_end,
       count(*)::BIGINT AS click_count
FROM (SELECT unnest(range(b - 5, b + 1)) AS w
      FROM (SELECT floor(epoch(click_time) / 10)::BIGINT AS b FROM clicks))
GROUP BY w
"""

CLICK_SPIKE_SECONDS = MESSAGE_CLICKS_CTE + r"""
, per_second AS (
    SELECT epoch(click_time)::BIGINT AS s, count(*)::INTEGER AS n FROM clicks GROUP BY 1
), history AS (
    SELECT c.s, c.n, coalesce(p.n, 0) AS prior
    FROM per_second c, range(1, 61) r(k)
    LEFT JOIN per_second p ON p.s = c.s - r.k
    WHERE c.n >= 20
)
SELECT to_timestamp(s)::TIMESTAMP AS second_start, n AS click_count, median(prior)::DOUBLE AS baseline
FROM history GROUP BY s, n
HAVING n >= 3 * median(prior)
"""

TOTAL_GEO_CLICKS = MESSAGE_CLICKS_CTE + r"""
SELECT count(*)::BIGINT AS total FROM clicks
"""

TOP_PLACES = MESSAGE_CLICKS_CTE + r"""
SELECT row_number() OVER (ORDER BY n DESC, country, city)::INTEGER AS place_rank, country, city, n AS click_count
FROM (SELECT country, city, count(*)::BIGINT AS n FROM clicks GROUP BY 1, 2)
ORDER BY n DESC, country, city LIMIT 10
"""

PLACE_HOUR_COUNTS = MESSAGE_CLICKS_CTE + r"""
SELECT country, city, date_trunc('hour', click_time) AS hour_start, count(*)::BIGINT AS click_count
FROM clicks GROUP BY 1, 2, 3
"""

HEAVY_HITTER_PLACES = MESSAGE_CLICKS_CTE + r"""
SELECT country, city, n AS click_count
FROM (SELECT country, city, count(*)::BIGINT AS n, sum(count(*)) OVER () AS total FROM clicks GROUP BY 1, 2)
WHERE n >= 0.01 * total
"""

UNKNOWN_PLACE_COUNTS = MESSAGE_CLICKS_CTE + r"""
SELECT c.country, c.city, count(*)::BIGINT AS click_count
FROM clicks c ANTI JOIN geo_places g ON g.country = c.country AND g.city = c.city
GROUP BY 1, 2
"""

DISTINCT_PLACES_PER_HOUR = MESSAGE_CLICKS_CTE + r"""
SELECT date_trunc('hour', click_time) AS hour_start, count(DISTINCT (country, city))::BIGINT AS places
FROM clicks GROUP BY 1
"""

LATENESS_HISTOGRAM = MESSAGE_CLICKS_CTE + r"""
SELECT bucket, count(*)::BIGINT AS clicks, count(*) / sum(count(*)) OVER () AS share
FROM (SELECT CASE WHEN d < 0 THEN 'early' WHEN d < 1 THEN '0-1s' WHEN d < 10 THEN '1-10s'
                  WHEN d < 60 THEN '10-60s' WHEN d < 600 THEN '1-10min' ELSE '10min+' END AS bucket
      FROM (SELECT (epoch_us(ts) - epoch_us(click_time)) / 1e6 AS d FROM clicks))
GROUP BY 1
"""

LATE_CLICK_AUDIT = MESSAGE_CLICKS_CTE + r"""
, prior AS (
    SELECT ts, max(max(click_time)) OVER (ORDER BY ts ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS w
    FROM clicks GROUP BY ts
)
SELECT c.topic, c."partition", c."offset", c.click_time,
       (epoch_us(c.ts) - epoch_us(c.click_time)) / 1e6 AS delay_s,
       coalesce(date_trunc('second', c.click_time) + INTERVAL 1 SECOND <= p.w - INTERVAL 600 SECOND, false) AS behind
FROM clicks c JOIN prior p ON p.ts = c.ts
"""

# Micro-batches are epoch-aligned minutes of message time; each batch's watermark is
# the greatest click time of earlier batches minus ten minutes.
WATERMARK_CTE = r"""
, batched AS (
    SELECT *, floor(epoch_us(ts) / 60000000)::BIGINT AS batch FROM clicks
), marks AS (
    SELECT batch, max(max(click_time)) OVER (ORDER BY batch ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
                  - INTERVAL 10 MINUTE AS wm
    FROM batched GROUP BY batch
), judged AS (
    SELECT b.batch, date_trunc('second', b.click_time) + INTERVAL 1 SECOND AS window_end,
           coalesce(date_trunc('second', b.click_time) + INTERVAL 1 SECOND <= m.wm, false) AS dropped
    FROM batched b JOIN marks m USING (batch)
)
"""

LATE_DROP_PER_WINDOW = MESSAGE_CLICKS_CTE + WATERMARK_CTE + r"""
SELECT window_end AS click_time, count(*) FILTER (WHERE NOT dropped)::BIGINT AS kept,
       count(*) FILTER (WHERE dropped)::BIGINT AS dropped
FROM judged GROUP BY 1
"""

LIVE_COUNT_REVISIONS = MESSAGE_CLICKS_CTE + WATERMARK_CTE + r"""
SELECT make_timestamp(batch * 60000000) AS arrival_minute, window_end AS click_time,
       sum(count(*)) OVER (PARTITION BY window_end ORDER BY batch)::INTEGER AS click_count
FROM judged WHERE NOT dropped GROUP BY batch, window_end
"""

LIVE_COUNTS_FINAL = MESSAGE_CLICKS_CTE + WATERMARK_CTE + r"""
SELECT window_end AS click_time, count(*)::INTEGER AS click_count
FROM judged WHERE NOT dropped GROUP BY 1
"""

RAW_CLICK_KEYS = MESSAGE_CLICKS_CTE + r"""
SELECT click_time, country, city, count(*)::BIGINT AS messages, max(ts) AS last_written
FROM clicks GROUP BY 1, 2, 3
"""

RAW_CLICK_TABLE = MESSAGE_CLICKS_CTE + r"""
SELECT click_time, country, city FROM clicks
WHERE ts <= TIMESTAMP '2026-03-02 12:00:00'
GROUP BY 1, 2, 3
HAVING max(ts) > TIMESTAMP '2026-03-02 12:00:00' - INTERVAL 600 SECOND
"""

TOTAL_RAW_ROWS = r"SELECT count(*)::BIGINT AS row_count FROM (" + RAW_CLICK_TABLE + ")"

RAW_TABLE_SIZE_OVER_TIME = MESSAGE_CLICKS_CTE + r"""
, marks AS (
    SELECT unnest(generate_series(date_trunc('minute', min(ts)), date_trunc('minute', max(ts)), INTERVAL 1 MINUTE)) AS m
    FROM clicks
)
SELECT m AS as_of, (SELECT count(*) FROM (
           SELECT 1 FROM clicks c WHERE c.ts <= m GROUP BY c.click_time, c.country, c.city
           HAVING max(c.ts) > m - INTERVAL 600 SECOND))::BIGINT AS visible
FROM marks
"""

PARTITION_SKEW_REPORT = r"""
WITH per_partition AS (
    SELECT topic, "partition", count(DISTINCT "offset")::BIGINT AS messages,
           min("offset") AS min_offset, max("offset") AS max_offset, count(*)::BIGINT AS n_rows
    FROM click_messages GROUP BY 1, 2
)
SELECT topic, "partition", messages, messages / sum(messages) OVER (PARTITION BY topic) AS share,
       min_offset, max_offset, max_offset - min_offset + 1 - messages AS missing,
       n_rows - messages AS repeated_rows
FROM per_partition
"""

# The eight all-time counters over distinct live clicks, as long rows.
CLICK_COUNTERS = MESSAGE_CLICKS_CTE + r"""
SELECT 'day' AS counter, dayname(click_time) AS key1, NULL::VARCHAR AS key2, count(*)::BIGINT AS click_count FROM clicks GROUP BY 2
UNION ALL SELECT 'hour', hour(click_time)::VARCHAR, NULL, count(*) FROM clicks GROUP BY 2
UNION ALL SELECT 'month', monthname(click_time), NULL, count(*) FROM clicks GROUP BY 2
UNION ALL SELECT 'country_city', country, city, count(*) FROM clicks GROUP BY 2, 3
UNION ALL SELECT 'week', weekofyear(click_time)::VARCHAR, NULL, count(*) FROM clicks GROUP BY 2
UNION ALL SELECT 'day_of_year', dayofyear(click_time)::VARCHAR, NULL, count(*) FROM clicks GROUP BY 2
UNION ALL SELECT 'day_of_month', day(click_time)::VARCHAR, NULL, count(*) FROM clicks GROUP BY 2
UNION ALL SELECT 'year', year(click_time)::VARCHAR, NULL, count(*) FROM clicks GROUP BY 2
"""

# The serving tables when the last message's minute ends: each batch of a minute's arrivals writes at its end.
SERVING_TABLE_TOTALS = f"""
WITH ending AS (SELECT date_trunc('minute', max("timestamp"::TIMESTAMP)) + INTERVAL 1 MINUTE AS a FROM click_messages),
counted AS ({CLICK_COUNTERS}),
names AS (SELECT unnest(['day', 'hour', 'month', 'country_city', 'week', 'day_of_year', 'day_of_month', 'year']) AS counter),
raw AS (
    SELECT click_time, country, city, max(date_trunc('minute', ts) + INTERVAL 1 MINUTE) AS written_at
    FROM ({MESSAGE_CLICKS_CTE} SELECT * FROM clicks) GROUP BY ALL
), seconds AS (
    SELECT click_time, max(arrival_minute) + INTERVAL 1 MINUTE AS written_at, max(click_count) AS n FROM ({LIVE_COUNT_REVISIONS}) GROUP BY 1
)
SELECT 'click_raw_data' AS table_name, count(*)::BIGINT AS row_count, NULL::BIGINT AS click_count FROM raw, ending WHERE written_at > a - INTERVAL 600 SECOND
UNION ALL
SELECT 'click_count_by_interval', count(*), coalesce(sum(n), 0)::BIGINT FROM seconds, ending WHERE written_at > a - INTERVAL 600 SECOND
UNION ALL
SELECT 'click_count_by_' || n.counter, count(c.counter), coalesce(sum(c.click_count), 0)::BIGINT FROM names n LEFT JOIN counted c USING (counter) GROUP BY n.counter
"""

# Each minute's purge of the two tables whose rows expire 600 seconds after their last write.
EXPIRED_ROW_PURGES = f"""
WITH minutes AS (SELECT DISTINCT date_trunc('minute', "timestamp"::TIMESTAMP) + INTERVAL 1 MINUTE AS m FROM click_messages),
writes AS (
    SELECT DISTINCT 'click_raw_data' AS table_name, click_time, country, city, date_trunc('minute', ts) + INTERVAL 1 MINUTE AS written_at
    FROM ({MESSAGE_CLICKS_CTE} SELECT * FROM clicks)
    UNION ALL
    SELECT 'click_count_by_interval', click_time, '', '', arrival_minute + INTERVAL 1 MINUTE FROM ({LIVE_COUNT_REVISIONS})
), spans AS (
    SELECT *, written_at + INTERVAL 600 SECOND AS expires,
           lead(written_at) OVER (PARTITION BY table_name, click_time, country, city ORDER BY written_at) AS renewed
    FROM writes
), kept AS (
    SELECT table_name, m, count(*) AS n FROM spans JOIN minutes ON m >= written_at AND m < least(expires, coalesce(renewed, expires)) GROUP BY ALL
), purged AS (
    SELECT table_name, m, count(*) AS n FROM spans ASOF JOIN minutes ON expires <= m WHERE renewed IS NULL OR renewed > m GROUP BY ALL
)
SELECT t.table_name, m AS as_of, coalesce(kept.n, 0)::BIGINT AS kept_rows, coalesce(purged.n, 0)::BIGINT AS purged_rows
FROM minutes CROSS JOIN (VALUES ('click_raw_data'), ('click_count_by_interval')) t(table_name)
LEFT JOIN kept USING (table_name, m) LEFT JOIN purged USING (table_name, m)
"""
