"""Reference SQL (DuckDB dialect) for the landed-file queries, over a view ``click_lines``."""

# Distinct landed lines, split JVM-style and read with the lenient time rule.
LINE_CLICKS_CTE = r"""
WITH src AS (
    SELECT DISTINCT source_file, line_no, value AS line FROM click_lines
), split AS (
    SELECT *,
           CASE WHEN regexp_full_match(line, ',+') THEN []::VARCHAR[]
                ELSE string_split(regexp_replace(line, ',+$', ''), ',') END AS fields
    FROM src
), timed AS (
    SELECT *,
           regexp_extract(fields[1],
                          '^([0-9]{4})-([0-9]{1,2})-([0-9]{1,2}) ([0-9]{1,2}):([0-9]{1,2}):([0-9]{1,2})',
                          ['y', 'mo', 'd', 'h', 'mi', 's']) AS p
    FROM split
), parsed AS (
    SELECT *,
           len(fields) >= 3 AND p.y <> '' AS is_click,
           CASE WHEN p.y <> '' THEN
               make_timestamp(TRY_CAST(p.y AS BIGINT), 1, 1, 0, 0, 0) + to_months(TRY_CAST(p.mo AS INT) - 1) + to_days(TRY_CAST(p.d AS INT) - 1)
               + to_hours(TRY_CAST(p.h AS INT)) + to_minutes(TRY_CAST(p.mi AS INT)) + to_seconds(TRY_CAST(p.s AS INT)) END AS click_time
    FROM timed
), clicks AS (
    SELECT source_file, line_no, click_time, fields[2] AS country, fields[3] AS city
    FROM parsed WHERE is_click
)
"""

PARSE_BACKFILL_LINES = LINE_CLICKS_CTE + r"""
SELECT source_file, line_no, click_time, country, city FROM clicks
"""

ENCODE_CLICK_LINES = LINE_CLICKS_CTE + r"""
SELECT source_file, line_no, strftime(click_time, '%Y-%m-%d %H:%M:%S') || ',' || country || ',' || city AS line
FROM clicks
"""

COUNT_BY_DAY = LINE_CLICKS_CTE + r"""
SELECT dayname(click_time) AS day, count(*)::BIGINT AS click_count FROM clicks GROUP BY 1
"""

COUNT_BY_HOUR = LINE_CLICKS_CTE + r"""
SELECT hour(click_time)::INTEGER AS hour, count(*)::BIGINT AS click_count FROM clicks GROUP BY 1
"""

COUNT_BY_MONTH = LINE_CLICKS_CTE + r"""
SELECT monthname(click_time) AS month, count(*)::BIGINT AS click_count FROM clicks GROUP BY 1
"""

COUNT_BY_WEEK = LINE_CLICKS_CTE + r"""
SELECT weekofyear(click_time)::INTEGER AS week, count(*)::BIGINT AS click_count FROM clicks GROUP BY 1
"""

COUNT_BY_DAY_OF_YEAR = LINE_CLICKS_CTE + r"""
SELECT dayofyear(click_time)::INTEGER AS day_of_year, count(*)::BIGINT AS click_count FROM clicks GROUP BY 1
"""

COUNT_BY_DAY_OF_MONTH = LINE_CLICKS_CTE + r"""
SELECT day(click_time)::INTEGER AS day_of_month, count(*)::BIGINT AS click_count FROM clicks GROUP BY 1
"""

COUNT_BY_YEAR = LINE_CLICKS_CTE + r"""
SELECT year(click_time)::INTEGER AS year, count(*)::BIGINT AS click_count FROM clicks GROUP BY 1
"""

COUNT_BY_COUNTRY_CITY = LINE_CLICKS_CTE + r"""
SELECT country, city, count(*)::BIGINT AS click_count FROM clicks GROUP BY 1, 2
"""

COUNT_BY_WEEKDAY_HOUR = LINE_CLICKS_CTE + r"""
SELECT dayname(click_time) AS day, hour(click_time)::INTEGER AS hour, count(*)::BIGINT AS click_count
FROM clicks GROUP BY 1, 2
"""

DAILY_CLICK_COUNTS = LINE_CLICKS_CTE + r"""
SELECT click_time::DATE AS click_date, count(*)::BIGINT AS click_count FROM clicks GROUP BY 1
"""

# The eight all-time counters as long rows.
ALL_COUNTERS = LINE_CLICKS_CTE + r"""
SELECT 'day' AS counter, dayname(click_time) AS key1, NULL::VARCHAR AS key2, count(*)::BIGINT AS click_count FROM clicks GROUP BY 2
UNION ALL SELECT 'hour', hour(click_time)::VARCHAR, NULL, count(*) FROM clicks GROUP BY 2
UNION ALL SELECT 'month', monthname(click_time), NULL, count(*) FROM clicks GROUP BY 2
UNION ALL SELECT 'country_city', country, city, count(*) FROM clicks GROUP BY 2, 3
UNION ALL SELECT 'week', weekofyear(click_time)::VARCHAR, NULL, count(*) FROM clicks GROUP BY 2
UNION ALL SELECT 'day_of_year', dayofyear(click_time)::VARCHAR, NULL, count(*) FROM clicks GROUP BY 2
UNION ALL SELECT 'day_of_month', day(click_time)::VARCHAR, NULL, count(*) FROM clicks GROUP BY 2
UNION ALL SELECT 'year', year(click_time)::VARCHAR, NULL, count(*) FROM clicks GROUP BY 2
"""

BACKFILL_FILE_AUDIT = LINE_CLICKS_CTE + r"""
, rows_read AS (
    SELECT source_file, count(*)::BIGINT AS row_count, count(DISTINCT line_no)::BIGINT AS lines
    FROM click_lines GROUP BY 1
)
SELECT r.source_file, r.row_count, r.lines, r.row_count - r.lines AS reread,
       count(*) FILTER (WHERE NOT l.is_click)::BIGINT AS malformed,
       min(l.click_time) FILTER (WHERE l.is_click) AS min_time,
       max(l.click_time) FILTER (WHERE l.is_click) AS max_time
FROM rows_read r JOIN parsed l USING (source_file)
GROUP BY r.source_file, r.row_count, r.lines
"""

# Each distinct non-empty landed line once, as a keyless message.
REPUBLISH_BACKFILL_LINES = r"""
SELECT NULL::BLOB AS key, encode(value) AS value
FROM (SELECT DISTINCT source_file, line_no, value FROM click_lines)
WHERE value <> ''
"""

PUBLISH_FAILURE_REPORT = r"""
SELECT DISTINCT source_file, line_no, strlen(value)::BIGINT AS value_bytes, 'message of ' || strlen(value) || ' bytes exceeds the limit of 2000' AS error
FROM click_lines WHERE strlen(value) > 2000
"""
