"""Reference SQL (DuckDB dialect) for the offset-log and place-list queries."""

from clickpulse.plans.history_sql import ALL_COUNTERS
from clickpulse.plans.live_sql import MESSAGE_CLICKS_CTE

OFFSET_LOG_AUDIT = r"""
WITH marked AS (
    SELECT *, lag(end_offset) OVER (PARTITION BY query_name, topic, "partition" ORDER BY batch_id) AS prev_end
    FROM consumer_offsets
)
SELECT query_name, topic, "partition", count(*)::BIGINT AS batches,
       count(*) FILTER (WHERE committed_at IS NULL)::BIGINT AS uncommitted,
       count(*) FILTER (WHERE start_offset > prev_end)::BIGINT AS gaps,
       count(*) FILTER (WHERE start_offset < prev_end)::BIGINT AS overlaps,
       count(*) FILTER (WHERE end_offset = start_offset)::BIGINT AS empty,
       min(start_offset) AS first_offset, max(end_offset) AS last_offset
FROM marked GROUP BY 1, 2, 3
"""

RESUME_OFFSETS = r"""
WITH points AS (
    SELECT query_name, topic, "partition",
           max(batch_id) FILTER (WHERE committed_at IS NOT NULL) AS last_batch,
           coalesce(arg_max(end_offset, batch_id) FILTER (WHERE committed_at IS NOT NULL), min(start_offset)) AS resume_offset
    FROM consumer_offsets GROUP BY 1, 2, 3
), keys AS (SELECT DISTINCT topic, "partition", "offset" FROM click_messages)
SELECT p.query_name, p.topic, p."partition", p.last_batch, p.resume_offset,
       (SELECT count(*) FROM keys k WHERE k.topic = p.topic AND k."partition" = p."partition"
                                      AND k."offset" >= p.resume_offset)::BIGINT AS pending
FROM points p
"""

BATCHED_CTE = r"""
, batched AS (
    SELECT b.batch_id, c.* FROM clicks c JOIN consumer_offsets b
      ON b.query_name = 'click_counters' AND b.committed_at IS NOT NULL
     AND b.topic = c.topic AND b."partition" = c."partition"
     AND c."offset" >= b.start_offset AND c."offset" < b.end_offset
)
"""

COUNTER_INCREMENT_BY_BATCH = MESSAGE_CLICKS_CTE + BATCHED_CTE + r"""
SELECT batch_id, 'day' AS counter, dayname(click_time) AS key1, NULL::VARCHAR AS key2, count(*)::BIGINT AS click_count FROM batched GROUP BY 1, 3
UNION ALL SELECT batch_id, 'hour', hour(click_time)::VARCHAR, NULL, count(*) FROM batched GROUP BY 1, 3
UNION ALL SELECT batch_id, 'month', monthname(click_time), NULL, count(*) FROM batched GROUP BY 1, 3
UNION ALL SELECT batch_id, 'country_city', country, city, count(*) FROM batched GROUP BY 1, 3, 4
UNION ALL SELECT batch_id, 'week', weekofyear(click_time)::VARCHAR, NULL, count(*) FROM batched GROUP BY 1, 3
UNION ALL SELECT batch_id, 'day_of_year', dayofyear(click_time)::VARCHAR, NULL, count(*) FROM batched GROUP BY 1, 3
UNION ALL SELECT batch_id, 'day_of_month', day(click_time)::VARCHAR, NULL, count(*) FROM batched GROUP BY 1, 3
UNION ALL SELECT batch_id, 'year', year(click_time)::VARCHAR, NULL, count(*) FROM batched GROUP BY 1, 3
"""

COMMA_CORRUPTED_PLACES = r"""
SELECT place_id, country, city, f[1] AS read_country, f[2] AS read_city
FROM (SELECT *, string_split(regexp_replace(country || ',' || city, ',+$', ''), ',') AS f FROM geo_places)
WHERE f[1] IS DISTINCT FROM country OR f[2] IS DISTINCT FROM city
"""

COUNTER_ROLLUP = f"""
SELECT coalesce(f.counter, b.counter) AS counter, coalesce(f.key1, b.key1) AS key1, coalesce(f.key2, b.key2) AS key2,
       coalesce(f.n, 0)::BIGINT AS folded, (coalesce(f.n, 0) + coalesce(b.click_count, 0))::BIGINT AS click_count
FROM (SELECT counter, key1, key2, sum(click_count) AS n FROM ({COUNTER_INCREMENT_BY_BATCH}) GROUP BY ALL) f
FULL JOIN ({ALL_COUNTERS}) b ON b.counter = f.counter AND b.key1 = f.key1 AND b.key2 IS NOT DISTINCT FROM f.key2
"""

RAW_TABLE_COMPACTION = MESSAGE_CLICKS_CTE + BATCHED_CTE + r"""
SELECT click_time, country, city, max(ts) AS written_at FROM batched GROUP BY ALL
HAVING max(ts) > (SELECT max(ts) FROM batched) - INTERVAL 600 SECOND
"""
