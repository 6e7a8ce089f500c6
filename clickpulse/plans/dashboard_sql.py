"""Reference SQL (DuckDB dialect) for the serving-table and dashboard queries, over views
``interval_count_writes`` and ``dashboard_polls``."""

from clickpulse.plans.live_sql import LIVE_COUNT_REVISIONS

# The per-second table at 2026-03-02 12:00:00: latest write per second not after the
# store time (ties by write id), visible while written_at + 600 s is later.
INTERVAL_SERVING_STATE = r"""
SELECT click_time, click_count, written_at FROM (
    SELECT click_time::TIMESTAMP AS click_time, click_count, written_at::TIMESTAMP AS written_at,
           row_number() OVER (PARTITION BY click_time ORDER BY written_at DESC, write_id DESC) AS rn
    FROM interval_count_writes WHERE written_at::TIMESTAMP <= TIMESTAMP '2026-03-02 12:00:00'
) WHERE rn = 1 AND written_at + INTERVAL 600 SECOND > TIMESTAMP '2026-03-02 12:00:00'
"""

TOTAL_INTERVAL_CLICKS = r"SELECT coalesce(sum(click_count), 0)::BIGINT AS total FROM (" + INTERVAL_SERVING_STATE + ")"

LIVE_TRAILING_SERIES = r"""
WITH store AS (
    SELECT click_time, click_count FROM (
        SELECT click_time::TIMESTAMP AS click_time, click_count, written_at::TIMESTAMP AS written_at,
               row_number() OVER (PARTITION BY click_time ORDER BY written_at DESC, write_id DESC) AS rn
        FROM interval_count_writes WHERE written_at::TIMESTAMP <= TIMESTAMP '2026-03-02 12:00:00.500'
    ) WHERE rn = 1 AND written_at + INTERVAL 600 SECOND > TIMESTAMP '2026-03-02 12:00:00.500'
      AND click_time > TIMESTAMP '2026-03-02 12:00:00' - INTERVAL 259 SECOND
      AND click_time < TIMESTAMP '2026-03-02 12:00:00' - INTERVAL 59 SECOND
), filled AS (
    SELECT * FROM store
    UNION ALL SELECT TIMESTAMP '1970-01-01 00:00:00', 0 WHERE NOT EXISTS (SELECT 1 FROM store)
)
SELECT click_time, click_count, (row_number() OVER (ORDER BY click_time) - 1)::INTEGER AS position
FROM filled ORDER BY click_time
"""

# Every poll with the series it was served.
POLL_SERIES_CTE = r"""
WITH polls AS (
    SELECT poll_id, as_of::TIMESTAMP AS as_of, date_trunc('second', as_of::TIMESTAMP) AS t FROM dashboard_polls
), writes AS (
    SELECT write_id, click_time::TIMESTAMP AS click_time, click_count, written_at::TIMESTAMP AS written_at
    FROM interval_count_writes
), candidates AS (
    SELECT p.poll_id, w.click_time, w.click_count, w.written_at,
           row_number() OVER (PARTITION BY p.poll_id, w.click_time ORDER BY w.written_at DESC, w.write_id DESC) AS rn
    FROM polls p JOIN writes w
      ON w.written_at <= p.as_of
     AND w.click_time > p.t - INTERVAL 259 SECOND AND w.click_time < p.t - INTERVAL 59 SECOND
), points AS (
    SELECT poll_id, click_time, click_count FROM candidates
    WHERE rn = 1 AND written_at + INTERVAL 600 SECOND > (SELECT as_of FROM polls q WHERE q.poll_id = candidates.poll_id)
), served AS (
    SELECT p.poll_id, coalesce(s.click_time, TIMESTAMP '1970-01-01 00:00:00') AS click_time,
           coalesce(s.click_count, 0) AS click_count, s.click_time IS NOT NULL AS real
    FROM polls p LEFT JOIN points s USING (poll_id)
)
"""

DASHBOARD_REFRESH_JOB = POLL_SERIES_CTE + r"""
SELECT poll_id, click_time, click_count::INTEGER AS click_count,
       (row_number() OVER (PARTITION BY poll_id ORDER BY click_time) - 1)::INTEGER AS position
FROM served
"""

DASHBOARD_FRAME_STATS = POLL_SERIES_CTE + r"""
SELECT poll_id, sum(real::INTEGER)::INTEGER AS points,
       least(0, min(click_count))::INTEGER AS y_min, greatest(45, max(click_count))::INTEGER AS y_max,
       arg_max(click_time, click_time) AS latest_time, arg_max(click_count, click_time)::INTEGER AS latest_count,
       greatest(6, round_even(arg_max(click_count, click_time) / 10, 0))::INTEGER AS ticks
FROM served GROUP BY poll_id
"""

DASHBOARD_QUERY_LOAD = r"""
SELECT date_trunc('second', as_of::TIMESTAMP) AS second, count(*)::BIGINT AS polls,
       count(DISTINCT browser_id)::BIGINT AS browsers, count(*) FILTER (WHERE browser_id IS NULL)::BIGINT AS anonymous
FROM dashboard_polls GROUP BY 1
"""

POLL_SESSIONS = r"""
WITH gaps AS (
    SELECT browser_id, as_of::TIMESTAMP AS as_of,
           CASE WHEN lag(as_of) OVER w IS NULL OR epoch_us(as_of) - epoch_us(lag(as_of) OVER w) > 30000000
                THEN 1 ELSE 0 END AS start
    FROM dashboard_polls WHERE browser_id IS NOT NULL
    WINDOW w AS (PARTITION BY browser_id ORDER BY as_of)
), numbered AS (
    SELECT *, sum(start) OVER (PARTITION BY browser_id ORDER BY as_of ROWS UNBOUNDED PRECEDING) AS session FROM gaps
)
SELECT browser_id, min(as_of) AS session_start, max(as_of) AS session_end, count(*)::BIGINT AS polls
FROM numbered GROUP BY browser_id, session
"""

INTERVAL_REVISION_STATS = r"""
SELECT click_time::TIMESTAMP AS click_time, count(*)::BIGINT AS writes,
       arg_min(click_count, (written_at, write_id))::INTEGER AS first_count,
       arg_max(click_count, (written_at, write_id))::INTEGER AS final_count,
       (epoch_us(max(written_at)) - epoch_us(click_time)) / 1e6 AS last_delay_s
FROM interval_count_writes GROUP BY click_time
"""

REPLAY_CONSISTENCY_CHECK = r"""
WITH per_run AS (
    SELECT batch_id, run_id, list_sort(list((epoch_us(click_time), click_count))) AS rows_written
    FROM interval_count_writes GROUP BY 1, 2
)
SELECT p.batch_id, count(*)::INTEGER AS runs, (SELECT count(*) FROM interval_count_writes w WHERE w.batch_id = p.batch_id)::BIGINT AS writes,
       count(DISTINCT rows_written) = 1 AS identical
FROM per_run p GROUP BY p.batch_id HAVING count(*) > 1
"""

# Per poll, the newest second whose latest write at poll time is still visible.
SERVING_FRESHNESS = r"""
WITH polls AS (
    SELECT poll_id, as_of::TIMESTAMP AS as_of FROM dashboard_polls
), latest AS (
    SELECT p.poll_id, w.click_time::TIMESTAMP AS click_time, w.written_at::TIMESTAMP AS written_at,
           row_number() OVER (PARTITION BY p.poll_id, w.click_time ORDER BY w.written_at DESC, w.write_id DESC) AS rn
    FROM polls p JOIN interval_count_writes w ON w.written_at::TIMESTAMP <= p.as_of
), visible AS (
    SELECT l.poll_id, max(l.click_time) AS newest
    FROM latest l JOIN polls p USING (poll_id)
    WHERE l.rn = 1 AND l.written_at + INTERVAL 600 SECOND > p.as_of
    GROUP BY l.poll_id
)
SELECT p.poll_id, p.as_of, v.newest AS newest_visible, (epoch_us(p.as_of) - epoch_us(v.newest)) / 1e6 AS lag_s
FROM polls p LEFT JOIN visible v USING (poll_id)
"""

DASHBOARD_COMPLETENESS = r"""
WITH spans AS (
    SELECT poll_id, as_of::TIMESTAMP AS a, date_trunc('second', as_of::TIMESTAMP) AS t FROM dashboard_polls
), w AS (
    SELECT *, click_time::TIMESTAMP AS ct, written_at::TIMESTAMP AS wa FROM interval_count_writes
), final AS (
    SELECT ct, arg_max(click_count, (wa, write_id)) AS n FROM w GROUP BY 1
), finals AS (
    SELECT poll_id, coalesce(sum(n), 0)::BIGINT AS final_clicks
    FROM spans LEFT JOIN final ON ct > t - INTERVAL 259 SECOND AND ct < t - INTERVAL 59 SECOND GROUP BY 1
), seen AS (
    SELECT poll_id, a, ct, arg_max(click_count, (wa, write_id)) AS n, max(wa) AS last
    FROM spans JOIN w ON ct > t - INTERVAL 259 SECOND AND ct < t - INTERVAL 59 SECOND AND wa <= a GROUP BY 1, 2, 3
), shown AS (
    SELECT poll_id, sum(n)::BIGINT AS shown_clicks FROM seen WHERE last + INTERVAL 600 SECOND > a GROUP BY 1
)
SELECT poll_id, coalesce(shown_clicks, 0)::BIGINT AS shown_clicks, final_clicks, coalesce(shown_clicks, 0) / nullif(final_clicks, 0)::DOUBLE AS completeness
FROM finals LEFT JOIN shown USING (poll_id)
"""

# The polls' series from the counts that the live count writes at the end of each minute of arrivals.
LIVE_DASHBOARD = f"""
WITH interval_count_writes AS (
    SELECT row_number() OVER () AS write_id, click_time, click_count, arrival_minute + INTERVAL 1 MINUTE AS written_at FROM ({LIVE_COUNT_REVISIONS})
)
SELECT * FROM ({DASHBOARD_REFRESH_JOB})
"""
