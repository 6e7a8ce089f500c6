"""Reference SQL (DuckDB dialect) for the queries over live and historical clicks together."""

from clickpulse.plans.history_sql import LINE_CLICKS_CTE
from clickpulse.plans.live_sql import MESSAGE_CLICKS_CTE

# Clicks of the statement before it, each with the longest listed place that its fields begin with.
MATCHED_PLACES = r"""
SELECT place_id, count(*) AS click_count, count(*) FILTER (WHERE (fields[2], fields[3]) IS DISTINCT FROM (country, city)) AS misfiled
FROM (
    SELECT fields, arg_max(p, (len(p.k), -p.place_id)) AS p FROM (
        SELECT c.id, c.fields, p FROM named c LEFT JOIN listed p ON c.names[1:len(p.k)] = p.k
    ) GROUP BY id, fields
), LATERAL (SELECT p.place_id, p.country, p.city) GROUP BY 1
"""

LISTED_CTE = r"""
, listed AS (
    SELECT *, list_transform(string_split(country || ',' || city, ','), lambda x: lower(trim(x, chr(9) || chr(10) || chr(13) || ' '))) AS k FROM geo_places
), named AS (
    SELECT row_number() OVER () AS id, fields, list_transform(fields[2:], lambda x: lower(trim(x, chr(9) || chr(10) || chr(13) || ' '))) AS names
    FROM parsed WHERE {click}
)
"""

LIVE_PLACES = MESSAGE_CLICKS_CTE + LISTED_CTE.format(click="reason IS NULL") + MATCHED_PLACES
PAST_PLACES = LINE_CLICKS_CTE + LISTED_CTE.format(click="is_click") + MATCHED_PLACES

PLACE_REPAIR = f"""
SELECT p.place_id, p.country, p.city, coalesce(m.click_count, 0)::BIGINT AS click_count,
       CASE WHEN p.place_id IS NOT NULL THEN coalesce(m.misfiled, 0)::BIGINT END AS misfiled
FROM (SELECT * FROM geo_places UNION ALL SELECT NULL, NULL, NULL) p
LEFT JOIN ({LIVE_PLACES}) m ON m.place_id IS NOT DISTINCT FROM p.place_id
"""

TRENDING_PLACES = f"""
WITH both_counts AS (
    SELECT p.*, coalesce(l.click_count, 0)::BIGINT AS x, coalesce(h.click_count, 0)::BIGINT AS y
    FROM geo_places p LEFT JOIN ({LIVE_PLACES}) l USING (place_id) LEFT JOIN ({PAST_PLACES}) h USING (place_id)
), totals AS (SELECT *, sum(x) OVER ()::DOUBLE AS n, sum(y) OVER ()::DOUBLE AS k FROM both_counts)
SELECT place_id, country, city, x AS live_clicks, y AS past_clicks, x / nullif(n, 0) AS live_share, y / nullif(k, 0) AS past_share,
       (x / nullif(n, 0) - y / nullif(k, 0)) / nullif(sqrt((x + y) / (n + k) * (1 - (x + y) / (n + k)) * (1 / nullif(n, 0) + 1 / nullif(k, 0))), 0) AS z_score
FROM totals
"""

CLICK_CUBE = f"""
WITH every_click AS (
    SELECT click_time, country, city FROM ({MESSAGE_CLICKS_CTE} SELECT * FROM clicks)
    UNION ALL SELECT click_time, country, city FROM ({LINE_CLICKS_CTE} SELECT * FROM clicks)
), dated AS (SELECT year(click_time)::INTEGER AS year, month(click_time)::INTEGER AS month, day(click_time)::INTEGER AS day, country, city FROM every_click)
SELECT year, month, day, country, city, count(*)::BIGINT AS click_count FROM dated
GROUP BY GROUPING SETS (
    (), (country), (country, city), (year), (year, country), (year, country, city), (year, month), (year, month, country),
    (year, month, country, city), (year, month, day), (year, month, day, country), (year, month, day, country, city)
)
"""
