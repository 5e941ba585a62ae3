-- uses: weather_in_force
WITH factors AS (
    SELECT
        origin_code,
        reason AS own_reason,
        unnest(['wind', 'gust', 'temperature', 'precip']) AS factor,
        unnest([w_speed, coalesce(max_gws, 0), temperature, has_precip::DOUBLE]) AS x
    FROM weather_in_force
    WHERE reading_time IS NOT NULL
),
by_reason AS (SELECT *, unnest(['carrier', 'weather', 'nas', 'security']) AS reason FROM factors),
pairs AS (SELECT *, (own_reason IS NOT DISTINCT FROM reason)::INTEGER AS y FROM by_reason)
SELECT
    origin_code,
    reason,
    factor,
    count(x) AS pair_cnt,
    count(x) FILTER (y = 1) AS cancelled_cnt,
    CASE WHEN count(DISTINCT x) > 1 AND count(DISTINCT y) FILTER (x IS NOT NULL) > 1
        THEN corr(x, y)
    END AS correlation
FROM pairs
GROUP BY ALL
