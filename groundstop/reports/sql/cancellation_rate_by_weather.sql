-- uses: weather_in_force
SELECT
    origin_code,
    CASE
        WHEN w_speed IS NULL THEN 'unknown'
        WHEN w_speed < 5 THEN 'light'
        WHEN w_speed < 10 THEN 'moderate'
        WHEN w_speed < 15 THEN 'strong'
        ELSE 'severe'
    END AS wind_band,
    CASE
        WHEN temperature IS NULL THEN 'unknown'
        WHEN temperature < -15 THEN 'deep_frost'
        WHEN temperature < 0 THEN 'frost'
        WHEN temperature < 15 THEN 'cool'
        ELSE 'warm'
    END AS temp_band,
    has_precip,
    count(*) AS departure_cnt,
    count(*) FILTER (cancelled) AS cancelled_cnt,
    count(*) FILTER (weather_cancelled) AS weather_cnt,
    cancelled_cnt / departure_cnt AS cancel_rate,
    cancel_rate / nullif(sum(cancelled_cnt) OVER airport / sum(departure_cnt) OVER airport, 0)
        AS lift
FROM weather_in_force
WHERE reading_time IS NOT NULL
GROUP BY origin_code, wind_band, temp_band, has_precip
WINDOW airport AS (PARTITION BY origin_code)
