-- uses: weather_in_force
SELECT
    origin_code,
    if(cancelled, reason, 'completed') AS outcome,
    count(*) AS flight_cnt,
    avg(w_speed) AS avg_w_speed,
    median(w_speed) AS median_w_speed,
    max(max_gws) AS top_gust,
    avg(temperature) AS avg_temperature,
    min(temperature) AS min_temperature,
    avg(has_precip::INTEGER) AS precip_share
FROM weather_in_force
WHERE reading_time IS NOT NULL
GROUP BY ALL
