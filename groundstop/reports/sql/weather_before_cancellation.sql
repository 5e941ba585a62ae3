-- uses: departures, airport_readings
SELECT
    row_id,
    origin_code,
    reason,
    sched_local,
    count(local_time) AS reading_cnt,
    count(*) FILTER (has_precip) AS precip_cnt,
    max(w_speed) AS max_w_speed,
    max(max_gws) AS top_gust,
    min(temperature) AS min_temperature,
    arg_max(temperature, local_time) - arg_min(temperature, local_time) AS temperature_change
FROM departures
LEFT JOIN airport_readings
    ON iata_code = origin_code AND local_time BETWEEN sched_local - INTERVAL 6 HOUR AND sched_local
WHERE cancelled
GROUP BY ALL
