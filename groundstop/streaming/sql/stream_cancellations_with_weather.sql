-- uses: weather_in_force
SELECT
    row_id,
    carrier_code,
    carrier_flight_num,
    origin_code,
    sched_local,
    reading_time,
    temperature,
    w_speed,
    max_gws,
    w_phenomena,
    has_precip
FROM weather_in_force
WHERE weather_cancelled
