-- uses: weather_in_force
SELECT
    row_id,
    origin_code,
    carrier_code,
    sched_local,
    cancelled,
    dep_delay_min,
    reading_time,
    temperature,
    w_speed,
    max_gws,
    w_phenomena,
    has_precip,
    date_sub('minute', reading_time, sched_local) AS age_min
FROM weather_in_force
