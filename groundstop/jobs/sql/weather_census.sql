-- What weather staging and the history hold per airport once all raw readings have reached them.
-- uses: current_readings, weather_history
SELECT
    table_name,
    airport_code,
    count(*) AS row_cnt,
    count(*) FILTER (has_precip) AS precip_cnt,
    count(*) FILTER (is_open) AS open_cnt,
    max(row_time) AS last_time,
    avg(w_speed) AS avg_w_speed
FROM (
    SELECT 'stg_weather', icao_code, has_precip, false, local_time, w_speed
    FROM current_readings
    UNION ALL
    SELECT
        'dds_weather', airport_rk, has_precip, valid_to_dttm = '5999-01-01 00:00:00',
        valid_from_dttm, w_speed
    FROM weather_history
) AS held (table_name, airport_code, has_precip, is_open, row_time, w_speed)
GROUP BY ALL
