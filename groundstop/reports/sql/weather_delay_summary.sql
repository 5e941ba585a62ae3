-- uses: load_completed_flights, weather_history
SELECT
    origin_airport_dk,
    CASE
        WHEN w_speed IS NULL THEN 'unknown'
        WHEN w_speed < 5 THEN 'light'
        WHEN w_speed < 10 THEN 'moderate'
        WHEN w_speed < 15 THEN 'strong'
        ELSE 'severe'
    END AS wind_band,
    CASE has_precip WHEN TRUE THEN 'yes' WHEN FALSE THEN 'no' ELSE 'unknown' END AS precip,
    count(*) AS flight_cnt,
    avg(dep_delay_min) AS avg_delay_min,
    max(dep_delay_min) AS max_delay_min
FROM load_completed_flights
ASOF LEFT JOIN weather_history
    ON airport_rk = origin_airport_dk
    AND if(flight_dttm_local < '5999-01-01', flight_dttm_local, NULL) >= valid_from_dttm
WHERE contains(delay_reasons_code, 'Weather')
GROUP BY ALL
