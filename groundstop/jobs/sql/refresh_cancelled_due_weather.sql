-- uses: refresh_cancelled_base, weather_history
SELECT * EXCLUDE (cancellation_code, reason, airport_rk, valid_to_dttm, loaded_dttm)
FROM refresh_cancelled_base
ASOF LEFT JOIN weather_history
    ON airport_rk = origin_airport_dk
    AND if(sched_dttm_local < '5999-01-01', sched_dttm_local, NULL) >= valid_from_dttm
WHERE reason = 'weather'
