-- The current flights that were flown or cancelled, from some origin at a known time.
-- uses: current_flights, reason_codes
SELECT
    current_flights.*,
    sched_local::DATE AS flight_date,
    strftime(sched_local, '%Y-%m') AS flight_month,
    cancelled_flg = 1 AS cancelled,
    CASE WHEN cancelled THEN coalesce(stated_reason, 'unknown') END AS reason,
    (reason = 'weather') IS TRUE AS weather_cancelled,
    (NOT cancelled AND weather_delay_min > 0) IS TRUE AS weather_delayed
FROM current_flights
LEFT JOIN reason_codes USING (cancellation_code)
WHERE sched_local IS NOT NULL AND origin_code IS NOT NULL AND cancelled_flg IN (0, 1)
