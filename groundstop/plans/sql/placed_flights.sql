-- The versions that staging hands on and a fact can take, with the columns of both facts.
-- uses: run_winners, usable_airports
SELECT
    run_winners.row_id,
    processed_dttm AS loaded_dttm,
    interval_end + INTERVAL 5 MINUTE AS processed_dttm,
    if(cancelled_flg = 1, 'cancelled', 'completed') AS fact,
    carrier_flight_num,
    timezone(time_zone, timezone('UTC', sched_local)) AS event_dttm,
    origin_code AS origin_airport_dk,
    carrier_code,
    dest_code AS dest_airport_dk,
    if(cancelled_flg = 0, tail_num, NULL) AS tail_num,
    if(cancelled_flg = 0, distance::DOUBLE, NULL) AS distance_m,
    CASE WHEN cancelled_flg = 0 THEN try_cast(
        carrier_delay_min::BIGINT + weather_delay_min + nas_delay_min + security_delay_min
        + late_aircraft_delay_min AS INTEGER
    ) END AS dep_delay_min,
    CASE WHEN cancelled_flg = 0 THEN coalesce(array_to_string(list_where(
        ['Carrier ', 'Weather ', 'NAS ', 'Security ', 'Late_aircraft'],
        [
            (cause > 0) IS TRUE FOR cause IN [
                carrier_delay_min, weather_delay_min, nas_delay_min, security_delay_min,
                late_aircraft_delay_min
            ]
        ]
    ), ''), '') END AS delay_reasons_code,
    if(cancelled_flg = 1, cancellation_code, NULL) AS cancellation_code
FROM run_winners
JOIN usable_airports ON iata_code = origin_code
WHERE sched_local IS NOT NULL AND cancelled_flg IN (0, 1)
