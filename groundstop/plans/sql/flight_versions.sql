-- The raw flights with a filled key and integer measures, and the end of their run interval.
SELECT
    COLUMNS(lambda c: NOT regexp_matches(c, '_min$|group_num$|_flg$|_cnt$|^distance$')),
    try_cast(roundbankers(COLUMNS('_min$|group_num$|_flg$|_cnt$|^distance$'), 0) AS INTEGER),
    time_bucket(INTERVAL 5 MINUTE, processed_dttm) + INTERVAL 5 MINUTE AS interval_end,
    CASE
        WHEN regexp_matches(flight_dt, '^\d\d?/\d\d?/\d{4}( |$)')
            AND split_part(flight_dt, ' ', 1) NOT LIKE '%/0000'
            AND regexp_full_match(scheduled_dep_tm, '([01]\d|2[0-3])[0-5]\d')
        THEN try_strptime(split_part(flight_dt, ' ', 1) || ' ' || scheduled_dep_tm, '%m/%d/%Y %H%M')
    END AS sched_local
FROM raw_flights
WHERE flight_dt || scheduled_dep_tm || carrier_code || carrier_flight_num IS NOT NULL
