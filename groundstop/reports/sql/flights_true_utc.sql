-- uses: utc_departures
SELECT
    row_id,
    origin_code,
    dest_code,
    sched_local,
    dep_utc,
    clock_state,
    arr_utc,
    date_sub('minute', dep_utc, arr_utc)::INTEGER AS block_min
FROM utc_departures
