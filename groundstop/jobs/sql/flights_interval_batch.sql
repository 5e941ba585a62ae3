-- uses: run_winners
SELECT
    * EXCLUDE (row_id, sched_local, interval_end) REPLACE (interval_end AS processed_dttm),
    lag(interval_end) OVER (
        PARTITION BY flight_dt, scheduled_dep_tm, carrier_code, carrier_flight_num
        ORDER BY interval_end
    ) AS previous_dttm,
    if(previous_dttm IS NULL, 'insert', 'update') AS change_type
FROM run_winners
QUALIFY interval_end = '2025-03-11 14:25:00'
