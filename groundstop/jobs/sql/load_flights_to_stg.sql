-- uses: current_flights
SELECT * EXCLUDE (row_id, sched_local, interval_end) REPLACE (interval_end AS processed_dttm)
FROM current_flights
