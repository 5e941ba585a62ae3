-- uses: delivered_as_raw_flights
WITH raw_flights AS (SELECT * FROM delivered_as_raw_flights)
SELECT * EXCLUDE (row_id, processed_dttm, interval_end, sched_local) FROM ({current_flights})
