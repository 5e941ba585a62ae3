-- uses: flight_versions
WITH texts AS (
    SELECT
        row_id,
        processed_dttm,
        COLUMNS(* EXCLUDE (row_id, processed_dttm, interval_end, sched_local))::VARCHAR
    FROM flight_versions
),
cells AS (
    FROM texts UNPIVOT INCLUDE NULLS (new_value FOR column_name IN (COLUMNS(* EXCLUDE (
        row_id, processed_dttm, flight_dt, scheduled_dep_tm, carrier_code, carrier_flight_num
    ))))
)
SELECT *, lag(row_id) OVER history AS previous_row_id, lag(new_value) OVER history AS old_value
FROM cells
WINDOW history AS (
    PARTITION BY flight_dt, scheduled_dep_tm, carrier_code, carrier_flight_num, column_name
    ORDER BY processed_dttm, row_id
)
QUALIFY previous_row_id IS NOT NULL AND old_value IS DISTINCT FROM new_value
