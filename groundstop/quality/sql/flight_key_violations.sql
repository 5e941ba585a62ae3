WITH reports AS (
    SELECT *, struct_pack(*COLUMNS(* EXCLUDE (row_id, processed_dttm))) AS content FROM raw_flights
)
SELECT
    min(row_id) AS first_row_id,
    time_bucket(INTERVAL 5 MINUTE, processed_dttm) + INTERVAL 5 MINUTE AS interval_end,
    flight_dt,
    scheduled_dep_tm,
    carrier_code,
    carrier_flight_num,
    CASE
        WHEN flight_dt || scheduled_dep_tm || carrier_code || carrier_flight_num IS NULL
            THEN 'null_key'
        WHEN count(DISTINCT content) > 1 THEN 'conflict'
        ELSE 'repeat'
    END AS problem,
    count(*) AS row_cnt,
    count(DISTINCT content) AS variant_cnt
FROM reports
GROUP BY interval_end, flight_dt, scheduled_dep_tm, carrier_code, carrier_flight_num
HAVING problem = 'null_key' OR row_cnt > 1
