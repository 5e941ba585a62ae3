-- uses: refresh_cancelled_base
WITH early_loads AS (SELECT * FROM raw_flights WHERE processed_dttm < '2025-03-01'),
before AS (
    WITH raw_flights AS (SELECT * FROM early_loads)
    SELECT * FROM ({refresh_cancelled_base})
)
SELECT
    after.*,
    if(before.reason IS NULL, 'insert', 'update') AS change_type,
    before.reason AS old_reason
FROM (SELECT * FROM refresh_cancelled_base EXCEPT SELECT * FROM before) AS after
LEFT JOIN before USING (carrier_flight_num, sched_dttm_local, origin_airport_dk)
