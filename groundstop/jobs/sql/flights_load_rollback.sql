-- uses: fact_rows
WITH other_loads AS (
    SELECT * FROM raw_flights
    WHERE processed_dttm < '2025-03-11 14:20:00' OR processed_dttm >= '2025-03-11 14:25:00'
),
after AS (
    WITH raw_flights AS (SELECT * FROM other_loads)
    SELECT * FROM ({fact_rows})
)
SELECT
    before.fact,
    before.carrier_flight_num,
    before.event_dttm,
    before.origin_airport_dk,
    before.carrier_code,
    if(after.fact IS NULL, 'delete', 'restore') AS change_type,
    after.processed_dttm AS restored_dttm,
    after.carrier_code AS restored_carrier_code,
    after.dep_delay_min AS restored_delay_min,
    after.cancellation_code AS restored_cancellation_code
FROM fact_rows AS before
LEFT JOIN after
    ON after.fact = before.fact
    AND after.carrier_flight_num = before.carrier_flight_num
    AND after.event_dttm = before.event_dttm
    AND after.origin_airport_dk = before.origin_airport_dk
    AND if(after.fact = 'completed', after.carrier_code, '')
        = if(before.fact = 'completed', before.carrier_code, '')
WHERE before.row_id NOT IN (SELECT row_id FROM other_loads)
