-- uses: departures, usable_airports, delivered_as_raw_airports
WITH new_airports AS (
    WITH raw_airports AS (SELECT * FROM delivered_as_raw_airports)
    SELECT * FROM ({usable_airports})
)
SELECT
    row_id,
    if(cancelled, 'cancelled', 'completed') AS fact,
    carrier_code,
    carrier_flight_num,
    origin_code,
    time_zone,
    timezone(time_zone, timezone('UTC', sched_local)) AS event_dttm
FROM departures
JOIN new_airports ON iata_code = origin_code
WHERE origin_code NOT IN (SELECT iata_code FROM usable_airports)
