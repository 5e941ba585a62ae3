-- uses: utc_departures, airport_readings
SELECT
    row_id,
    origin_code,
    dest_code,
    origin.local_time AS origin_reading_time,
    dest.local_time AS dest_reading_time,
    origin.is_adverse AS origin_adverse,
    dest.is_adverse AS dest_adverse,
    CASE
        WHEN origin_adverse AND dest_adverse THEN 'both'
        WHEN origin_adverse THEN 'origin'
        WHEN dest_adverse THEN 'destination'
        WHEN origin_adverse IS NULL OR dest_adverse IS NULL THEN 'unknown'
        ELSE 'neither'
    END AS verdict
FROM utc_departures
ASOF LEFT JOIN airport_readings AS origin
    ON origin.iata_code = origin_code AND sched_local >= origin.local_time
ASOF LEFT JOIN airport_readings AS dest
    ON dest.iata_code = dest_code AND arr_local >= dest.local_time
WHERE weather_cancelled
