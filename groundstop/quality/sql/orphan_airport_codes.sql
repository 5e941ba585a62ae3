-- uses: current_flights, current_readings, listed_airports, usable_airports
WITH uses (used_as, airport_code, processed_dttm) AS (
    SELECT 'origin', origin_code, processed_dttm
    FROM current_flights ANTI JOIN usable_airports ON iata_code = origin_code
    UNION ALL
    SELECT 'dest', dest_code, processed_dttm
    FROM current_flights ANTI JOIN usable_airports ON iata_code = dest_code
    UNION ALL
    SELECT 'station', icao_code, processed_dttm
    FROM current_readings ANTI JOIN usable_airports USING (icao_code)
)
SELECT
    used_as,
    airport_code,
    CASE
        WHEN coalesce(airport_code, '') = '' THEN 'missing'
        WHEN airport_code IN (
            SELECT if(used_as = 'station', icao_code, iata_code) FROM listed_airports
        ) THEN 'unusable'
        ELSE 'unknown'
    END AS problem,
    count(*) AS row_cnt,
    min(processed_dttm) AS first_loaded,
    max(processed_dttm) AS last_loaded
FROM uses
GROUP BY used_as, airport_code
