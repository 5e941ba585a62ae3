-- uses: vetted_airports, listed_airports, zone_names
WITH faults (row_id, problem) AS (
    SELECT row_id, 'missing_icao' FROM vetted_airports WHERE missing_icao
    UNION ALL
    SELECT row_id, 'overlong' FROM vetted_airports WHERE overlong
    UNION ALL
    SELECT row_id, 'repeated_icao'
    FROM vetted_airports ANTI JOIN listed_airports USING (row_id)
    WHERE NOT missing_icao AND NOT overlong
    UNION ALL
    SELECT row_id, 'missing_iata' FROM listed_airports WHERE coalesce(iata_code, '') = ''
    UNION ALL
    SELECT row_id, 'bad_zone'
    FROM listed_airports ANTI JOIN zone_names ON zone_names.name = time_zone
    UNION ALL
    SELECT row_id, 'shared_iata'
    FROM listed_airports
    WHERE iata_code != ''
    QUALIFY count(*) OVER (PARTITION BY iata_code) > 1
)
SELECT row_id, problem, icao_code, iata_code FROM faults JOIN raw_airports USING (row_id)
