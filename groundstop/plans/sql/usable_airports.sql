-- Per IATA code, the listed airport with a valid zone and the least ICAO code.
-- uses: listed_airports, zone_names
SELECT * EXCLUDE (row_id)
FROM listed_airports
WHERE iata_code != '' AND time_zone IN (SELECT name FROM zone_names)
QUALIFY icao_code = min(icao_code) OVER (PARTITION BY iata_code)
