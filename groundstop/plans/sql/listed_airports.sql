-- Per ICAO code, the first acceptable row.
-- uses: vetted_airports
SELECT * EXCLUDE (missing_icao, overlong)
FROM vetted_airports
WHERE NOT missing_icao AND NOT overlong
QUALIFY row_id = min(row_id) OVER (PARTITION BY icao_code)
