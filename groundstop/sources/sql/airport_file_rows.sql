-- The well-formed data lines of the airport file, typed.
WITH split AS (
    SELECT
        line_no,
        [
            CASE WHEN f LIKE '"%' THEN replace(f[2:-2], '""', '"') ELSE nullif(f, '') END
            FOR f IN regexp_extract_all(line_text || ',', '("(?:[^"]|"")*"|[^",]*),', 1)
        ] AS fields
    FROM airport_lines
    WHERE line_no != 1 AND regexp_full_match(line_text || ',', '(("([^"]|"")*"|[^",]*),){11}')
)
SELECT
    line_no,
    fields[1] AS icao_code,
    fields[2] AS iata_code,
    fields[3] AS type,
    fields[4] AS name,
    try_cast(fields[5] AS INTEGER) AS elevation_ft,
    fields[6] AS iso_country,
    fields[7] AS iso_region,
    fields[8] AS region_name,
    fields[9] AS city_name,
    fields[10] AS city_code,
    fields[11] AS time_zone
FROM split
WHERE fields[5] IS NULL
    OR (regexp_full_match(fields[5], ' *[+-]?\d+ *') AND elevation_ft IS NOT NULL)
