-- uses: listed_airports, delivered_as_raw_airports, current_flights
WITH after AS (
    WITH raw_airports AS (SELECT * FROM delivered_as_raw_airports)
    SELECT * FROM ({listed_airports})
),
compared AS (
    SELECT
        icao_code,
        CASE
            WHEN before.row_id IS NULL THEN 'added'
            WHEN after.row_id IS NULL THEN 'removed'
            ELSE 'changed'
        END AS change_type,
        CASE WHEN change_type = 'changed' THEN concat_ws(
            ',',
            if(before.iata_code IS DISTINCT FROM after.iata_code, 'iata_code', NULL),
            if(before.type IS DISTINCT FROM after.type, 'type', NULL),
            if(before.name IS DISTINCT FROM after.name, 'name', NULL),
            if(before.elevation_ft IS DISTINCT FROM after.elevation_ft, 'elevation_ft', NULL),
            if(before.iso_country IS DISTINCT FROM after.iso_country, 'iso_country', NULL),
            if(before.iso_region IS DISTINCT FROM after.iso_region, 'iso_region', NULL),
            if(before.region_name IS DISTINCT FROM after.region_name, 'region_name', NULL),
            if(before.city_name IS DISTINCT FROM after.city_name, 'city_name', NULL),
            if(before.city_code IS DISTINCT FROM after.city_code, 'city_code', NULL),
            if(before.time_zone IS DISTINCT FROM after.time_zone, 'time_zone', NULL)
        ) END AS changed_columns,
        before.iata_code AS old_iata_code,
        after.iata_code AS new_iata_code
    FROM listed_airports AS before
    FULL JOIN after USING (icao_code)
),
origins AS (
    SELECT origin_code, count(*) AS n FROM current_flights WHERE origin_code != '' GROUP BY ALL
)
SELECT compared.*, coalesce(sum(n), 0)::BIGINT AS flight_cnt
FROM compared
LEFT JOIN origins ON origin_code IN (old_iata_code, new_iata_code)
WHERE changed_columns IS DISTINCT FROM ''
GROUP BY ALL
