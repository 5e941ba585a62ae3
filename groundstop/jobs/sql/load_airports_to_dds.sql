-- uses: listed_airports
SELECT
    icao_code AS airport_rk,
    * EXCLUDE (row_id)
    REPLACE (elevation_ft::DOUBLE AS elevation_ft)
    RENAME (
        type AS airport_type_code,
        name AS airport_nm,
        iso_country AS country_iso_code,
        iso_region AS region_iso_code,
        region_name AS region_nm,
        city_name AS city_nm
    )
FROM listed_airports
