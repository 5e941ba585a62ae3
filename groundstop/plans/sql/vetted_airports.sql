-- The raw airports, marked if the dimension cannot take them.
SELECT
    *,
    coalesce(icao_code, '') = '' AS missing_icao,
    (
        greatest(len(icao_code), len(iata_code), len(iso_country), len(city_code)) > 10
        OR len(type) > 30
        OR greatest(len(name), len(iso_region), len(region_name), len(city_name), len(time_zone))
            > 100
    ) IS TRUE AS overlong
FROM raw_airports
