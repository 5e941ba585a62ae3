-- uses: load_cancelled_flights, usable_airports, reason_codes
SELECT
    fact.* EXCLUDE (processed_dttm),
    coalesce(stated_reason, 'unknown') AS reason,
    name AS airport_nm,
    city_name AS city_nm,
    region_name AS region_nm
FROM load_cancelled_flights AS fact
JOIN usable_airports ON iata_code = origin_airport_dk
LEFT JOIN reason_codes USING (cancellation_code)
