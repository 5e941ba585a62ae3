-- The latest version of each flight.
-- uses: flight_versions
SELECT *
FROM flight_versions
QUALIFY row_number() OVER (
    PARTITION BY flight_dt, scheduled_dep_tm, carrier_code, carrier_flight_num
    ORDER BY processed_dttm DESC, row_id DESC
) = 1
