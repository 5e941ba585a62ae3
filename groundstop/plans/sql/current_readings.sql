-- The most recently loaded reading per station and time.
-- uses: clean_readings
SELECT *, has_precip OR (w_speed >= 10) IS TRUE AS is_adverse
FROM clean_readings
QUALIFY row_number() OVER (PARTITION BY icao_code, local_time ORDER BY processed_dttm DESC) = 1
