-- uses: current_readings
SELECT
    * EXCLUDE (has_precip, is_adverse),
    max(local_time) FILTER (has_precip) OVER station AS last_precip_time
FROM current_readings
WINDOW station AS (PARTITION BY icao_code)
QUALIFY local_time = max(local_time) OVER station
