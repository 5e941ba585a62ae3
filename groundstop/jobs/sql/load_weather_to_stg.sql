-- uses: current_readings
SELECT * EXCLUDE (has_precip, is_adverse) REPLACE (TIMESTAMP '2025-05-01' AS processed_dttm)
FROM current_readings
