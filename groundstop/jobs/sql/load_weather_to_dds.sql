-- uses: weather_history
SELECT * EXCLUDE (has_precip, loaded_dttm), TIMESTAMP '2025-05-01 00:05:00' AS processed_dttm
FROM weather_history
