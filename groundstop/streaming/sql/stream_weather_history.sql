-- uses: weather_history
SELECT * EXCLUDE (has_precip, loaded_dttm) FROM weather_history
