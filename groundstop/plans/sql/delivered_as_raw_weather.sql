-- The delivered weather files as one load of the raw table, later than any other.
-- uses: load_weather_to_ods
SELECT *, TIMESTAMP '9000-01-01' AS processed_dttm FROM load_weather_to_ods
