-- uses: delivered_as_raw_weather
WITH all_loads AS (SELECT * FROM raw_weather UNION ALL BY NAME FROM delivered_as_raw_weather),
history AS (
    WITH raw_weather AS (SELECT * FROM all_loads)
    SELECT * FROM ({weather_history})
)
SELECT * EXCLUDE (has_precip, loaded_dttm), loaded_dttm = '9000-01-01' AS from_file FROM history
