-- uses: weather_census
WITH staged AS (
    SELECT * FROM raw_weather
    WHERE processed_dttm < '2025-02-01 09:30:00' AND strftime(processed_dttm, '%Y-%m') != '2024-12'
),
handed_on AS (SELECT * FROM staged WHERE processed_dttm < '2025-02-01 09:25:00'),
staging_at_stop AS (
    WITH raw_weather AS (SELECT * FROM staged)
    SELECT * FROM ({weather_census}) WHERE table_name = 'stg_weather'
),
history_at_stop AS (
    WITH raw_weather AS (SELECT * FROM handed_on)
    SELECT * FROM ({weather_census}) WHERE table_name = 'dds_weather'
)
SELECT 'stopped' AS moment, * FROM staging_at_stop
UNION ALL
SELECT 'stopped', * FROM history_at_stop
UNION ALL
SELECT 'resumed', * FROM weather_census
