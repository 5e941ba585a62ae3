-- uses: refresh_cancelled_due_weather
WITH early_loads AS (SELECT * FROM raw_weather WHERE processed_dttm < '2025-03-15'),
before AS (
    WITH raw_weather AS (SELECT * FROM early_loads)
    SELECT * FROM ({refresh_cancelled_due_weather})
)
SELECT *, 'update' AS change_type
FROM (SELECT * FROM refresh_cancelled_due_weather EXCEPT SELECT * FROM before)
