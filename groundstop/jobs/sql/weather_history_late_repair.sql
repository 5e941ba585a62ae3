-- uses: weather_history
WITH early_loads AS (SELECT * FROM raw_weather WHERE processed_dttm < '2025-03-15'),
before AS (
    WITH raw_weather AS (SELECT * FROM early_loads)
    SELECT * FROM ({weather_history})
)
SELECT
    after.* EXCLUDE (has_precip, loaded_dttm),
    CASE
        WHEN before.airport_rk IS NULL THEN 'insert'
        WHEN (before.w_speed, before.max_gws, before.t_deg, before.w_phenomena)
            IS DISTINCT FROM (after.w_speed, after.max_gws, after.t_deg, after.w_phenomena)
            THEN 'correct'
        WHEN before.valid_to_dttm != after.valid_to_dttm THEN 'shorten'
    END AS change_type,
    before.valid_to_dttm AS old_valid_to_dttm
FROM weather_history AS after
LEFT JOIN before USING (airport_rk, valid_from_dttm)
WHERE change_type IS NOT NULL
