-- uses: clean_readings
WITH judged AS (SELECT *, has_precip OR (w_speed >= 10) IS TRUE AS is_adverse FROM clean_readings),
pairs AS (
    SELECT
        icao_code,
        local_time,
        processed_dttm,
        lag(processed_dttm) OVER loads AS previous_dttm,
        lag(temperature) OVER loads AS old_temperature,
        temperature AS new_temperature,
        lag(w_speed) OVER loads AS old_w_speed,
        w_speed AS new_w_speed,
        lag(max_gws) OVER loads AS old_max_gws,
        max_gws AS new_max_gws,
        lag(w_phenomena) OVER loads AS old_w_phenomena,
        w_phenomena AS new_w_phenomena,
        CASE WHEN lag(is_adverse) OVER loads != is_adverse THEN if(is_adverse, 'adverse', 'calm')
        END AS turned
    FROM judged
    WINDOW loads AS (PARTITION BY icao_code, local_time ORDER BY processed_dttm)
)
SELECT
    *,
    concat_ws(
        ',',
        CASE WHEN old_temperature IS DISTINCT FROM new_temperature THEN 'temperature' END,
        CASE WHEN old_w_speed IS DISTINCT FROM new_w_speed THEN 'w_speed' END,
        CASE WHEN old_max_gws IS DISTINCT FROM new_max_gws THEN 'max_gws' END,
        CASE WHEN old_w_phenomena IS DISTINCT FROM new_w_phenomena THEN 'w_phenomena' END
    ) AS changed_columns
FROM pairs
WHERE previous_dttm IS NOT NULL AND changed_columns != ''
