-- uses: weather_line_readings, current_readings
WITH files AS (
    SELECT DISTINCT delivery_id, file_name
    FROM weather_lines
    WHERE regexp_full_match(file_name, '(?s).+_weather\.csv')
),
compared AS (
    SELECT
        line.*,
        stored.processed_dttm IS NOT NULL AS is_known,
        line.temperature IS NOT DISTINCT FROM stored.temperature
            AND line.w_speed IS NOT DISTINCT FROM stored.w_speed
            AND line.max_gws IS NOT DISTINCT FROM stored.max_gws
            AND line.w_phenomena IS NOT DISTINCT FROM stored.w_phenomena AS is_same
    FROM weather_line_readings AS line
    LEFT JOIN current_readings AS stored USING (icao_code, local_time)
)
SELECT
    delivery_id,
    file_name,
    count(line_no) AS line_cnt,
    count(fault) AS malformed_cnt,
    min(local_time) FILTER (fault IS NULL) AS first_time,
    max(local_time) FILTER (fault IS NULL) AS last_time,
    count(*) FILTER (problem IS NULL AND NOT is_known) AS inserted_cnt,
    count(*) FILTER (problem IS NULL AND is_known AND NOT is_same) AS changed_cnt,
    count(*) FILTER (problem IS NULL AND is_known AND is_same) AS unchanged_cnt,
    count(*) FILTER (problem = 'repeated_key') AS superseded_cnt
FROM files
LEFT JOIN compared USING (delivery_id, file_name)
GROUP BY ALL
