-- Per delivered file, its data lines, the rejected ones, and those that win a staging key.
-- uses: flight_file_rows, weather_line_readings
WITH files AS (
    SELECT 'flights' AS feed, delivery_id, file_name, count(*) FILTER (line_no > 1) AS read_cnt
    FROM flight_lines
    WHERE regexp_full_match(file_name, 'T_ONTIME_REPORTING-\d{4}-\d\d\.csv')
    GROUP BY ALL
    UNION ALL
    SELECT 'weather', delivery_id, file_name, count(*) FILTER (line_no > 7)
    FROM weather_lines
    WHERE regexp_full_match(file_name, '(?s).+_weather\.csv')
    GROUP BY ALL
),
good_lines AS (
    SELECT
        delivery_id,
        'T_ONTIME_REPORTING-' || year_month || '.csv' AS file_name,
        row_number() OVER (
            PARTITION BY flight_dt, scheduled_dep_tm, carrier_code, carrier_flight_num
            ORDER BY delivery_id DESC, year_month DESC, line_no DESC
        ) = 1 AS wins
    FROM flight_file_rows
    WHERE flight_dt || scheduled_dep_tm || carrier_code || carrier_flight_num IS NOT NULL
    UNION ALL
    SELECT delivery_id, file_name, problem IS NULL FROM weather_line_readings WHERE fault IS NULL
)
SELECT
    feed,
    delivery_id,
    file_name,
    read_cnt,
    read_cnt - count(wins) AS rejected_cnt,
    count(*) FILTER (wins) AS staged_cnt
FROM files
LEFT JOIN good_lines USING (delivery_id, file_name)
GROUP BY feed, delivery_id, file_name, read_cnt
