-- uses: file_outcomes, weather_line_readings
-- uses: delivered_as_raw_airports, delivered_as_raw_flights, delivered_as_raw_weather
WITH found_first AS (
    SELECT delivery_id, file_name
    FROM file_outcomes
    WINDOW same_name AS (PARTITION BY file_name)
    QUALIFY 4 * row_number() OVER (same_name ORDER BY delivery_id)
        BETWEEN count(*) OVER same_name + 1 AND 3 * count(*) OVER same_name
),
first_flights AS (SELECT * FROM flight_lines SEMI JOIN found_first USING (delivery_id, file_name)),
first_weather AS (SELECT * FROM weather_lines SEMI JOIN found_first USING (delivery_id, file_name)),
first_run AS (
    WITH flight_lines AS (SELECT * FROM first_flights),
    weather_lines AS (SELECT * FROM first_weather)
    SELECT * FROM ({file_outcomes})
),
conformed AS (
    WITH raw_airports AS (SELECT * FROM delivered_as_raw_airports),
    raw_flights AS (SELECT * FROM delivered_as_raw_flights),
    raw_weather AS (SELECT * FROM delivered_as_raw_weather),
    in_history AS (
        SELECT icao_code, local_time
        FROM ({airport_readings})
        QUALIFY local_time = max(local_time) OVER (PARTITION BY iata_code, utc_to_local)
    )
    SELECT delivery_id, 'T_ONTIME_REPORTING-' || year_month || '.csv' AS file_name, count(*) AS n
    FROM raw_flights SEMI JOIN ({fact_rows}) AS in_facts USING (row_id)
    GROUP BY ALL
    UNION ALL
    SELECT delivery_id, file_name, count(*)
    FROM weather_line_readings SEMI JOIN in_history USING (icao_code, local_time)
    WHERE problem IS NULL
    GROUP BY ALL
)
SELECT
    files.* EXCLUDE (staged_cnt),
    if(first_run.feed IS NULL, 2, 1) AS run_no,
    coalesce(first_run.staged_cnt, files.staged_cnt) AS applied_cnt,
    coalesce(conformed.n, 0) AS conformed_cnt
FROM file_outcomes AS files
LEFT JOIN first_run USING (delivery_id, file_name)
LEFT JOIN conformed USING (delivery_id, file_name)
