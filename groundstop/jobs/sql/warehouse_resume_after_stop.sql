-- uses: current_flights, fact_rows
WITH stored (table_name, processed_dttm, carrier_code, origin) AS (
    SELECT 'stg_flights', interval_end, carrier_code, origin_code FROM current_flights
    UNION ALL
    SELECT fact || '_flights', processed_dttm, carrier_code, origin_airport_dk FROM fact_rows
)
SELECT * EXCLUDE (origin), count(*) AS row_cnt, count(DISTINCT origin) AS origin_cnt
FROM stored
GROUP BY ALL
