-- uses: fact_rows
SELECT
    * EXCLUDE (row_id, loaded_dttm, fact, cancellation_code)
    RENAME (event_dttm AS flight_dttm_local)
FROM fact_rows
WHERE fact = 'completed'
