-- uses: fact_rows
SELECT
    * EXCLUDE (row_id, loaded_dttm, fact, tail_num, distance_m, dep_delay_min, delay_reasons_code)
    RENAME (event_dttm AS sched_dttm_local)
FROM fact_rows
WHERE fact = 'cancelled'
