-- uses: current_flights, delivered_as_raw_flights
WITH staged AS (
    SELECT * EXCLUDE (row_id, processed_dttm, interval_end) FROM current_flights
),
restated AS (
    WITH raw_flights AS (
        SELECT * EXCLUDE (delivery_id, year_month, line_no)
        FROM delivered_as_raw_flights
        WHERE year_month = '2025-03'
    )
    SELECT * EXCLUDE (row_id, processed_dttm, interval_end) FROM ({current_flights})
),
before AS (SELECT *, [UNPACK(COLUMNS(*)::VARCHAR)] AS texts FROM staged),
after AS (SELECT *, [UNPACK(COLUMNS(*)::VARCHAR)] AS texts FROM restated)
SELECT
    flight_dt,
    scheduled_dep_tm,
    carrier_code,
    carrier_flight_num,
    CASE WHEN before.texts IS NOT NULL AND after.texts IS NOT NULL THEN len([
        pair FOR pair IN list_zip(before.texts, after.texts) IF pair[1] IS DISTINCT FROM pair[2]
    ])::INTEGER END AS changed_cnt,
    CASE
        WHEN before.texts IS NULL THEN 'inserted'
        WHEN after.texts IS NULL THEN 'missing'
        WHEN changed_cnt > 0 THEN 'updated'
        ELSE 'unchanged'
    END AS change_type,
    before.cancelled_flg AS old_cancelled_flg,
    after.cancelled_flg AS new_cancelled_flg
FROM before
FULL JOIN after USING (flight_dt, scheduled_dep_tm, carrier_code, carrier_flight_num)
WHERE after.texts IS NOT NULL OR (before.year = 2025 AND before.month = 3)
