-- The delivered flight files as one load of the raw table, later lines with greater row ids.
-- uses: flight_file_rows
SELECT
    *,
    row_number() OVER (ORDER BY delivery_id, year_month, line_no) AS row_id,
    TIMESTAMP '9000-01-01' AS processed_dttm
FROM flight_file_rows
