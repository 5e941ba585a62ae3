-- uses: flight_line_fields
SELECT
    delivery_id,
    file_name,
    count(*) FILTER (line_no != 1) AS data_line_cnt,
    count(*) FILTER (line_no != 1 AND NOT well_formed) AS bad_line_cnt,
    min(line_no) FILTER (line_no != 1 AND NOT well_formed) AS first_bad_line_no,
    CASE
        WHEN min(year_month) IS NULL THEN 'ignored'
        WHEN bad_line_cnt > 0 THEN 'rejected'
        ELSE 'loaded'
    END AS verdict
FROM flight_line_fields
GROUP BY delivery_id, file_name
