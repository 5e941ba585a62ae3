-- uses: weather_line_fields
SELECT
    delivery_id,
    icao_code,
    line_no,
    array_to_string([icao_code] || list_select(fields, [1, 2, 7, 8, 9]), ';') AS clean_text
FROM weather_line_fields
WHERE len(fields) >= 9
