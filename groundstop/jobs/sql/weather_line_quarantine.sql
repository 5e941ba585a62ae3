-- uses: weather_line_readings
SELECT delivery_id, file_name, line_no, problem, line_text
FROM weather_line_readings
WHERE problem IS NOT NULL
