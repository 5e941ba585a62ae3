-- uses: weather_line_readings
SELECT icao_code, local_time, temperature, w_speed, max_gws, w_phenomena
FROM weather_line_readings
WHERE problem IS NULL
