-- The header and data lines of the station files, unquoted and split.
SELECT
    *,
    file_name[:-len('_weather.csv') - 1] AS icao_code,
    string_split(replace(line_text, '"', ''), ';') AS fields
FROM weather_lines
WHERE line_no > 6 AND regexp_full_match(file_name, '(?s).+_weather\.csv')
