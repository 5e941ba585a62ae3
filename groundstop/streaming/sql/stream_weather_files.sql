-- uses: delivered_as_raw_weather
WITH raw_weather AS (SELECT * FROM delivered_as_raw_weather)
SELECT * FROM ({stream_weather_history})
