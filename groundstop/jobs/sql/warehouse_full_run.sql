-- uses: delivered_as_raw_airports, delivered_as_raw_flights, delivered_as_raw_weather
WITH raw_airports AS (SELECT * FROM delivered_as_raw_airports),
raw_flights AS (SELECT * FROM delivered_as_raw_flights),
raw_weather AS (SELECT * FROM delivered_as_raw_weather)
SELECT * FROM ({refresh_cancelled_due_weather})
