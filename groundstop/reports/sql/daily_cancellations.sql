-- Departures and cancellations per airport and day.
-- uses: departures
SELECT
    origin_code,
    flight_date,
    count(*) AS departure_cnt,
    count(*) FILTER (cancelled) AS cancelled_cnt,
    count(*) FILTER (weather_cancelled) AS weather_cnt,
    avg(cancelled::INTEGER) AS cancel_rate
FROM departures
GROUP BY ALL
