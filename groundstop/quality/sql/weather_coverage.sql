-- uses: departures_with_weather, usable_airports
SELECT
    origin_code,
    strftime(sched_local, '%Y-%m') AS flight_month,
    count(*) AS departure_cnt,
    count(*) FILTER (iata_code IS NULL) AS no_airport_cnt,
    count(iata_code) FILTER (age_min IS NULL) AS no_reading_cnt,
    count(*) FILTER (age_min > 180) AS stale_cnt,
    count(*) FILTER (age_min <= 180) / count(*) AS fresh_share,
    max(age_min) AS max_age_min
FROM departures_with_weather
LEFT JOIN usable_airports ON iata_code = origin_code
GROUP BY ALL
