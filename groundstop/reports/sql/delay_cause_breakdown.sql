-- uses: departures
WITH causes AS (
    SELECT *, count(*) OVER (PARTITION BY row_id) AS cause_cnt
    FROM departures UNPIVOT (delay FOR cause IN (
        carrier_delay_min AS carrier,
        weather_delay_min AS weather,
        nas_delay_min AS nas,
        security_delay_min AS security,
        late_aircraft_delay_min AS late_aircraft
    ))
    WHERE NOT cancelled AND delay > 0
)
SELECT
    carrier_code,
    flight_month,
    cause,
    count(*) AS flight_cnt,
    count(*) FILTER (cause_cnt = 1) AS sole_cause_cnt,
    sum(delay)::BIGINT AS total_min,
    max(delay) AS max_min,
    total_min / sum(total_min) OVER (PARTITION BY carrier_code, flight_month) AS minute_share
FROM causes
GROUP BY carrier_code, flight_month, cause
