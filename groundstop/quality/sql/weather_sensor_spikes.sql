-- uses: airport_readings, departures
WITH measures AS (
    SELECT iata_code, local_time, 'temperature' AS measure, temperature AS value
    FROM airport_readings
    UNION ALL
    SELECT iata_code, local_time, 'w_speed', w_speed FROM airport_readings
),
spikes AS (
    SELECT
        iata_code,
        local_time AS reading_time,
        lead(local_time) OVER in_order AS next_reading_time,
        measure,
        value,
        lag(value) OVER in_order AS previous_value,
        lead(value) OVER in_order AS next_value
    FROM measures
    WINDOW in_order AS (PARTITION BY iata_code, measure ORDER BY local_time)
    QUALIFY (value - previous_value > 25 AND value - next_value > 25)
        OR (previous_value - value > 25 AND next_value - value > 25)
)
SELECT spikes.*, count(row_id) AS departure_cnt, count(*) FILTER (cancelled) AS cancelled_cnt
FROM spikes
LEFT JOIN departures
    ON origin_code = iata_code AND reading_time <= sched_local AND sched_local < next_reading_time
GROUP BY ALL
