-- uses: current_readings
WITH spans AS (
    SELECT *, lead(local_time) OVER (PARTITION BY icao_code ORDER BY local_time) AS until
    FROM current_readings
),
days AS (
    SELECT *, unnest(range(local_time::DATE::TIMESTAMP, until, INTERVAL 1 DAY)) AS midnight
    FROM spans
),
pieces AS (
    SELECT
        *,
        epoch(least(until, midnight + INTERVAL 1 DAY) - greatest(local_time, midnight)) / 60 AS held
    FROM days
)
SELECT
    icao_code,
    midnight::DATE AS weather_date,
    sum(held) AS covered_min,
    sum(if(has_precip, held, 0)) AS precip_min,
    sum(temperature * held) / sum(held) FILTER (temperature IS NOT NULL) AS avg_temperature,
    sum(w_speed * held) / sum(held) FILTER (w_speed IS NOT NULL) AS avg_w_speed,
    max(max_gws) AS top_gust
FROM pieces
GROUP BY ALL
