-- uses: airport_readings, departures
WITH marked AS (
    SELECT *, lag(is_adverse) OVER (PARTITION BY iata_code ORDER BY local_time) AS was_adverse
    FROM airport_readings
),
spells AS (
    SELECT
        *,
        max(local_time) FILTER (was_adverse AND NOT is_adverse)
            OVER (PARTITION BY iata_code ORDER BY local_time) AS cleared
    FROM marked
),
observed AS (
    SELECT
        departures.*,
        date_diff('microsecond', cleared, sched_local) // 3600000000 AS hours,
        CASE WHEN is_adverse THEN 'adverse' WHEN hours < 12 THEN 'recovering' ELSE 'settled' END
            AS phase
    FROM departures
    ASOF JOIN spells ON iata_code = origin_code AND sched_local >= local_time
)
SELECT
    origin_code,
    phase,
    CASE WHEN phase = 'recovering' THEN hours::INT END AS calm_hours,
    count(*) AS departure_cnt,
    count(*) FILTER (cancelled) AS cancelled_cnt,
    count(*) FILTER (weather_cancelled) AS weather_cnt,
    avg(cancelled::INT) AS cancel_rate,
    avg(dep_delay_min) FILTER (NOT cancelled) AS avg_dep_delay_min,
    count(*) FILTER (NOT cancelled AND late_aircraft_delay_min > 0) AS knock_on_cnt
FROM observed
GROUP BY ALL
