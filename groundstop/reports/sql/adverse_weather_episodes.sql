-- uses: airport_readings, departures
WITH numbered AS (
    SELECT
        *,
        count(*) FILTER (NOT is_adverse) OVER in_order AS calm_cnt,
        lead(local_time) OVER in_order AS next_time
    FROM airport_readings
    WINDOW in_order AS (PARTITION BY iata_code ORDER BY local_time)
),
episodes AS (
    SELECT
        iata_code,
        min(local_time) AS episode_start,
        last(next_time ORDER BY local_time) AS episode_end,
        count(*) AS reading_cnt,
        max(w_speed) AS max_w_speed
    FROM numbered
    WHERE is_adverse
    GROUP BY iata_code, calm_cnt
)
SELECT
    episodes.*,
    count(row_id) AS departure_cnt,
    count(*) FILTER (cancelled) AS cancelled_cnt,
    count(*) FILTER (weather_cancelled) AS weather_cnt,
    sum(if(weather_delayed, weather_delay_min, 0))::BIGINT AS weather_delay_total
FROM episodes
LEFT JOIN departures
    ON origin_code = iata_code
    AND episode_start <= sched_local
    AND sched_local < coalesce(episode_end, 'infinity')
GROUP BY ALL
