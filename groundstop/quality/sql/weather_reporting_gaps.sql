-- uses: airport_readings, departures
WITH steps AS (
    SELECT
        iata_code,
        local_time AS gap_start,
        lead(local_time) OVER (PARTITION BY iata_code ORDER BY local_time) AS gap_end,
        date_diff('microsecond', gap_start, gap_end) AS step
    FROM airport_readings
),
gaps AS (
    SELECT *, quantile_disc(step, 0.5) OVER (PARTITION BY iata_code) AS usual
    FROM steps
    QUALIFY step > 3 * usual
)
SELECT
    iata_code,
    gap_start,
    gap_end,
    step / 60e6 AS gap_min,
    usual / 60e6 AS usual_min,
    count(row_id) AS departure_cnt,
    count(*) FILTER (cancelled) AS cancelled_cnt
FROM gaps
LEFT JOIN departures
    ON origin_code = iata_code AND gap_start < sched_local AND sched_local < gap_end
GROUP BY ALL
