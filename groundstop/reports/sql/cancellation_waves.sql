-- uses: departures
WITH marked AS (
    SELECT *, sched_local > lag(sched_local) OVER in_order + INTERVAL 180 MINUTE AS after_lull
    FROM departures
    WHERE cancelled
    WINDOW in_order AS (PARTITION BY origin_code ORDER BY sched_local)
),
numbered AS (
    SELECT *, count(*) FILTER (after_lull) OVER in_order AS wave
    FROM marked
    WINDOW in_order AS (PARTITION BY origin_code ORDER BY sched_local)
),
tallied AS (
    SELECT *, count(*) OVER (PARTITION BY origin_code, wave, reason) AS reason_cnt FROM numbered
)
SELECT
    origin_code,
    min(sched_local) AS wave_start,
    max(sched_local) AS wave_end,
    count(*) AS cancelled_cnt,
    count(DISTINCT carrier_code) AS carrier_cnt,
    count(*) FILTER (weather_cancelled) AS weather_cnt,
    first(reason ORDER BY reason_cnt DESC, reason) AS main_reason
FROM tallied
GROUP BY origin_code, wave
HAVING cancelled_cnt > 1
