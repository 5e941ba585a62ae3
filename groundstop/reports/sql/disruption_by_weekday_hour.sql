-- uses: departures
SELECT
    origin_code,
    isodow(sched_local)::INTEGER AS day_of_week,
    hour(sched_local)::INTEGER AS hour_of_day,
    count(*) AS departure_cnt,
    count(*) FILTER (cancelled) AS cancelled_cnt,
    avg(cancelled::INTEGER) AS cancel_rate,
    count(*) FILTER (NOT cancelled AND dep_delay_min >= 15) AS delayed_cnt,
    avg(dep_delay_min) FILTER (NOT cancelled) AS avg_dep_delay_min
FROM departures
GROUP BY ALL
