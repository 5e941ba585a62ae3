-- Rows with a null key count too, so their key is filled in to get at their scheduled time.
WITH all_reports AS (
    SELECT * REPLACE (
        coalesce(flight_dt, '') AS flight_dt,
        coalesce(scheduled_dep_tm, '') AS scheduled_dep_tm,
        '' AS carrier_code,
        '' AS carrier_flight_num
    )
    FROM raw_flights
),
events (feed, processed_dttm, event_time) AS (
    WITH raw_flights AS (SELECT * FROM all_reports)
    SELECT 'flights', processed_dttm, sched_local FROM ({flight_versions})
    UNION ALL
    SELECT 'weather', processed_dttm, local_time FROM raw_weather
)
SELECT
    feed,
    time_bucket(INTERVAL 5 MINUTE, processed_dttm) + INTERVAL 5 MINUTE AS interval_end,
    count(*) AS row_cnt,
    count(*) FILTER (event_time IS NULL) AS untimed_cnt,
    count(*) FILTER (processed_dttm > event_time + INTERVAL 1080 HOUR) AS late_cnt,
    min(event_time) AS min_event_time,
    max(event_time) AS max_event_time
FROM events
GROUP BY ALL
