-- uses: run_winners
WITH winners AS (
    SELECT *, [UNPACK(COLUMNS(* EXCLUDE (row_id, processed_dttm, interval_end))::VARCHAR)] AS texts
    FROM run_winners
),
compared AS (
    SELECT row_id, texts, lag(texts) OVER same_flight AS earlier
    FROM winners
    WINDOW same_flight AS (
        PARTITION BY flight_dt, scheduled_dep_tm, carrier_code, carrier_flight_num
        ORDER BY interval_end
    )
),
fates AS (
    SELECT
        time_bucket(INTERVAL 5 MINUTE, processed_dttm) + INTERVAL 5 MINUTE AS interval_end,
        CASE
            WHEN flight_dt || scheduled_dep_tm || carrier_code || carrier_flight_num IS NULL
                THEN 'null_key'
            WHEN texts IS NULL THEN 'repeated'
            WHEN earlier IS NULL THEN 'inserted'
            WHEN earlier IS DISTINCT FROM texts THEN 'changed'
            ELSE 'unchanged'
        END AS fate
    FROM raw_flights
    LEFT JOIN compared USING (row_id)
)
SELECT
    interval_end,
    count(*) AS read_cnt,
    count(*) FILTER (fate = 'null_key') AS null_key_cnt,
    count(*) FILTER (fate = 'repeated') AS repeated_cnt,
    count(*) FILTER (fate = 'inserted') AS inserted_cnt,
    count(*) FILTER (fate = 'changed') AS changed_cnt,
    count(*) FILTER (fate = 'unchanged') AS unchanged_cnt
FROM fates
GROUP BY ALL
