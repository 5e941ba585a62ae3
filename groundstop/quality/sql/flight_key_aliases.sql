-- uses: departures
SELECT
    carrier_code,
    carrier_flight_num,
    sched_local,
    count(*) AS spelling_cnt,
    count(*) FILTER (cancelled) AS cancelled_cnt,
    last(row_id ORDER BY processed_dttm, row_id) AS latest_row_id,
    last(cancelled ORDER BY processed_dttm, row_id) AS latest_cancelled
FROM departures
GROUP BY ALL
HAVING count(*) > 1
