-- uses: departures, usable_airports
SELECT
    carrier_flight_num,
    timezone(time_zone, timezone('UTC', sched_local)) AS sched_dttm_local,
    origin_code AS origin_airport_dk,
    count(*) AS flight_cnt,
    count(DISTINCT carrier_code) AS carrier_cnt,
    string_agg(DISTINCT carrier_code, ',' ORDER BY carrier_code) AS carriers,
    last(row_id ORDER BY processed_dttm, row_id) AS kept_row_id,
    last(carrier_code ORDER BY processed_dttm, row_id) AS kept_carrier_code
FROM departures
JOIN usable_airports ON iata_code = origin_code
WHERE cancelled
GROUP BY ALL
HAVING flight_cnt > 1
