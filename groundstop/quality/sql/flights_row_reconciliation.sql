-- uses: current_flights, usable_airports
SELECT
    raw.processed_dttm,
    CASE
        WHEN raw.flight_dt || raw.scheduled_dep_tm || raw.carrier_code || raw.carrier_flight_num
            IS NULL THEN 'null_key'
        WHEN flight.row_id IS NULL THEN 'replaced'
        WHEN (flight.cancelled_flg IN (0, 1)) IS NOT TRUE THEN 'bad_flag'
        WHEN sched_local IS NULL THEN 'bad_time'
        WHEN iata_code IS NULL THEN 'no_airport'
        WHEN flight.cancelled_flg = 0 THEN 'completed'
        ELSE 'cancelled'
    END AS outcome,
    count(*) AS row_cnt,
    row_cnt / sum(row_cnt) OVER (PARTITION BY raw.processed_dttm) AS load_share
FROM raw_flights AS raw
LEFT JOIN current_flights AS flight USING (row_id)
LEFT JOIN usable_airports ON iata_code = flight.origin_code
GROUP BY raw.processed_dttm, outcome
