-- uses: departures, airport_readings
WITH flown AS (
    SELECT
        row_id,
        origin_code,
        sched_local + to_minutes(dep_delay_min) AS left_at,
        if(year(left_at) BETWEEN 1 AND 9999, left_at, NULL) AS gate_out,
        [
            CASE WHEN regexp_full_match(clock, '([01]\d|2[0-3])[0-5]\d|2400')
                THEN try_cast(clock[:2] AS INTEGER) * 60 + try_cast(clock[3:] AS INTEGER)
            END
            FOR clock IN [actual_dep_tm, wheels_off_tm]
        ] AS clocks,
        (clocks[2] - clocks[1] + 1440) % 1440 AS taxi_out_min
    FROM departures
    WHERE NOT cancelled
),
queues AS (
    SELECT own.row_id, count(other.row_id) AS queue_cnt
    FROM flown AS own
    LEFT JOIN flown AS other
        ON other.origin_code = own.origin_code
        AND other.row_id != own.row_id
        AND other.gate_out <= own.gate_out
        AND own.gate_out < other.gate_out + to_minutes(other.taxi_out_min)
    WHERE own.gate_out IS NOT NULL
    GROUP BY own.row_id
)
SELECT row_id, origin_code, gate_out, taxi_out_min, queue_cnt, temperature, w_speed, has_precip
FROM flown
LEFT JOIN queues USING (row_id)
ASOF LEFT JOIN airport_readings ON iata_code = origin_code AND gate_out >= local_time
