-- uses: fact_rows, current_fact_rows
SELECT fact, carrier_flight_num, event_dttm, origin_airport_dk, carrier_code, processed_dttm
FROM fact_rows AS stored
WHERE NOT EXISTS (
    SELECT *
    FROM current_fact_rows AS fresh
    WHERE fresh.fact = stored.fact
        AND fresh.carrier_flight_num = stored.carrier_flight_num
        AND fresh.event_dttm = stored.event_dttm
        AND fresh.origin_airport_dk = stored.origin_airport_dk
        AND (fresh.fact = 'cancelled' OR fresh.carrier_code = stored.carrier_code)
)
