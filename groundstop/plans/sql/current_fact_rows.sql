-- Both facts as a fresh load of the current flights alone gives them.
-- uses: placed_flights, current_flights
SELECT * EXCLUDE (row_id, loaded_dttm, processed_dttm)
FROM placed_flights
WHERE row_id IN (SELECT row_id FROM current_flights)
QUALIFY row_number() OVER (
    PARTITION BY fact, carrier_flight_num, event_dttm, origin_airport_dk,
        if(fact = 'completed', carrier_code, NULL)
    ORDER BY loaded_dttm DESC, row_id DESC
) = 1
