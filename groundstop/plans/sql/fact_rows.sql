-- Both facts as the five-minute loads leave them: nothing is ever deleted.
-- uses: placed_flights
SELECT *
FROM placed_flights
QUALIFY row_number() OVER (
    PARTITION BY fact, carrier_flight_num, event_dttm, origin_airport_dk,
        if(fact = 'completed', carrier_code, NULL)
    ORDER BY loaded_dttm DESC, row_id DESC
) = 1
