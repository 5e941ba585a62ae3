-- uses: aircraft_legs
SELECT
    leg.row_id,
    leg.previous_row_id,
    leg.tail_num,
    leg.origin_code,
    (inbound.dest_code = leg.origin_code) IS TRUE AS connected,
    inbound.arr_delay_min AS inbound_delay_min,
    CASE WHEN connected THEN date_sub('minute', inbound.arr_utc, leg.dep_utc) END
        AS planned_ground_min,
    planned_ground_min + leg.dep_delay_min - inbound.arr_delay_min AS actual_ground_min
FROM aircraft_legs AS leg
JOIN aircraft_legs AS inbound ON inbound.row_id = leg.previous_row_id
