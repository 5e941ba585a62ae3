-- The well-formed data lines of the monthly flight files, typed.
-- uses: flight_line_fields
SELECT
    delivery_id,
    year_month,
    line_no,
    fields[1]::INTEGER AS year,
    fields[2]::INTEGER AS month,
    fields[3] AS flight_dt,
    fields[4] AS carrier_code,
    fields[5] AS tail_num,
    fields[6] AS carrier_flight_num,
    fields[7] AS origin_code,
    fields[8] AS origin_city_name,
    fields[9] AS dest_code,
    fields[10] AS dest_city_name,
    fields[11] AS scheduled_dep_tm,
    fields[12] AS actual_dep_tm,
    fields[13]::DOUBLE AS dep_delay_min,
    fields[14]::DOUBLE AS dep_delay_group_num,
    fields[15] AS wheels_off_tm,
    fields[16] AS wheels_on_tm,
    fields[17] AS scheduled_arr_tm,
    fields[18] AS actual_arr_tm,
    fields[19]::DOUBLE AS arr_delay_min,
    fields[20]::DOUBLE AS arr_delay_group_num,
    fields[21]::DOUBLE AS cancelled_flg,
    fields[22] AS cancellation_code,
    fields[23]::DOUBLE AS flights_cnt,
    fields[24]::DOUBLE AS distance,
    fields[25]::DOUBLE AS distance_group_num,
    fields[26]::DOUBLE AS carrier_delay_min,
    fields[27]::DOUBLE AS weather_delay_min,
    fields[28]::DOUBLE AS nas_delay_min,
    fields[29]::DOUBLE AS security_delay_min,
    fields[30]::DOUBLE AS late_aircraft_delay_min
FROM flight_line_fields
WHERE line_no != 1 AND well_formed AND year_month IS NOT NULL
