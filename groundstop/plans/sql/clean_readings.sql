-- The raw readings with NaN and infinite measures as null.
SELECT
    icao_code,
    local_time,
    if(isfinite(temperature), temperature, NULL) AS temperature,
    if(isfinite(w_speed), w_speed, NULL) AS w_speed,
    if(isfinite(max_gws), max_gws, NULL) AS max_gws,
    w_phenomena,
    processed_dttm,
    regexp_matches(w_phenomena, 'rain|drizzle|snow|hail|pellets', 'i') IS TRUE AS has_precip
FROM raw_weather
