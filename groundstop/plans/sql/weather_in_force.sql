-- Every departure with the last reading at or before its scheduled time, if any.
-- uses: departures, airport_readings
SELECT
    departures.*,
    local_time AS reading_time,
    temperature,
    w_speed,
    max_gws,
    w_phenomena,
    has_precip
FROM departures
ASOF LEFT JOIN airport_readings ON iata_code = origin_code AND sched_local >= local_time
