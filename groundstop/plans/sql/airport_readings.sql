-- The current readings of usable airports, with their time under both zone shifts.
-- uses: current_readings, usable_airports
SELECT
    current_readings.*,
    iata_code,
    timezone(time_zone, timezone('UTC', local_time)) AS utc_to_local,
    local_time - INTERVAL 1 DAY AS eve,
    local_time + INTERVAL 1 DAY AS morrow,
    local_time - (timezone(time_zone, timezone('UTC', eve)) - eve) AS by_old_offset,
    local_time - (timezone(time_zone, timezone('UTC', morrow)) - morrow) AS by_new_offset,
    CASE
        WHEN timezone(time_zone, timezone('UTC', by_old_offset)) != local_time
            AND timezone(time_zone, timezone('UTC', by_new_offset)) = local_time
        THEN by_new_offset
        ELSE by_old_offset
    END AS local_to_utc
FROM current_readings
JOIN usable_airports USING (icao_code)
