-- The departures from usable airports with true UTC times. A local time takes the offset of the
-- day before, unless only the offset of the day after leads back to it.
-- uses: departures, usable_airports
WITH local_times AS (
    SELECT row_id, 'departure' AS event, time_zone, sched_local AS shown
    FROM departures JOIN usable_airports ON iata_code = origin_code
    UNION ALL
    SELECT
        row_id,
        'arrival',
        time_zone,
        flight_date + day::INTEGER + try_strptime(scheduled_arr_tm, '%H%M')::TIME
    FROM (SELECT *, unnest(range(-2, 4)) AS day FROM departures)
    JOIN usable_airports ON iata_code = dest_code
    WHERE regexp_full_match(scheduled_arr_tm, '([01]\d|2[0-3])[0-5]\d')
),
utc_times AS (
    SELECT
        *,
        shown - INTERVAL 1 DAY AS eve,
        shown + INTERVAL 1 DAY AS morrow,
        shown - (timezone(time_zone, timezone('UTC', eve)) - eve) AS by_old_offset,
        shown - (timezone(time_zone, timezone('UTC', morrow)) - morrow) AS by_new_offset,
        timezone(time_zone, timezone('UTC', by_old_offset)) = shown AS old_fits,
        timezone(time_zone, timezone('UTC', by_new_offset)) = shown AS new_fits,
        CASE WHEN new_fits AND NOT old_fits THEN by_new_offset ELSE by_old_offset END AS utc,
        CASE
            WHEN NOT old_fits AND NOT new_fits THEN 'skipped'
            WHEN old_fits AND new_fits AND by_old_offset != by_new_offset THEN 'repeated'
            ELSE 'normal'
        END AS clock_state
    FROM local_times
)
SELECT
    departures.*,
    dep.utc AS dep_utc,
    dep.clock_state,
    arr.utc AS arr_utc,
    timezone(arr.time_zone, timezone('UTC', arr.utc)) AS arr_local
FROM departures
JOIN utc_times AS dep ON dep.row_id = departures.row_id AND dep.event = 'departure'
LEFT JOIN utc_times AS arr
    ON arr.row_id = departures.row_id AND arr.event = 'arrival' AND arr.utc > dep.utc
QUALIFY row_number() OVER (PARTITION BY departures.row_id ORDER BY arr.shown) = 1
