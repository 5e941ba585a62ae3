-- uses: current_readings, usable_airports, delivered_as_raw_airports
WITH new_airports AS (
    WITH raw_airports AS (SELECT * FROM delivered_as_raw_airports)
    SELECT * FROM ({usable_airports})
),
stations AS (
    SELECT icao_code, iata_code, time_zone, false AS is_recovered FROM usable_airports
    UNION ALL
    SELECT icao_code, iata_code, time_zone, true
    FROM new_airports ANTI JOIN usable_airports USING (icao_code)
),
entries AS (
    SELECT *, timezone(time_zone, timezone('UTC', local_time)) AS valid_from_dttm
    FROM current_readings JOIN stations USING (icao_code)
    QUALIFY 1 = row_number() OVER (
        PARTITION BY iata_code, valid_from_dttm ORDER BY local_time DESC, is_recovered DESC
    )
)
SELECT
    iata_code AS airport_rk,
    w_speed,
    coalesce(max_gws, 0) AS max_gws,
    temperature AS t_deg,
    w_phenomena,
    valid_from_dttm,
    strftime(lead(valid_from_dttm, 1, '5999-01-01') OVER in_order, '%Y-%m-%d %H:%M:%S')
        AS valid_to_dttm
FROM entries
WINDOW in_order AS (PARTITION BY iata_code ORDER BY valid_from_dttm)
QUALIFY is_recovered
