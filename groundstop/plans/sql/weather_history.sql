-- Each usable airport's weather as validity intervals.
-- uses: airport_readings
WITH kept AS (
    SELECT *
    FROM airport_readings
    QUALIFY local_time = max(local_time) OVER (PARTITION BY iata_code, utc_to_local)
)
SELECT
    iata_code AS airport_rk,
    w_speed,
    coalesce(max_gws, 0) AS max_gws,
    temperature AS t_deg,
    w_phenomena,
    utc_to_local AS valid_from_dttm,
    strftime(lead(utc_to_local, 1, '5999-01-01') OVER in_order, '%Y-%m-%d %H:%M:%S')
        AS valid_to_dttm,
    has_precip,
    processed_dttm AS loaded_dttm
FROM kept
WINDOW in_order AS (PARTITION BY iata_code ORDER BY utc_to_local)
