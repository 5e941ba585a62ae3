-- uses: airport_readings
WITH kept AS (
    SELECT *
    FROM airport_readings
    QUALIFY local_time = max(local_time) OVER (PARTITION BY iata_code, local_to_utc)
)
SELECT
    iata_code AS airport_rk,
    w_speed,
    coalesce(max_gws, 0) AS max_gws,
    temperature AS t_deg,
    w_phenomena,
    local_to_utc AS valid_from_dttm,
    strftime(lead(local_to_utc, 1, '5999-01-01') OVER in_order, '%Y-%m-%d %H:%M:%S')
        AS valid_to_dttm
FROM kept
WINDOW in_order AS (PARTITION BY iata_code ORDER BY local_to_utc)
