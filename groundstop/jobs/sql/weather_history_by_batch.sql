-- uses: clean_readings, usable_airports
WITH batches AS (
    SELECT
        *,
        time_bucket(INTERVAL 5 MINUTE, processed_dttm) + INTERVAL 10 MINUTE AS run,
        timezone(time_zone, timezone('UTC', local_time)) AS shifted
    FROM clean_readings
    JOIN usable_airports USING (icao_code)
    QUALIFY row_number() OVER (
        PARTITION BY run, iata_code, shifted ORDER BY local_time DESC, processed_dttm DESC
    ) = 1
)
SELECT
    iata_code AS airport_rk,
    w_speed,
    coalesce(max_gws, 0) AS max_gws,
    temperature AS t_deg,
    w_phenomena,
    shifted AS valid_from_dttm,
    strftime(lead(shifted, 1, '5999-01-01') OVER in_batch, '%Y-%m-%d %H:%M:%S') AS valid_to_dttm,
    run AS processed_dttm
FROM batches
WINDOW in_batch AS (PARTITION BY run, iata_code ORDER BY shifted)
QUALIFY run = max(run) OVER (PARTITION BY iata_code, shifted)
