-- uses: airport_readings
SELECT
    direction,
    iata_code AS airport_rk,
    valid_from_dttm,
    count(*) AS reading_cnt,
    min(local_time) AS dropped_local_time,
    max(local_time) AS kept_local_time,
    first((temperature, w_speed, max_gws, w_phenomena) ORDER BY local_time)
        IS DISTINCT FROM last((temperature, w_speed, max_gws, w_phenomena) ORDER BY local_time)
        AS values_differ
FROM airport_readings UNPIVOT (valid_from_dttm FOR direction IN (utc_to_local, local_to_utc))
GROUP BY ALL
HAVING reading_cnt > 1
