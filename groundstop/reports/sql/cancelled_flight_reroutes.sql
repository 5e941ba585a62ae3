-- Lists every itinerary, so it suits small data only.
-- uses: utc_departures
WITH RECURSIVE timed AS (SELECT * FROM utc_departures WHERE arr_utc IS NOT NULL),
trips AS (
    SELECT
        row_id,
        carrier_code,
        dep_utc + INTERVAL 24 HOUR AS deadline,
        origin_code AS airport,
        dep_utc - INTERVAL 45 MINUTE AS landed,
        0 AS leg_cnt
    FROM timed
    WHERE cancelled
    UNION
    SELECT trips.row_id, trips.carrier_code, deadline, dest_code, arr_utc, leg_cnt + 1
    FROM trips
    JOIN timed
        ON timed.carrier_code = trips.carrier_code
        AND origin_code = airport
        AND dep_utc >= landed + INTERVAL 45 MINUTE
        AND arr_utc <= deadline
    WHERE NOT cancelled AND leg_cnt < 3
)
SELECT
    timed.row_id,
    timed.carrier_code,
    origin_code,
    dest_code,
    landed AS best_arr_utc,
    leg_cnt,
    date_sub('minute', arr_utc, landed)::INTEGER AS lost_min
FROM timed
LEFT JOIN trips ON trips.row_id = timed.row_id AND airport = dest_code AND leg_cnt > 0
WHERE cancelled
QUALIFY row_number() OVER (PARTITION BY timed.row_id ORDER BY landed, leg_cnt) = 1
