-- Spreads each day's name to all later-named days that it reaches, so it suits small data only.
-- uses: departures, daily_cancellations
WITH RECURSIVE days AS (
    SELECT
        origin_code,
        flight_date,
        departure_cnt,
        weather_cnt,
        row_number() OVER (ORDER BY flight_date, origin_code) AS id
    FROM daily_cancellations
    WHERE 10 * weather_cnt >= departure_cnt
),
links (one, other) AS (
    SELECT a.id, b.id
    FROM days AS a
    JOIN days AS b ON b.origin_code = a.origin_code AND b.flight_date = a.flight_date + 1
    UNION
    SELECT a.id, b.id
    FROM departures AS flight
    JOIN days AS a ON a.origin_code = flight.origin_code AND a.flight_date = flight.flight_date
    JOIN days AS b ON b.origin_code = flight.dest_code AND b.flight_date = flight.flight_date
    WHERE weather_cancelled
),
reached (id, first_id) AS (
    SELECT id, id FROM days
    UNION
    SELECT other, first_id
    FROM reached
    JOIN (SELECT one, other FROM links UNION SELECT other, one FROM links) ON one = id
    WHERE other > first_id
)
SELECT
    day.* EXCLUDE (id),
    founder.flight_date AS cluster_date,
    founder.origin_code AS cluster_origin_code,
    count(*) OVER (PARTITION BY first_id) AS cluster_size,
    sum(day.weather_cnt) OVER (PARTITION BY first_id)::BIGINT AS cluster_weather_cnt
FROM (SELECT id, min(first_id) AS first_id FROM reached GROUP BY id) AS member
JOIN days AS day ON day.id = member.id
JOIN days AS founder ON founder.id = first_id
