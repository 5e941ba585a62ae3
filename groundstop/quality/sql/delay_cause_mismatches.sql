-- uses: departures
WITH flown AS (
    SELECT
        *,
        [
            carrier_delay_min, weather_delay_min, nas_delay_min, security_delay_min,
            late_aircraft_delay_min
        ] AS causes
    FROM departures
    WHERE NOT cancelled
)
SELECT
    row_id,
    CASE
        WHEN list_min(causes) < 0 THEN 'negative_cause'
        WHEN list_count(causes) BETWEEN 1 AND 4 THEN 'partial_causes'
        WHEN list_count(causes) = 0 AND arr_delay_min >= 15 THEN 'missing_causes'
        WHEN list_count(causes) = 5 AND arr_delay_min IS DISTINCT FROM list_sum(causes)
            THEN 'sum_differs'
    END AS problem,
    carrier_code,
    origin_code,
    flight_date,
    dep_delay_min,
    arr_delay_min,
    CASE WHEN list_count(causes) = 5 THEN list_sum(causes)::BIGINT END AS cause_sum_min,
    coalesce(list_sum(causes), 0)::BIGINT AS known_sum_min
FROM flown
WHERE problem IS NOT NULL
