-- uses: daily_cancellations
SELECT
    day.*,
    sum(past.cancelled_cnt) FILTER (past.flight_date > day.flight_date - 7)
        / sum(past.departure_cnt) FILTER (past.flight_date > day.flight_date - 7) AS rate_7d,
    sum(past.cancelled_cnt) FILTER (past.flight_date <= day.flight_date - 7)
        / sum(past.departure_cnt) FILTER (past.flight_date <= day.flight_date - 7) AS rate_prior_28d
FROM daily_cancellations AS day
JOIN daily_cancellations AS past
    ON past.origin_code = day.origin_code
    AND past.flight_date BETWEEN day.flight_date - 34 AND day.flight_date
GROUP BY ALL
