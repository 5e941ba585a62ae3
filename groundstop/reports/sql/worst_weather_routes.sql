-- uses: departures
SELECT
    origin_code,
    dest_code,
    count(*) AS departure_cnt,
    count(*) FILTER (weather_cancelled) AS weather_cancelled_cnt,
    count(*) FILTER (weather_delayed) AS weather_delayed_cnt,
    sum(if(weather_delayed, weather_delay_min, 0))::BIGINT AS weather_delay_total,
    (weather_cancelled_cnt + weather_delayed_cnt) / departure_cnt AS disrupted_rate,
    row_number() OVER (
        PARTITION BY origin_code
        ORDER BY
            weather_cancelled_cnt + weather_delayed_cnt DESC, weather_delay_total DESC, dest_code
    )::INTEGER AS place
FROM departures
WHERE dest_code != ''
GROUP BY origin_code, dest_code
HAVING disrupted_rate > 0
QUALIFY place <= 3
