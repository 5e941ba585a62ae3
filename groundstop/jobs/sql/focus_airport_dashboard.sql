-- uses: departures, airport_readings
WITH flown AS (
    SELECT
        origin_code,
        flight_month,
        count(*) AS departure_cnt,
        count(*) FILTER (reason = 'carrier') AS carrier_cnt,
        count(*) FILTER (reason = 'weather') AS weather_cnt,
        count(*) FILTER (reason = 'nas') AS nas_cnt,
        count(*) FILTER (reason = 'security') AS security_cnt,
        count(*) FILTER (reason = 'unknown') AS unknown_cnt,
        avg(cancelled::INTEGER) AS cancel_rate,
        count(*) FILTER (weather_delayed) AS weather_delayed_cnt,
        sum(if(weather_delayed, weather_delay_min, 0))::BIGINT AS weather_delay_total
    FROM departures
    WHERE origin_code IN ('QHB', 'QNF', 'QMV', 'QDL')
    GROUP BY ALL
),
observed AS (
    SELECT
        iata_code AS origin_code,
        strftime(local_time, '%Y-%m') AS flight_month,
        avg(temperature) AS avg_temperature,
        avg(w_speed) AS avg_w_speed,
        max(max_gws) AS top_gust,
        avg(has_precip::INTEGER) AS precip_share
    FROM airport_readings
    GROUP BY ALL
)
SELECT * FROM flown LEFT JOIN observed USING (origin_code, flight_month)
