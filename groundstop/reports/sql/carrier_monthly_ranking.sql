-- uses: departures
WITH months AS (
    SELECT
        flight_month,
        carrier_code,
        count(*) AS departure_cnt,
        count(*) FILTER (cancelled) / count(*) AS cancel_rate,
        avg((arr_delay_min < 15)::INTEGER) FILTER (NOT cancelled) AS on_time_rate,
        list(arr_delay_min ORDER BY arr_delay_min)
            FILTER (NOT cancelled AND arr_delay_min IS NOT NULL) AS delays,
        rank() OVER (PARTITION BY flight_month ORDER BY cancel_rate)::INTEGER AS month_rank
    FROM departures
    GROUP BY flight_month, carrier_code
)
SELECT
    this.* EXCLUDE (delays),
    this.delays[(9 * len(this.delays) + 9) // 10] AS p90_arr_delay_min,
    this.month_rank - prior.month_rank AS rank_change
FROM months AS this
LEFT JOIN months AS prior
    ON prior.carrier_code = this.carrier_code
    AND (prior.flight_month || '-01')::DATE + INTERVAL 1 MONTH = (this.flight_month || '-01')::DATE
