-- uses: flights_backfill_months
SELECT
    year_month,
    carrier_code,
    count(*) AS flight_cnt,
    count(*) FILTER (cancelled_flg = 0) AS completed_cnt,
    count(*) FILTER (cancelled_flg = 1) AS cancelled_cnt,
    max(delivery_id) AS last_delivery_id
FROM flights_backfill_months
GROUP BY ALL
