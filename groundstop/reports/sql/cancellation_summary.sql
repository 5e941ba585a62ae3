-- uses: departures
WITH totals AS (
    SELECT
        origin_code,
        carrier_code,
        flight_month,
        reason,
        list_count([origin_code, carrier_code, flight_month, reason])::INTEGER AS depth,
        [origin_code, carrier_code, flight_month, reason] AS path,
        count(*) AS cancelled_cnt
    FROM departures
    WHERE cancelled
    GROUP BY ROLLUP (origin_code, carrier_code, flight_month, reason)
    HAVING cancelled_cnt > 0
)
SELECT child.* EXCLUDE (path), child.cancelled_cnt / parent.cancelled_cnt AS parent_share
FROM totals AS child
LEFT JOIN totals AS parent
    ON parent.depth = child.depth - 1 AND parent.path[:parent.depth] = child.path[:child.depth - 1]
