-- uses: departures
SELECT origin_code, dest_code, count(*) AS cancelled_est, sum(count(*)) OVER ()::BIGINT AS total_cnt
FROM departures
WHERE cancelled AND dest_code != ''
GROUP BY origin_code, dest_code
QUALIFY cancelled_est >= 0.002 * total_cnt
