-- uses: daily_cancellations
SELECT * FROM daily_cancellations
