-- uses: delivered_as_raw_flights
WITH raw_flights AS (SELECT * FROM delivered_as_raw_flights)
SELECT * FROM ({current_fact_rows})
