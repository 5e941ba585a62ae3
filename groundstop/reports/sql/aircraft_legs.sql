-- The flown flights of known aircraft, each with the aircraft's previous one.
-- uses: utc_departures
SELECT *, lag(row_id) OVER (PARTITION BY tail_num ORDER BY dep_utc, row_id) AS previous_row_id
FROM utc_departures
WHERE NOT cancelled AND tail_num != ''
