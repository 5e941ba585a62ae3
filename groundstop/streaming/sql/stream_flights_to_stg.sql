-- uses: current_flights
SELECT * EXCLUDE (interval_end, sched_local) FROM current_flights
