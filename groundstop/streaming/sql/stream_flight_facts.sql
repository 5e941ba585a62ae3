-- uses: current_fact_rows
SELECT * FROM current_fact_rows
