-- uses: flight_file_rows
SELECT * EXCLUDE (year_month) FROM flight_file_rows WHERE year_month = '2025-04'
