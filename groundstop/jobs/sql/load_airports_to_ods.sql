-- uses: airport_file_rows
SELECT * FROM airport_file_rows
