-- The delivered airport list in the shape of the raw table.
-- uses: airport_file_rows
SELECT * RENAME (line_no AS row_id) FROM airport_file_rows
