-- uses: warehouse_full_run
SELECT * FROM warehouse_full_run
