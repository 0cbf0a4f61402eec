-- The rows of each layer table after each load.
-- uses: warehouse_full_run
SELECT extract_date, split_part(table_name, '_', 1) AS layer, table_name, rows_after AS row_count
FROM warehouse_full_run
