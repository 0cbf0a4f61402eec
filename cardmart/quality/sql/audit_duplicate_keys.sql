-- Rows beyond one per id.
-- uses: id_counts
SELECT extract_date, table_name, check_name, all_rows - distinct_ids AS violations,
       if(violations = 0, 'PASS', 'FAIL') AS status
FROM id_counts
