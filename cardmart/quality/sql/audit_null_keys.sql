-- Rows without their own id.
-- uses: id_counts
SELECT extract_date, table_name, check_name, all_rows - with_id AS violations,
       if(violations = 0, 'PASS', 'FAIL') AS status
FROM id_counts WHERE table_name NOT IN ('silver_merchants', 'gold_fact_transactions')
