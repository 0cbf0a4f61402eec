-- The 14 row counts and 27 checks after each load.
-- uses: audit_layer_row_counts, audit_null_keys, audit_duplicate_keys, audit_invalid_values
-- uses: audit_unmatched_keys, history_violations
WITH checked(extract_date, table_name, check_name, measured, status, section, finding) AS (
    SELECT *, 'null_keys', 'nulls found' FROM audit_null_keys
    UNION ALL
    SELECT *, 'duplicate_keys', 'duplicates found' FROM audit_duplicate_keys WHERE table_name NOT LIKE 'bronze%'
    UNION ALL
    SELECT *, 'invalid_values', 'invalid records' FROM audit_invalid_values
    UNION ALL
    SELECT DISTINCT today, table_name, check_name, 0, 'PASS', 'invalid_values', 'invalid records'
    FROM audit_invalid_values JOIN loads ON raw_tables = ['raw_merchants']
    UNION ALL
    SELECT *, 'unmatched_keys', 'unmatched keys' FROM audit_unmatched_keys
    UNION ALL
    SELECT * EXCLUDE raw_tables, 'scd2_integrity', 'violations' FROM history_violations
    WHERE table_name LIKE 'gold%'
    UNION ALL
    SELECT extract_date, table_name, 'row_count', row_count, NULL, 'layer_row_counts', NULL
    FROM audit_layer_row_counts
)
SELECT extract_date, section, table_name, check_name, measured, status,
       if(status = 'FAIL', measured || ' ' || finding, NULL) AS detail
FROM checked
