-- Every extract date, with the raw tables that have rows for it.
-- uses: raw_text_values
SELECT extract_date AS today, list(DISTINCT table_name) AS raw_tables FROM raw_text_values GROUP BY extract_date
