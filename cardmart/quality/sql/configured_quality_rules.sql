-- The violations of each declared rule.
-- uses: raw_text_values
WITH usable AS (
    SELECT * FROM quality_rules SEMI JOIN (
        SELECT table_name, column_name FROM information_schema.columns WHERE data_type = 'VARCHAR'
          AND table_name IN ('raw_customers', 'raw_cards', 'raw_merchants', 'raw_transactions')
    ) USING (table_name, column_name)
    WHERE rule_kind IN ('not_null', 'unique', 'range', 'past_date')
       OR (rule_kind = 'contains' AND required_text <> '')
), typed AS (
    SELECT *, try_cast(replace(value, ',', '') AS DECIMAL(18, 2)) AS number,
           if(regexp_full_match(value, '\d{4}-\d\d-\d\d'), try_cast(value AS DATE), NULL) AS dated
    FROM usable LEFT JOIN raw_text_values USING (table_name, column_name)
), counted AS (
    SELECT rule_id, count(extract_date) AS rows_checked,
           CASE rule_kind
               WHEN 'not_null' THEN count(extract_date) - count(value)
               WHEN 'unique' THEN count(extract_date) - count(DISTINCT extract_date || value)
               WHEN 'contains' THEN count(value) FILTER (NOT contains(value, required_text))
               WHEN 'range' THEN count(value) FILTER (number IS NULL OR number < min_value OR number > max_value)
               ELSE count(value) FILTER (dated IS NULL OR dated > extract_date) END AS violations
    FROM typed GROUP BY rule_id, rule_kind
)
SELECT rule_id, rows_checked, violations,
       CASE WHEN violations IS NULL THEN 'INVALID' WHEN violations = 0 THEN 'PASS' ELSE 'FAIL' END AS status
FROM quality_rules LEFT JOIN counted USING (rule_id)
