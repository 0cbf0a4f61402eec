-- The history checks on each dimension as it stood after each load, and on the inherited one.
-- uses: loads, gold_dim_customer, gold_dim_card, gold_dim_merchant
WITH built(table_name, id, start_date, end_date) AS (
    SELECT 'gold_dim_customer', customer_id, start_date, end_date FROM gold_dim_customer
    UNION ALL SELECT 'gold_dim_card', card_id, start_date, end_date FROM gold_dim_card
    UNION ALL SELECT 'gold_dim_merchant', merchant_id, start_date, end_date FROM gold_dim_merchant
), grid AS (
    SELECT *, unnest(['gold_dim_customer', 'gold_dim_card', 'gold_dim_merchant', 'legacy_customer_history'])
              AS table_name
    FROM loads
), states(today, table_name, id, is_current, end_date) AS (
    SELECT today, table_name, id, end_date IS NULL OR end_date > today, if(end_date <= today, end_date, NULL)
    FROM grid JOIN built USING (table_name) WHERE start_date <= today
    UNION ALL
    SELECT today, table_name, customer_id, is_current, end_date
    FROM grid JOIN legacy_customer_history ON table_name = 'legacy_customer_history'
), counted AS (
    SELECT today, raw_tables, table_name, count(DISTINCT id) FILTER (active > 1) AS one_active,
           count(*) FILTER (NOT is_current AND end_date IS NULL) AS expired_has_end,
           count(*) FILTER (is_current AND end_date IS NOT NULL) AS active_has_no_end
    FROM grid LEFT JOIN (
        SELECT *, count(*) FILTER (is_current) OVER (PARTITION BY today, table_name, id) AS active FROM states
    ) USING (today, table_name) GROUP BY ALL
)
SELECT today AS extract_date, table_name, check_name, violations, if(violations = 0, 'PASS', 'FAIL') AS status,
       raw_tables
FROM counted UNPIVOT (violations FOR check_name IN (one_active, expired_has_end, active_has_no_end))
WHERE check_name = 'one_active' OR table_name LIKE '%customer%'
