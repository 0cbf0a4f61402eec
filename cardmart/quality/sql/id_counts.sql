-- Per load and table with an id: its rows, its rows with an id, and its distinct ids.
-- uses: loads, silver_customers, silver_cards, silver_merchants, facts
WITH ids(table_name, extract_date, id) AS (
    SELECT 'bronze_customers', extract_date, customer_id FROM bronze_customers
    UNION ALL SELECT 'bronze_cards', extract_date, card_id FROM bronze_cards
    UNION ALL SELECT 'bronze_merchants', extract_date, merchant_id FROM bronze_merchants
    UNION ALL SELECT 'bronze_transactions', extract_date, transaction_id FROM bronze_transactions
    UNION ALL SELECT 'silver_customers', extract_date, customer_id FROM silver_customers
    UNION ALL SELECT 'silver_cards', extract_date, card_id FROM silver_cards
    UNION ALL SELECT 'silver_merchants', extract_date, merchant_id FROM silver_merchants
    UNION ALL SELECT 'silver_transactions', extract_date, transaction_id FROM silver_transactions
    UNION ALL SELECT 'gold_fact_transactions', today, transaction_id FROM facts JOIN loads ON extract_date <= today
), grid AS (
    SELECT today AS extract_date, unnest([
        'bronze_customers', 'bronze_cards', 'bronze_merchants', 'bronze_transactions', 'silver_customers',
        'silver_cards', 'silver_merchants', 'silver_transactions', 'gold_fact_transactions'
    ]) AS table_name FROM loads
)
SELECT extract_date, table_name, regexp_extract(table_name, '([a-z]+)s$', 1) || '_id' AS check_name,
       count(ids.extract_date) AS all_rows, count(id) AS with_id, count(DISTINCT id) AS distinct_ids
FROM grid LEFT JOIN ids USING (extract_date, table_name) GROUP BY ALL
