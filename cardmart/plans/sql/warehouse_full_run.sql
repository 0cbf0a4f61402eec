-- Rows written, expired and held per load and table.
-- uses: loads, silver_dates, gold_dim_customer, gold_dim_card, gold_dim_merchant, facts
WITH stored(table_name, written_on, expired_on) AS (
    SELECT 'gold_dim_customer', start_date, end_date FROM gold_dim_customer
    UNION ALL SELECT 'gold_dim_card', start_date, end_date FROM gold_dim_card
    UNION ALL SELECT 'gold_dim_merchant', start_date, end_date FROM gold_dim_merchant
    UNION ALL SELECT 'gold_dim_date', min(extract_date), NULL FROM silver_dates GROUP BY date_key
    UNION ALL SELECT 'gold_fact_transactions', extract_date, NULL FROM facts
    UNION ALL SELECT 'bronze_customers', extract_date, NULL FROM raw_customers
    UNION ALL SELECT 'bronze_cards', extract_date, NULL FROM raw_cards
    UNION ALL SELECT 'bronze_merchants', extract_date, NULL FROM raw_merchants
    UNION ALL SELECT 'bronze_transactions', extract_date, NULL FROM raw_transactions
    UNION ALL SELECT 'silver_customers', extract_date, NULL FROM silver_customers
    UNION ALL SELECT 'silver_cards', extract_date, NULL FROM silver_cards
    UNION ALL SELECT 'silver_merchants', extract_date, NULL FROM silver_merchants
    UNION ALL SELECT 'silver_transactions', extract_date, NULL FROM silver_transactions
    UNION ALL SELECT 'silver_dates', extract_date, NULL FROM silver_dates
), grid AS (
    SELECT today, unnest([
        'bronze_customers', 'bronze_cards', 'bronze_merchants', 'bronze_transactions',
        'silver_customers', 'silver_cards', 'silver_merchants', 'silver_transactions', 'silver_dates',
        'gold_dim_customer', 'gold_dim_card', 'gold_dim_merchant', 'gold_dim_date', 'gold_fact_transactions'
    ]) AS table_name FROM loads
)
SELECT today AS extract_date, table_name,
       count(*) FILTER (written_on = today) AS rows_written,
       count(*) FILTER (expired_on = today) AS rows_expired,
       count(*) FILTER (written_on = today OR (written_on < today AND table_name LIKE 'gold%')) AS rows_after
FROM grid LEFT JOIN stored USING (table_name) GROUP BY today, table_name
