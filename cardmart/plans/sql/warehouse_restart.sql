-- The integrity figures of gold tables whose loads were never disturbed.
-- uses: gold_dim_date, linked_facts
WITH sizes(table_name, n, ids, current_rows, unlinked_rows, dangling_rows) AS (
    SELECT 'gold_dim_date', count(*), count(DISTINCT full_date), NULL, NULL, NULL FROM gold_dim_date
    UNION ALL
    SELECT 'gold_dim_customer', count(*), count(DISTINCT customer_id), count(*) FILTER (is_current), NULL, NULL
    FROM gold_dim_customer
    UNION ALL
    SELECT 'gold_dim_card', count(*), count(DISTINCT card_id), count(*) FILTER (is_current), NULL, NULL
    FROM gold_dim_card
    UNION ALL
    SELECT 'gold_dim_merchant', count(*), count(DISTINCT merchant_id), count(*) FILTER (is_current), NULL, NULL
    FROM gold_dim_merchant
    UNION ALL
    SELECT 'gold_fact_transactions', count(*), count(DISTINCT transaction_id), NULL,
           count(*) FILTER (customer_start IS NULL OR card_start IS NULL OR merchant_start IS NULL), 0::BIGINT
    FROM linked_facts
)
SELECT table_name, n AS row_count, n AS distinct_keys, ids AS distinct_ids, current_rows, unlinked_rows,
       dangling_rows
FROM sizes
