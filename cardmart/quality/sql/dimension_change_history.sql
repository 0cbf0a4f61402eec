-- How each load changed each dimension.
-- uses: gold_dim_customer, gold_dim_card, gold_dim_merchant
WITH versions(dimension, id, start_date, end_date) AS (
    SELECT 'customer', customer_id, start_date, end_date FROM gold_dim_customer
    UNION ALL SELECT 'card', card_id, start_date, end_date FROM gold_dim_card
    UNION ALL SELECT 'merchant', merchant_id, start_date, end_date FROM gold_dim_merchant
), listed(dimension, id, extract_date, is_listed) AS (
    SELECT 'customer', customer_id, extract_date, true FROM silver_customers
    UNION ALL SELECT 'card', card_id, extract_date, true FROM silver_cards
    UNION ALL SELECT 'merchant', merchant_id, extract_date, true FROM silver_merchants
), extracts(dimension, extract_date) AS (
    SELECT 'customer', extract_date FROM raw_customers
    UNION SELECT 'card', extract_date FROM raw_cards
    UNION SELECT 'merchant', extract_date FROM raw_merchants
), seen AS (
    SELECT *, start_date <= extract_date AND (end_date IS NULL OR end_date > extract_date) AS is_valid,
           start_date = min(start_date) OVER (PARTITION BY dimension, id) AS is_first
    FROM extracts LEFT JOIN versions USING (dimension) LEFT JOIN listed USING (dimension, id, extract_date)
)
SELECT dimension, extract_date, count(*) FILTER (start_date = extract_date AND is_first) AS new_ids,
       count(*) FILTER (start_date = extract_date AND NOT is_first) AS changed_ids,
       count(*) FILTER (is_valid AND start_date < extract_date AND is_listed) AS unchanged_ids,
       count(*) FILTER (is_valid AND is_listed IS NULL) AS absent_ids,
       count(*) FILTER (is_valid) AS current_rows, count(*) FILTER (start_date <= extract_date) AS total_rows
FROM seen GROUP BY ALL
