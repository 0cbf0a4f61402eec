-- Trade of each merchant, ranked within its category.
-- uses: linked_facts
WITH merchants AS (
    SELECT m.merchant_id, m.merchant_name, m.merchant_category, m.risk_level, count(amount) AS transactions,
           count(DISTINCT customer_id) AS customers, coalesce(sum(amount), 0)::DECIMAL(28, 2) AS revenue,
           count(*) FILTER (is_fraud) AS fraud_count
    FROM gold_dim_merchant m
    LEFT JOIN (FROM linked_facts WHERE merchant_start IS NOT NULL) f ON f.merchant_id = m.merchant_id
    WHERE is_current GROUP BY ALL
)
SELECT *, fraud_count / nullif(transactions, 0) AS fraud_rate,
       rank() OVER (PARTITION BY merchant_category ORDER BY revenue DESC) AS category_rank,
       revenue::DOUBLE / nullif(sum(revenue) OVER (PARTITION BY merchant_category), 0) AS category_share
FROM merchants
