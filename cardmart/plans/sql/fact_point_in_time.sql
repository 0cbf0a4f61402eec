-- The versions valid on each transaction's own day, first versions reaching back for ever.
-- uses: facts, gold_dim_customer, gold_dim_card, gold_dim_merchant
WITH c AS (
    SELECT *, lag(end_date, 1, '-infinity') OVER (PARTITION BY customer_id ORDER BY start_date) AS since
    FROM gold_dim_customer
), k AS (
    SELECT *, lag(end_date, 1, '-infinity') OVER (PARTITION BY card_id ORDER BY start_date) AS since
    FROM gold_dim_card
), m AS (
    SELECT *, lag(end_date, 1, '-infinity') OVER (PARTITION BY merchant_id ORDER BY start_date) AS since
    FROM gold_dim_merchant
)
SELECT transaction_id, transaction_date, amount, c.start_date AS customer_start, c.city AS customer_city,
       k.start_date AS card_start, k.card_tier, m.start_date AS merchant_start, m.risk_level
FROM facts f
ASOF LEFT JOIN c ON c.customer_id = f.customer_id AND c.since <= f.transaction_date
ASOF LEFT JOIN k ON k.card_id = f.card_id AND k.since <= f.transaction_date
ASOF LEFT JOIN m ON m.merchant_id = f.merchant_id AND m.since <= f.transaction_date
