-- Each transaction as last delivered, with its first delivery and the number of corrections.
-- uses: silver_transactions
WITH deliveries AS (
    SELECT *, (customer_id, card_id, merchant_id, amount, fraud_score, transaction_date, is_fraud) AS body
    FROM silver_transactions
), compared AS (
    SELECT *, body IS DISTINCT FROM lag(body) OVER (PARTITION BY transaction_id ORDER BY extract_date) AS is_new
    FROM deliveries
)
SELECT transaction_id, customer_id, card_id, merchant_id, amount, fraud_score, transaction_date, is_fraud,
       min(extract_date) OVER w AS first_extract, extract_date AS last_extract,
       arg_min(amount, extract_date) OVER w AS first_amount, count(*) FILTER (is_new) OVER w - 1 AS corrections
FROM compared WINDOW w AS (PARTITION BY transaction_id) QUALIFY extract_date = max(extract_date) OVER w
