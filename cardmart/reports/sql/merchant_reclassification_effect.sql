-- Trade in the 90 days on either side of each reclassification.
-- uses: facts, gold_dim_merchant
SELECT n.merchant_id, n.start_date AS changed_on, o.merchant_category AS old_category,
       n.merchant_category AS new_category, o.risk_level AS old_risk, n.risk_level AS new_risk,
       count(*) FILTER (transaction_date < n.start_date) AS transactions_before,
       count(*) FILTER (transaction_date >= n.start_date) AS transactions_after,
       sum(if(transaction_date < n.start_date, amount, 0))::DECIMAL(28, 2) AS revenue_before,
       sum(if(transaction_date >= n.start_date, amount, 0))::DECIMAL(28, 2) AS revenue_after,
       count(*) FILTER (is_fraud AND transaction_date < n.start_date) AS fraud_before,
       count(*) FILTER (is_fraud AND transaction_date >= n.start_date) AS fraud_after
FROM gold_dim_merchant o
JOIN gold_dim_merchant n ON n.merchant_id = o.merchant_id AND n.start_date = o.end_date
LEFT JOIN facts f
  ON f.merchant_id = n.merchant_id AND transaction_date BETWEEN n.start_date - 90 AND n.start_date + 89
WHERE o.merchant_category <> n.merchant_category OR o.risk_level <> n.risk_level GROUP BY ALL
