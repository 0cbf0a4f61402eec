-- The daily summary made from all facts at once.
-- uses: facts
SELECT transaction_date, channel, count(*) AS transactions, sum(amount)::DECIMAL(28, 2) AS revenue,
       count(*) FILTER (is_fraud) AS fraud_count, min(extract_date) AS first_load,
       max(extract_date) AS last_load, count(DISTINCT extract_date) AS loads
FROM facts GROUP BY ALL
