-- Fraud in each hour of the week.
-- uses: facts
SELECT dayname(slot) AS day_name, hour(slot)::INT AS hour_of_day, count(transaction_id) AS transactions,
       count(*) FILTER (is_fraud) AS fraud_count, sum(if(is_fraud, amount, 0))::DECIMAL(28, 2) AS fraud_amount,
       fraud_count / nullif(transactions, 0) AS fraud_rate
FROM range(TIMESTAMP '2024-01-01', TIMESTAMP '2024-01-08', INTERVAL 1 HOUR) AS any_week(slot)
LEFT JOIN facts ON dayname(authorized_at) = dayname(slot) AND hour(authorized_at) = hour(slot)
GROUP BY slot
