-- Headline figures per quarter, year and overall.
-- uses: facts
WITH periods AS (
    SELECT *, unnest([year(transaction_date) || '-Q' || quarter(transaction_date),
                      year(transaction_date)::VARCHAR, 'ALL']) AS period
    FROM facts
)
SELECT period, count(*) AS transactions, sum(amount)::DECIMAL(28, 2) AS revenue, avg(amount) AS avg_amount,
       count(*) FILTER (is_fraud) AS fraud_count, sum(if(is_fraud, amount, 0))::DECIMAL(28, 2) AS fraud_amount,
       fraud_count / transactions AS fraud_rate, count(*) FILTER (high_value_indicator) AS high_value_count,
       count(DISTINCT customer_id) AS active_customers, count(DISTINCT card_id) AS active_cards,
       count(DISTINCT merchant_id) AS active_merchants
FROM periods GROUP BY period
