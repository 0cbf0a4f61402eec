-- Weekend and weekday trade per month and merchant segment.
-- uses: linked_facts, gold_dim_date
WITH days AS (
    SELECT *, count(*) OVER (PARTITION BY d.year, d.month, is_weekend) AS trading_days FROM gold_dim_date d
)
SELECT d.year, d.month, is_weekend, coalesce(merchant_segment, 'Unknown') AS merchant_segment,
       count(*) AS transactions, sum(amount)::DECIMAL(28, 2) AS revenue, avg(if(is_fraud, 1, 0)) AS fraud_rate,
       trading_days, revenue::DOUBLE / trading_days AS revenue_per_day
FROM linked_facts JOIN days d ON full_date = transaction_date GROUP BY 1, 2, 3, 4, trading_days
