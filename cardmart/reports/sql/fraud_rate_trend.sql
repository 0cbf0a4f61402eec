-- Daily and trailing fraud rates per channel.
-- uses: facts
SELECT DISTINCT channel, transaction_date, count(*) OVER today AS transactions,
       count(*) FILTER (is_fraud) OVER today AS fraud_count, avg(flag) OVER today AS fraud_rate,
       avg(flag) OVER (days RANGE INTERVAL 6 DAYS PRECEDING) AS rate_7d,
       avg(flag) OVER (days RANGE INTERVAL 29 DAYS PRECEDING) AS rate_30d
FROM (SELECT *, if(is_fraud, 1, 0) AS flag FROM facts)
WINDOW today AS (PARTITION BY channel, transaction_date), days AS (PARTITION BY channel ORDER BY transaction_date)
