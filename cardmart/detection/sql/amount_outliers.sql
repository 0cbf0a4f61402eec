-- Facts above five times the customer's mean of the year before.
-- uses: facts
SELECT transaction_id, customer_id, transaction_date, amount, is_fraud, count(*) OVER history AS history_count,
       avg(amount) OVER history AS history_mean, max(amount) OVER history AS history_max,
       amount / history_mean AS times_usual
FROM facts
WINDOW history AS (PARTITION BY customer_id ORDER BY transaction_date
                   RANGE BETWEEN INTERVAL 365 DAYS PRECEDING AND INTERVAL 1 DAY PRECEDING)
QUALIFY history_count >= 5 AND amount::DECIMAL(28, 2) * history_count > 5 * sum(amount) OVER history
