-- Days on which a card was used after at least 180 days without use.
-- uses: facts
SELECT card_id, transaction_date,
       (transaction_date - lag(transaction_date) OVER (PARTITION BY card_id ORDER BY transaction_date))::INT
           AS idle_days,
       count(*) AS transactions, sum(amount)::DECIMAL(28, 2) AS revenue, count(*) FILTER (is_fraud) AS fraud_count
FROM facts GROUP BY card_id, transaction_date QUALIFY idle_days >= 180
