-- Recency, frequency and spend scores.
-- uses: facts
WITH customers AS (
    SELECT customer_id, ((SELECT max(transaction_date) FROM facts) - max(transaction_date))::INT AS recency_days,
           count(*) AS transactions, sum(amount)::DECIMAL(28, 2) AS revenue
    FROM facts GROUP BY customer_id
)
SELECT *, (1 + 5 * (rank() OVER (ORDER BY recency_days DESC) - 1) // count(*) OVER ())::INT AS recency_score,
       (1 + 5 * (rank() OVER (ORDER BY transactions) - 1) // count(*) OVER ())::INT AS frequency_score,
       (1 + 5 * (rank() OVER (ORDER BY revenue) - 1) // count(*) OVER ())::INT AS spend_score
FROM customers
