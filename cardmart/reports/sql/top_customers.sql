-- The twenty customers with the most linked revenue.
-- uses: linked_facts
WITH spenders AS (
    SELECT customer_id, sum(amount)::DECIMAL(28, 2) AS revenue, count(*) AS transactions,
           count(*) FILTER (is_fraud) AS fraud_count, count(DISTINCT card_id) AS cards_used,
           max(transaction_date) AS last_date
    FROM linked_facts WHERE customer_start IS NOT NULL GROUP BY customer_id
)
SELECT (row_number() OVER (ORDER BY revenue DESC, customer_id))::INT AS place, customer_id, full_name, city,
       age_group, revenue, transactions, fraud_count, cards_used, last_date
FROM spenders JOIN gold_dim_customer USING (customer_id) WHERE is_current QUALIFY place <= 20
