-- Spending per age group, gender and city.
-- uses: linked_facts
SELECT coalesce(age_group, 'Unknown') AS age_group, gender, customer_city AS city,
       count(DISTINCT customer_id) AS customers, count(*) AS transactions, sum(amount)::DECIMAL(28, 2) AS revenue,
       sum(amount)::DOUBLE / (SELECT sum(amount) FROM facts) AS revenue_share, avg(if(is_fraud, 1, 0)) AS fraud_rate
FROM linked_facts GROUP BY 1, 2, 3
