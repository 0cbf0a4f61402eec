-- Active customers and their revenue per quarter of first use and quarters since.
-- uses: facts
WITH placed AS (
    SELECT customer_id, amount, date_trunc('quarter', transaction_date)::DATE AS quarter_start,
           min(quarter_start) OVER (PARTITION BY customer_id) AS cohort_start
    FROM facts
), sizes AS (
    SELECT cohort_start, count(DISTINCT customer_id) AS cohort_customers FROM placed GROUP BY cohort_start
)
SELECT cohort_start, date_diff('quarter', cohort_start, quarter_start)::INT AS quarters_later,
       count(DISTINCT customer_id) AS active_customers, sum(amount)::DECIMAL(28, 2) AS revenue,
       cohort_customers, active_customers / cohort_customers AS retention
FROM placed JOIN sizes USING (cohort_start) GROUP BY cohort_start, quarter_start, cohort_customers
