-- Groups found by following matches between customers to their end.
-- uses: gold_dim_customer
WITH RECURSIVE people AS (
    SELECT *, email LIKE '%@%' AND count(*) OVER (PARTITION BY email) <= 10 AS email_tells
    FROM gold_dim_customer WHERE is_current
), matches(here, there) AS (
    SELECT a.customer_id, b.customer_id FROM people a JOIN people b USING (email) WHERE a.email_tells
    UNION
    SELECT a.customer_id, b.customer_id FROM people a JOIN people b USING (full_name, date_of_birth)
    WHERE full_name <> ''
), reached(customer_id, other) AS (
    SELECT customer_id, customer_id FROM people
    UNION
    SELECT customer_id, there FROM reached JOIN matches ON here = other
)
SELECT customer_id, min(other) AS group_id, count(*) AS group_size FROM reached GROUP BY customer_id
