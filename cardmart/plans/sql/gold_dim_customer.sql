-- Customer versions, without keys: from each version, jump to the first later row that contradicts it.
-- uses: silver_customers
WITH RECURSIVE ended AS (
    SELECT *, (SELECT min(later.extract_date) FROM silver_customers later
               WHERE later.customer_id = v.customer_id AND later.extract_date > v.extract_date
                 AND (later.city <> v.city OR later.full_name <> v.full_name
                      OR later.gender <> v.gender OR later.age <> v.age)) AS end_date
    FROM silver_customers v
), opened AS (
    SELECT customer_id, min(extract_date) AS extract_date FROM ended GROUP BY customer_id
    UNION ALL
    SELECT customer_id, end_date FROM opened JOIN ended USING (customer_id, extract_date)
)
SELECT * EXCLUDE (extract_date, end_date), extract_date AS start_date, end_date, end_date IS NULL AS is_current
FROM ended SEMI JOIN opened USING (customer_id, extract_date)
