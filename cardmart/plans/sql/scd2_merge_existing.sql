-- The inherited customer history after merging all extracts, without the keys of new versions.
-- uses: silver_customers
WITH RECURSIVE inherited AS (
    SELECT *, (SELECT min(s.extract_date) FROM silver_customers s
               WHERE v.is_current AND s.customer_id = v.customer_id
                 AND (s.city <> v.city OR s.full_name <> v.full_name
                      OR s.gender <> v.gender OR s.age <> v.age)) AS closed_on
    FROM legacy_customer_history v
), ended AS (
    SELECT *, (SELECT min(s.extract_date) FROM silver_customers s
               WHERE s.customer_id = v.customer_id AND s.extract_date > v.extract_date
                 AND (s.city <> v.city OR s.full_name <> v.full_name
                      OR s.gender <> v.gender OR s.age <> v.age)) AS end_date
    FROM silver_customers v
), opened AS (
    SELECT customer_id, min(extract_date) AS extract_date FROM ended e
    WHERE NOT EXISTS (SELECT 1 FROM inherited i WHERE i.customer_id = e.customer_id AND i.is_current
                      AND (i.closed_on IS NULL OR i.closed_on > e.extract_date))
    GROUP BY customer_id
    UNION ALL
    SELECT customer_id, end_date FROM opened JOIN ended USING (customer_id, extract_date)
)
SELECT customer_key AS legacy_key, customer_id, full_name, gender, city, email, age, start_date,
       coalesce(closed_on, end_date) AS end_date, is_current AND closed_on IS NULL AS is_current
FROM inherited
UNION ALL
SELECT NULL, customer_id, full_name, gender, city, email, age, extract_date, end_date, end_date IS NULL
FROM ended SEMI JOIN opened USING (customer_id, extract_date)
