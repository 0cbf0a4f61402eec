-- The attributes in which each customer version differs from its predecessor.
-- uses: gold_dim_customer
WITH pairs AS (
    SELECT n.customer_id, n.start_date AS changed_on,
           unnest(['full_name', 'gender', 'city', 'country', 'email', 'date_of_birth', 'age']) AS attribute,
           unnest([o.full_name, o.gender, o.city, o.country, o.email, o.date_of_birth::VARCHAR, o.age::VARCHAR])
               AS old_value,
           unnest([n.full_name, n.gender, n.city, n.country, n.email, n.date_of_birth::VARCHAR, n.age::VARCHAR])
               AS new_value,
           unnest([true, true, true, false, false, false, true]) AS is_tracked,
           (n.start_date - o.start_date)::INT AS days_in_old_version
    FROM gold_dim_customer o JOIN gold_dim_customer n ON n.customer_id = o.customer_id AND n.start_date = o.end_date
)
SELECT * FROM pairs WHERE old_value IS DISTINCT FROM new_value
