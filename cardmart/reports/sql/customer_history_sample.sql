-- The first ten versions of customers who have a closed version.
-- uses: gold_dim_customer
SELECT (row_number() OVER (ORDER BY customer_id, start_date))::INT AS row_no, customer_id, full_name, city, age,
       start_date, end_date, is_current, if(is_current, 'Active', 'Expired') AS record_status
FROM gold_dim_customer SEMI JOIN (FROM gold_dim_customer WHERE NOT is_current) USING (customer_id)
QUALIFY row_no <= 10
