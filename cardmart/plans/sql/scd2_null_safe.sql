-- Customer versions, without keys, when null counts as a value.
-- uses: silver_customers
WITH opening AS (
    SELECT * FROM silver_customers
    WINDOW w AS (PARTITION BY customer_id ORDER BY extract_date)
    QUALIFY city IS DISTINCT FROM lag(city) OVER w OR full_name IS DISTINCT FROM lag(full_name) OVER w
         OR gender IS DISTINCT FROM lag(gender) OVER w OR age IS DISTINCT FROM lag(age) OVER w
)
SELECT * EXCLUDE extract_date, extract_date AS start_date,
       lead(extract_date) OVER (PARTITION BY customer_id ORDER BY extract_date) AS end_date,
       end_date IS NULL AS is_current
FROM opening
