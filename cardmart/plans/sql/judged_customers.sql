-- Every raw customer with its parsed birth date and the reason, if any, for dropping it.
-- uses: bronze_customers
SELECT *,
       if(regexp_full_match(date_of_birth, '\d{4}-\d\d-\d\d'), try_cast(date_of_birth AS DATE), NULL) AS born,
       year(extract_date) - year(born) AS years,
       CASE WHEN customer_id IS NULL THEN 'MISSING_ID'
            WHEN row_number() OVER (PARTITION BY extract_date, customer_id
                 ORDER BY full_name, gender, city, country, email, date_of_birth) > 1 THEN 'DUPLICATE'
            WHEN born IS NULL THEN 'BAD_BIRTH_DATE'
            WHEN years < 18 OR years > 100 THEN 'AGE_OUT_OF_RANGE'
            WHEN full_name IS NULL THEN 'MISSING_NAME' END AS reason
FROM bronze_customers
