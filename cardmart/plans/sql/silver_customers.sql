-- Cleansed customers per extract.
-- uses: judged_customers, proper_names
SELECT extract_date, customer_id,
       (SELECT proper FROM proper_names WHERE raw_name = c.full_name) AS full_name,
       upper(trim(gender, ' ')) AS gender,
       (SELECT proper FROM proper_names WHERE raw_name = c.city) AS city,
       (SELECT proper FROM proper_names WHERE raw_name = c.country) AS country,
       lower(trim(email, ' ')) AS email, born AS date_of_birth, years::INT AS age,
       CASE WHEN years < 25 THEN 'Youth' WHEN years <= 45 THEN 'Adult' ELSE 'Senior' END AS age_group,
       email LIKE '%@%' AS is_valid_email
FROM judged_customers c WHERE reason IS NULL
