-- What repair makes of each inherited version.
WITH placed AS (
    SELECT *, max(customer_key) OVER (PARTITION BY customer_id, start_date) AS kept_key,
           (SELECT min(start_date) FROM legacy_customer_history later
            WHERE later.customer_id = v.customer_id AND later.start_date > v.start_date) AS next_start
    FROM legacy_customer_history v
)
SELECT customer_key, customer_id, start_date,
       if(customer_key = kept_key, next_start, NULL) AS end_date,
       if(customer_key = kept_key, next_start IS NULL, NULL) AS is_current, kept_key,
       CASE WHEN customer_key <> kept_key THEN 'DROPPED'
            WHEN p.end_date IS DISTINCT FROM next_start OR p.is_current <> (next_start IS NULL) THEN 'FIXED'
            ELSE 'UNCHANGED' END AS action
FROM placed p
