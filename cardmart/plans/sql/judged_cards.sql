-- Every raw card with its parsed limit and expiry and the reason, if any, for dropping it.
-- uses: bronze_cards
SELECT *,
       try_cast(replace(credit_limit, ',', '') AS DECIMAL(18, 2)) AS credit,
       if(regexp_full_match(expiry_date, '\d{4}-\d\d-\d\d'), try_cast(expiry_date AS DATE), NULL) AS expiry,
       CASE WHEN card_id IS NULL OR customer_id IS NULL THEN 'MISSING_ID'
            WHEN row_number() OVER (PARTITION BY extract_date, card_id
                 ORDER BY customer_id, card_type, card_status, credit_limit, expiry_date) > 1 THEN 'DUPLICATE'
            WHEN credit IS NULL OR credit <= 0 THEN 'BAD_LIMIT' END AS reason
FROM bronze_cards
