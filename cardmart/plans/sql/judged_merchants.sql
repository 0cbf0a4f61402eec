-- Every raw merchant with the reason, if any, for dropping it.
-- uses: bronze_merchants
SELECT *,
       CASE WHEN merchant_id IS NULL THEN 'MISSING_ID'
            WHEN row_number() OVER (PARTITION BY extract_date, merchant_id
                 ORDER BY merchant_name, merchant_category, city, country, risk_level) > 1
            THEN 'DUPLICATE' END AS reason
FROM bronze_merchants
