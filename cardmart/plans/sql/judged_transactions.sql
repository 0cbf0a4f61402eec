-- Every raw transaction with its parsed values and the reason, if any, for dropping it.
-- uses: bronze_transactions
WITH parsed AS (
    SELECT *,
           (transaction_id || customer_id || card_id || merchant_id) IS NULL AS lacks_id,
           abs(try_cast(replace(amount, ',', '') AS DECIMAL(18, 2))) AS paid,
           try_cast(fraud_score AS DECIMAL(5, 2)) AS score,
           if(regexp_full_match(transaction_date, '\d{4}-\d\d-\d\d'),
              try_cast(transaction_date AS DATE), NULL) AS dated
    FROM bronze_transactions
)
SELECT *,
       NOT lacks_id AND paid > 0 AND dated <= extract_date AS is_sound,
       CASE WHEN lacks_id THEN 'MISSING_ID'
            WHEN row_number() OVER (PARTITION BY extract_date, transaction_id, lacks_id
                 ORDER BY customer_id, card_id, merchant_id, amount, currency, transaction_type, channel,
                          fraud_score, transaction_date, source_file_name, authorized_at) > 1 THEN 'DUPLICATE'
            WHEN paid IS NULL OR paid = 0 THEN 'BAD_AMOUNT'
            WHEN dated IS NULL THEN 'BAD_DATE'
            WHEN dated > extract_date THEN 'FUTURE_DATE' END AS reason
FROM parsed
