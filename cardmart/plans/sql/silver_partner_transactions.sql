-- The well-formed partner records, cleansed with the day of the default load time as today.
-- uses: bronze_csv_files
WITH chosen AS (
    SELECT *, DATE '2026-01-01' AS extract_date,
           abs(try_cast(replace(amount, ',', '') AS DECIMAL(18, 2))) AS paid,
           try_cast(fraud_score AS DECIMAL(5, 2)) AS score,
           if(regexp_full_match(transaction_date, '\d{4}-\d\d-\d\d'), try_cast(transaction_date AS DATE), NULL) AS dated
    FROM bronze_csv_files
    WHERE NOT is_malformed AND (transaction_id || customer_id || card_id || merchant_id) IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY transaction_id
        ORDER BY customer_id, card_id, merchant_id, amount, currency, transaction_type, channel,
                 fraud_score, transaction_date, source_file_name) = 1
)
SELECT extract_date, transaction_id, customer_id, card_id, merchant_id, paid AS amount,
       upper(trim(currency, ' ')) AS currency, transaction_type, upper(trim(channel, ' ')) AS channel,
       score AS fraud_score, dated AS transaction_date, source_file_name, paid > 10000 OR score > 0.80 AS is_fraud,
       CASE WHEN paid < 100 THEN 'Low Spend' WHEN paid <= 500 THEN 'Medium Spend'
            ELSE 'High Spend' END AS spend_category,
       paid >= 5000 AS high_value_indicator, 0 AS transaction_hour, dayname(dated) AS day_name
FROM chosen WHERE paid > 0 AND dated <= extract_date
