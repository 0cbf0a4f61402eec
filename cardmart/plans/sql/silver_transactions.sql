-- Cleansed transactions per extract.
-- uses: judged_transactions
SELECT extract_date, transaction_id, customer_id, card_id, merchant_id, paid AS amount,
       upper(trim(currency, ' ')) AS currency, transaction_type, upper(trim(channel, ' ')) AS channel,
       score AS fraud_score, dated AS transaction_date, source_file_name, authorized_at,
       paid > 10000 OR score > 0.80 AS is_fraud,
       CASE WHEN paid < 100 THEN 'Low Spend' WHEN paid <= 500 THEN 'Medium Spend'
            ELSE 'High Spend' END AS spend_category,
       paid >= 5000 AS high_value_indicator, 0 AS transaction_hour, dayname(dated) AS day_name
FROM judged_transactions WHERE reason IS NULL
