-- The fact table without its surrogate keys.
-- uses: linked_facts
SELECT strftime(transaction_date, '%Y%m%d')::INT AS date_key, transaction_id, amount, currency,
       transaction_type, channel, fraud_score, is_fraud, spend_category, high_value_indicator,
       transaction_hour, day_name, source_file_name, customer_start, card_start, merchant_start
FROM linked_facts
