-- The star as one wide table.
-- uses: linked_facts, gold_dim_date
SELECT transaction_id, transaction_date, amount, currency, channel, spend_category, is_fraud,
       d.year, d.month, d.quarter, d.is_weekend, full_name, age_group, customer_city, card_type, card_tier,
       merchant_name, merchant_category, risk_level
FROM linked_facts JOIN gold_dim_date d ON full_date = transaction_date
