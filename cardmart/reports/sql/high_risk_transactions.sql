-- Flagged facts at high-risk merchants.
-- uses: linked_facts
SELECT transaction_id, transaction_date, amount, fraud_score, channel,
       CASE WHEN amount <= 10000 THEN 'SCORE' WHEN fraud_score > 0.80 THEN 'BOTH' ELSE 'AMOUNT' END AS reason,
       merchant_id, merchant_name, merchant_category, customer_id, full_name, card_id, card_tier
FROM linked_facts WHERE is_fraud AND is_high_risk
