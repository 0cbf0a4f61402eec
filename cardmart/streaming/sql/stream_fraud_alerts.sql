-- One alert per distinct sound and flagged delivery.
-- uses: judged_transactions, gold_dim_merchant
SELECT DISTINCT transaction_id, card_id, merchant_id, dated AS transaction_date, paid AS amount,
       merchant_category, risk_level, if(is_high_risk AND paid >= 5000, 'URGENT', 'NORMAL') AS priority
FROM judged_transactions LEFT JOIN (FROM gold_dim_merchant WHERE is_current) USING (merchant_id)
WHERE is_sound AND (paid > 10000 OR score > 0.80)
