-- Each refund with the latest like purchase of the 60 days up to it.
-- uses: facts
SELECT r.transaction_id, r.card_id, r.merchant_id, r.amount, p.transaction_id AS purchase_id,
       (r.transaction_date - p.transaction_date)::INT AS days_between, p.is_fraud AS purchase_was_fraud
FROM (FROM facts WHERE upper(trim(transaction_type, ' ')) = 'REFUND') r
LEFT JOIN (FROM facts WHERE upper(trim(transaction_type, ' ')) = 'PURCHASE') p
  ON p.card_id = r.card_id AND p.merchant_id = r.merchant_id AND p.amount = r.amount
 AND p.transaction_date BETWEEN r.transaction_date - 60 AND r.transaction_date
QUALIFY row_number() OVER (PARTITION BY r.transaction_id ORDER BY p.transaction_date DESC, p.transaction_id DESC) = 1
