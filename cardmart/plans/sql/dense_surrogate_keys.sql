-- Gap-free keys in load order.
-- uses: facts
SELECT transaction_id, extract_date, row_number() OVER (ORDER BY extract_date, transaction_id) AS transaction_key
FROM facts
