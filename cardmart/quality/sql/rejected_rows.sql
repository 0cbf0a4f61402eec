-- Every raw row that cleansing drops.
-- uses: judged_customers, judged_cards, judged_merchants, judged_transactions
SELECT * FROM (
    SELECT 'raw_customers' AS table_name, extract_date, customer_id AS record_id, reason FROM judged_customers
    UNION ALL SELECT 'raw_cards', extract_date, card_id, reason FROM judged_cards
    UNION ALL SELECT 'raw_merchants', extract_date, merchant_id, reason FROM judged_merchants
    UNION ALL SELECT 'raw_transactions', extract_date, transaction_id, reason FROM judged_transactions
) WHERE reason IS NOT NULL
