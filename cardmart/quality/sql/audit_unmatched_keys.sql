-- Facts loaded so far that lack a key.
-- uses: loads, linked_facts
WITH counted AS (
    SELECT today, count(transaction_id) - count(customer_start) AS customer_key,
           count(transaction_id) - count(card_start) AS card_key,
           count(transaction_id) - count(merchant_start) AS merchant_key,
           count(transaction_id) - count(transaction_date) AS date_key
    FROM loads LEFT JOIN linked_facts ON extract_date <= today GROUP BY today
)
SELECT today AS extract_date, 'gold_fact_transactions' AS table_name, check_name, violations,
       if(violations = 0, 'PASS', 'FAIL') AS status
FROM counted UNPIVOT (violations FOR check_name IN (customer_key, card_key, merchant_key, date_key))
