-- Silver rows with impossible values.
-- uses: loads, silver_customers, silver_cards, silver_transactions
WITH checks(table_name, check_name) AS (
    VALUES ('silver_customers', 'age_range'), ('silver_customers', 'valid_email'),
           ('silver_cards', 'credit_limit_positive'), ('silver_transactions', 'amount_positive'),
           ('silver_transactions', 'fraud_score_range'), ('silver_transactions', 'future_dates')
), broken(name, found_on) AS (
    SELECT 'age_range', extract_date FROM silver_customers WHERE age NOT BETWEEN 18 AND 100
    UNION ALL SELECT 'valid_email', extract_date FROM silver_customers WHERE coalesce(email, '') NOT LIKE '%@%'
    UNION ALL SELECT 'credit_limit_positive', extract_date FROM silver_cards WHERE coalesce(credit_limit, 0) <= 0
    UNION ALL SELECT 'amount_positive', extract_date FROM silver_transactions WHERE coalesce(amount, 0) <= 0
    UNION ALL SELECT 'fraud_score_range', extract_date FROM silver_transactions WHERE fraud_score NOT BETWEEN 0 AND 1
    UNION ALL SELECT 'future_dates', extract_date FROM silver_transactions WHERE transaction_date > extract_date
)
SELECT today AS extract_date, table_name, check_name, count(name) AS violations,
       if(count(name) = 0, 'PASS', 'FAIL') AS status
FROM loads JOIN checks ON raw_tables <> ['raw_merchants']
LEFT JOIN broken ON name = check_name AND found_on = today GROUP BY ALL
