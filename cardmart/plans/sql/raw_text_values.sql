-- One row per raw row and text column.
-- uses: bronze_customers, bronze_cards, bronze_merchants, bronze_transactions
SELECT 'raw_customers' AS table_name, extract_date, column_name, value
FROM bronze_customers UNPIVOT INCLUDE NULLS (value FOR column_name IN (
    customer_id, full_name, gender, city, country, email, date_of_birth))
UNION ALL
SELECT 'raw_cards', extract_date, column_name, value
FROM bronze_cards UNPIVOT INCLUDE NULLS (value FOR column_name IN (
    card_id, customer_id, card_type, card_status, credit_limit, expiry_date))
UNION ALL
SELECT 'raw_merchants', extract_date, column_name, value
FROM (SELECT nullif(COLUMNS(* EXCLUDE extract_date), ''), extract_date FROM raw_merchants)
    UNPIVOT INCLUDE NULLS (value FOR column_name IN (
    merchant_id, merchant_name, merchant_category, city, country, risk_level, load_date))
UNION ALL
SELECT 'raw_transactions', extract_date, column_name, value
FROM bronze_transactions UNPIVOT INCLUDE NULLS (value FOR column_name IN (
    transaction_id, customer_id, card_id, merchant_id, amount, currency, transaction_type, channel,
    fraud_score, transaction_date, source_file_name))
