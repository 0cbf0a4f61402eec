-- Each transaction as it was first accepted.
-- uses: silver_transactions
SELECT * FROM silver_transactions QUALIFY extract_date = min(extract_date) OVER (PARTITION BY transaction_id)
