-- Every day with a cleansed transaction.
-- uses: silver_dates
SELECT DISTINCT * EXCLUDE extract_date FROM silver_dates
