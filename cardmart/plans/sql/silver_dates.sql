-- The days on which each extract has cleansed transactions.
-- uses: silver_transactions
SELECT extract_date, strftime(d, '%Y%m%d')::INT AS date_key, d AS full_date, day(d)::INT AS day,
       month(d)::INT AS month, year(d)::INT AS year, quarter(d)::INT AS quarter, dayname(d) AS week_day,
       isodow(d) > 5 AS is_weekend
FROM (SELECT DISTINCT extract_date, transaction_date AS d FROM silver_transactions)
