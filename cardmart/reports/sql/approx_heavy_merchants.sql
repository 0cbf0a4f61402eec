-- Merchants with at least one percent of a year's facts.
-- uses: facts
SELECT *, (sum(est_transactions) OVER (PARTITION BY c.year))::BIGINT AS year_transactions
FROM (SELECT year(transaction_date)::INT AS year, merchant_id, count(*) AS est_transactions FROM facts GROUP BY ALL) c
QUALIFY est_transactions * 100 >= year_transactions
