-- The true numbers of active customers, which the sketches estimate.
-- uses: facts
SELECT DISTINCT channel, month_start, count(*) OVER this_month AS transactions,
       count(DISTINCT customer_id) OVER this_month AS customers_month,
       count(DISTINCT customer_id) OVER (
           PARTITION BY channel ORDER BY month_start RANGE INTERVAL 11 MONTHS PRECEDING) AS customers_12m
FROM (SELECT *, date_trunc('month', transaction_date)::DATE AS month_start FROM facts)
WINDOW this_month AS (PARTITION BY channel, month_start)
