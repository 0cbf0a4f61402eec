-- Monthly revenue per currency and its growth.
-- uses: facts
WITH grid AS (
    SELECT currency, unnest((
        SELECT generate_series(date_trunc('month', min(transaction_date)), max(transaction_date), INTERVAL 1 MONTH)
        FROM facts))::DATE AS month_start
    FROM (SELECT DISTINCT currency FROM facts)
), monthly AS (
    SELECT g.currency, month_start, count(amount) AS transactions, coalesce(sum(amount), 0)::DECIMAL(28, 2) AS revenue
    FROM grid g LEFT JOIN facts f
      ON f.currency IS NOT DISTINCT FROM g.currency AND date_trunc('month', transaction_date) = month_start
    GROUP BY ALL
)
SELECT *, (revenue - lag(revenue) OVER w)::DECIMAL(28, 2) AS month_change,
       (revenue - lag(revenue, 12) OVER w)::DECIMAL(28, 2) AS year_change,
       month_change::DOUBLE / nullif(lag(revenue) OVER w, 0) AS month_growth,
       year_change::DOUBLE / nullif(lag(revenue, 12) OVER w, 0) AS year_growth,
       (sum(revenue) OVER (PARTITION BY currency, year(month_start) ORDER BY month_start))::DECIMAL(28, 2)
           AS revenue_ytd
FROM monthly WINDOW w AS (PARTITION BY currency ORDER BY month_start)
