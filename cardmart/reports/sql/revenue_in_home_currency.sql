-- uses: facts
WITH rates AS (
    SELECT upper(trim(currency, ' ')) AS quoted, rate_date, arg_max(rate, rate_id) AS rate
    FROM exchange_rates
    WHERE rate_date IS NOT NULL AND trim(currency, ' ') <> '' AND rate > 0
    GROUP BY ALL
), converted AS (
    SELECT date_trunc('month', transaction_date)::DATE AS month_start, currency, amount, is_fraud,
           round(amount::DECIMAL(20, 2) * if(currency = 'VDR', 1, rate), 2) AS home_amount
    FROM facts ASOF LEFT JOIN rates ON quoted = currency AND rate_date <= transaction_date
)
SELECT month_start, grouping(currency) = 1 AS is_total, currency, count(*) AS transactions,
       count(*) - count(home_amount) AS unconverted,
       if(grouping(currency) = 1, NULL, sum(amount))::DECIMAL(28, 2) AS revenue,
       coalesce(sum(home_amount), 0)::DECIMAL(38, 2) AS revenue_home,
       coalesce(sum(home_amount) FILTER (is_fraud), 0)::DECIMAL(38, 2) AS fraud_amount_home
FROM converted
GROUP BY GROUPING SETS ((month_start, currency), (month_start))
