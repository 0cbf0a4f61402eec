-- Months in which a card spent more than its available credit.
-- uses: facts, gold_dim_card
WITH running AS (
    SELECT card_id, transaction_date, date_trunc('month', transaction_date)::DATE AS month_start,
           sum(amount) OVER w AS spend, sum(amount) OVER (w ORDER BY transaction_date) AS so_far
    FROM facts WINDOW w AS (PARTITION BY card_id, last_day(transaction_date))
), cards AS (
    SELECT *, lag(end_date, 1, '-infinity') OVER (PARTITION BY card_id ORDER BY start_date) AS since
    FROM gold_dim_card
)
SELECT r.card_id, month_start, spend::DECIMAL(28, 2) AS spend, available_credit, credit_limit,
       min(transaction_date) AS first_over_date, spend > credit_limit AS over_limit
FROM running r ASOF JOIN cards k ON k.card_id = r.card_id AND since <= last_day(month_start)
WHERE so_far > available_credit GROUP BY ALL
