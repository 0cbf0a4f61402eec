-- Monthly totals of the facts that followed a flagged fact of their card within a day.
-- uses: facts
WITH judged AS (
    SELECT *, EXISTS (SELECT 1 FROM facts flag
                      WHERE flag.card_id = f.card_id AND flag.is_fraud AND flag.authorized_at < f.authorized_at
                        AND flag.authorized_at >= f.authorized_at - INTERVAL 24 HOURS) AS is_held
    FROM facts f WHERE authorized_at IS NOT NULL
)
SELECT date_trunc('month', authorized_at)::DATE AS month_start, count(*) FILTER (is_fraud) AS flagged,
       count(*) FILTER (is_held) AS held, count(*) FILTER (is_held AND is_fraud) AS held_flagged,
       sum(if(is_held, amount, 0))::DECIMAL(28, 2) AS held_amount,
       sum(if(is_held AND is_fraud, amount, 0))::DECIMAL(28, 2) AS held_flagged_amount
FROM judged GROUP BY month_start
