-- Fraud over all facts, with quotients taken in whole numbers so that halves go up exactly.
-- uses: facts
WITH totals AS (
    SELECT count(*) AS n, count(*) FILTER (is_fraud) AS flagged, sum(amount) FILTER (is_fraud) AS lost,
           nullif(count(fraud_score), 0) AS scored, (sum(fraud_score) * 10000)::HUGEINT AS score_units
    FROM facts
)
SELECT n AS total_transactions, flagged AS fraud_count,
       ((20000 * flagged + n) // nullif(2 * n, 0) * 0.01)::DECIMAL(5, 2) AS fraud_rate_pct,
       coalesce(lost, 0)::DECIMAL(28, 2) AS fraud_amount,
       (sign(score_units) * ((2 * abs(score_units) + scored) // (2 * scored))::BIGINT * 0.0001)::DECIMAL(8, 4)
           AS avg_fraud_score
FROM totals
