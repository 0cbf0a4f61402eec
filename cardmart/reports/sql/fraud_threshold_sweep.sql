-- The confusion matrix of each pair of limits.
-- uses: facts
WITH grid AS (
    SELECT unnest([5000, 10000, 20000]) AS amount_limit, (step * 0.05)::DECIMAL(5, 2) AS score_limit
    FROM range(21) AS steps(step)
), cases AS (
    SELECT amount, fraud_score,
           (SELECT bool_or(is_confirmed) FROM fraud_reviews r WHERE r.transaction_id = f.transaction_id) AS confirmed
    FROM facts f
), tested AS (
    SELECT *, amount > amount_limit OR coalesce(fraud_score > score_limit, false) AS flagged
    FROM grid LEFT JOIN cases ON confirmed IS NOT NULL
)
SELECT amount_limit, score_limit, count(*) FILTER (flagged AND confirmed) AS true_pos,
       count(*) FILTER (flagged AND NOT confirmed) AS false_pos,
       count(*) FILTER (NOT flagged AND confirmed) AS false_neg,
       count(*) FILTER (NOT flagged AND NOT confirmed) AS true_neg,
       sum(if(NOT flagged AND confirmed, amount, 0))::DECIMAL(28, 2) AS missed_amount,
       true_pos / nullif(true_pos + false_pos, 0) AS precision_rate,
       true_pos / nullif(true_pos + false_neg, 0) AS recall_rate
FROM tested GROUP BY amount_limit, score_limit
