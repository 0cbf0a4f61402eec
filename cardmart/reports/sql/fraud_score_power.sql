-- The area under the ROC curve of the score, from the rank sum of the confirmed cases.
-- uses: facts
WITH cases AS (
    SELECT year(transaction_date)::INT AS year, channel, fraud_score,
           (SELECT bool_or(is_confirmed) FROM fraud_reviews r WHERE r.transaction_id = f.transaction_id) AS verdict
    FROM facts f WHERE fraud_score BETWEEN 0 AND 1
), ranked AS (
    SELECT *, (rank() OVER by_score + count(*) OVER by_score) / 2 AS middle_rank
    FROM cases WHERE verdict IS NOT NULL
    WINDOW by_score AS (PARTITION BY year, channel ORDER BY fraud_score)
)
SELECT year, channel, count(*) FILTER (verdict) AS confirmed, count(*) FILTER (NOT verdict) AS cleared,
       avg(fraud_score) FILTER (verdict) AS avg_confirmed_score,
       avg(fraud_score) FILTER (NOT verdict) AS avg_cleared_score,
       (avg(middle_rank) FILTER (verdict) - (confirmed + 1) / 2) / nullif(cleared, 0) AS auc
FROM ranked GROUP BY year, channel
