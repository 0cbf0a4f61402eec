-- Reviews and their verdicts per quarter and reason for the fraud flag.
-- uses: facts
WITH cases AS (
    SELECT transaction_date, amount,
           CASE WHEN amount > 10000 AND fraud_score > 0.80 THEN 'BOTH' WHEN amount > 10000 THEN 'AMOUNT'
                WHEN fraud_score > 0.80 THEN 'SCORE' ELSE 'NONE' END AS reason,
           bool_or(is_confirmed) AS verdict, min(reviewed_on) AS first_review
    FROM facts LEFT JOIN fraud_reviews USING (transaction_id)
    GROUP BY transaction_id, transaction_date, amount, fraud_score
)
SELECT date_trunc('quarter', transaction_date)::DATE AS quarter_start, reason, count(*) AS transactions,
       count(first_review) AS reviewed, count(*) FILTER (verdict) AS confirmed,
       count(*) FILTER (NOT verdict) AS cleared, sum(if(verdict, amount, 0))::DECIMAL(28, 2) AS confirmed_amount,
       avg(first_review - transaction_date) AS avg_days_to_review, reviewed / transactions AS review_rate,
       confirmed / nullif(confirmed + cleared, 0) AS confirmation_rate
FROM cases GROUP BY quarter_start, reason
