-- Fraud rate and score percentiles per risk level and overall.
-- uses: linked_facts
SELECT grouping(risk_level) = 1 AS is_total, risk_level, count(*) AS transactions,
       avg(if(is_fraud, 1, 0)) AS fraud_rate, count(fraud_score) AS scored, avg(fraud_score) AS avg_score,
       list(fraud_score ORDER BY fraud_score)[(count(fraud_score) * 50 + 99) // 100] AS median_score,
       list(fraud_score ORDER BY fraud_score)[(count(fraud_score) * 95 + 99) // 100] AS p95_score
FROM linked_facts GROUP BY ROLLUP (risk_level) HAVING count(*) > 0
