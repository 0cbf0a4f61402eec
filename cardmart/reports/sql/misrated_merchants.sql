-- Merchants with significantly more flagged facts than others of their risk level.
-- uses: linked_facts, gold_dim_merchant
WITH rated AS (
    SELECT merchant_id, risk_level, m.merchant_name, count(*) AS transactions,
           count(*) FILTER (is_fraud) AS fraud_count,
           sum(fraud_count) OVER level / sum(transactions) OVER level AS level_rate,
           fraud_count / transactions AS fraud_rate
    FROM linked_facts JOIN gold_dim_merchant m USING (merchant_id, risk_level) WHERE is_current
    GROUP BY merchant_id, risk_level, m.merchant_name
    WINDOW level AS (PARTITION BY risk_level)
)
SELECT *, if(fraud_rate > level_rate,
             fraud_count * ln(fraud_rate / level_rate) - transactions * (fraud_rate - level_rate), 0) AS evidence
FROM rated WHERE evidence >= 4
