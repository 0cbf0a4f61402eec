-- Monthly trade in the insert-only fact table and in the upserted one.
-- uses: facts, fact_upsert_corrections
WITH both_tables AS (
    SELECT true AS is_published, transaction_date, amount, is_fraud FROM facts
    UNION ALL
    SELECT false, transaction_date, amount, is_fraud FROM fact_upsert_corrections
)
SELECT date_trunc('month', transaction_date)::DATE AS month_start,
       count(*) FILTER (is_published) AS published_transactions,
       count(*) FILTER (NOT is_published) AS corrected_transactions,
       sum(if(is_published, amount, 0))::DECIMAL(28, 2) AS published_revenue,
       sum(if(is_published, 0, amount))::DECIMAL(28, 2) AS corrected_revenue,
       count(*) FILTER (is_published AND is_fraud) AS published_fraud_count,
       count(*) FILTER (NOT is_published AND is_fraud) AS corrected_fraud_count,
       (published_revenue - corrected_revenue) / nullif(corrected_revenue, 0) AS revenue_error
FROM both_tables GROUP BY month_start
