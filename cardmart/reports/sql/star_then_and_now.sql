-- uses: linked_facts, gold_dim_customer, gold_dim_card, gold_dim_merchant
WITH pairs AS (
    SELECT year(f.transaction_date)::INT AS year, f.amount, f.is_fraud,
           unnest(['city', 'age_group', 'card_tier', 'card_status', 'merchant_category', 'risk_level']) AS attribute,
           unnest([f.customer_city, f.age_group, f.card_tier, linked.card_status, f.merchant_category, f.risk_level])
               AS earlier,
           unnest([c.city, c.age_group, k.card_tier, k.card_status, m.merchant_category, m.risk_level]) AS present
    FROM linked_facts f
    LEFT JOIN gold_dim_card linked ON linked.card_id = f.card_id AND linked.start_date = f.card_start
    LEFT JOIN gold_dim_customer c ON c.customer_id = if(f.customer_start IS NULL, NULL, f.customer_id) AND c.is_current
    LEFT JOIN gold_dim_card k ON k.card_id = linked.card_id AND k.is_current
    LEFT JOIN gold_dim_merchant m ON m.merchant_id = if(f.merchant_start IS NULL, NULL, f.merchant_id) AND m.is_current
), sides AS (
    SELECT *, unnest([earlier, present]) AS attribute_value, unnest([true, false]) AS is_then FROM pairs
)
SELECT attribute, year, attribute_value,
       count(*) FILTER (is_then) AS transactions_then,
       sum(if(is_then, amount, 0))::DECIMAL(28, 2) AS revenue_then,
       count(*) FILTER (is_then AND is_fraud) AS fraud_count_then,
       count(*) FILTER (NOT is_then) AS transactions_now,
       sum(if(is_then, 0, amount))::DECIMAL(28, 2) AS revenue_now,
       count(*) FILTER (NOT is_then AND is_fraud) AS fraud_count_now
FROM sides
GROUP BY ALL
