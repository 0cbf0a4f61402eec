-- Ids that are referred to but have no version.
-- uses: facts, gold_dim_customer, gold_dim_card, gold_dim_merchant
WITH mentions(relation, target, id) AS (
    SELECT 'fact_customer', 'customer', customer_id FROM facts
    UNION ALL SELECT 'fact_card', 'card', card_id FROM facts
    UNION ALL SELECT 'fact_merchant', 'merchant', merchant_id FROM facts
    UNION ALL SELECT 'card_customer', 'customer', customer_id FROM gold_dim_card WHERE is_current
), held(tag) AS (
    SELECT 'customer:' || customer_id FROM gold_dim_customer
    UNION SELECT 'card:' || card_id FROM gold_dim_card
    UNION SELECT 'merchant:' || merchant_id FROM gold_dim_merchant
), listed(tag) AS (
    SELECT 'customer:' || customer_id FROM raw_customers
    UNION SELECT 'card:' || card_id FROM raw_cards
    UNION SELECT 'merchant:' || merchant_id FROM raw_merchants
)
SELECT relation, id AS missing_id, referring_rows,
       CASE WHEN target || ':' || id IN (FROM listed) THEN 'REJECTED'
            WHEN target || ':' || upper(trim(id, ' ')) IN (FROM held) THEN 'MISSPELT' ELSE 'UNKNOWN' END AS cause
FROM (SELECT *, count(*) AS referring_rows FROM mentions GROUP BY ALL)
WHERE target || ':' || id NOT IN (FROM held)
