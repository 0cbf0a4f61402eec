-- The facts with the attributes of the versions valid when they were loaded.
-- uses: facts, gold_dim_customer, gold_dim_card, gold_dim_merchant
SELECT f.*,
       c.start_date AS customer_start, c.full_name, c.age_group, c.gender, c.city AS customer_city,
       k.start_date AS card_start, k.card_type, k.card_tier,
       m.start_date AS merchant_start, m.merchant_name, m.merchant_category, m.risk_level, m.is_high_risk,
       m.merchant_segment, m.city AS merchant_city
FROM facts f
ASOF LEFT JOIN gold_dim_customer c ON c.customer_id = f.customer_id AND c.start_date <= f.extract_date
ASOF LEFT JOIN gold_dim_card k ON k.card_id = f.card_id AND k.start_date <= f.extract_date
ASOF LEFT JOIN gold_dim_merchant m ON m.merchant_id = f.merchant_id AND m.start_date <= f.extract_date
