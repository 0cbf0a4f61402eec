-- Current dimension values that differ from the member's latest silver row.
-- uses: gold_dim_customer, gold_dim_card, gold_dim_merchant
WITH pairs(dimension, natural_id, attribute, stored_value, source_value, last_seen) AS (
    SELECT 'customer', customer_id, unnest(['gender', 'city', 'country', 'email', 'date_of_birth']),
           unnest([v.gender, v.city, v.country, v.email, v.date_of_birth::VARCHAR]),
           unnest([s.gender, s.city, s.country, s.email, s.date_of_birth::VARCHAR]), extract_date
    FROM gold_dim_customer v JOIN silver_customers s USING (customer_id) WHERE is_current
    UNION ALL
    SELECT 'card', card_id, unnest(['customer_id', 'card_type', 'card_status', 'expiry_date', 'is_expired']),
           unnest([v.customer_id, v.card_type, v.card_status, v.expiry_date, v.is_expired::VARCHAR]),
           unnest([s.customer_id, s.card_type, s.card_status, s.expiry_date::VARCHAR, s.is_expired::VARCHAR]),
           extract_date
    FROM gold_dim_card v JOIN silver_cards s USING (card_id) WHERE is_current
    UNION ALL
    SELECT 'merchant', merchant_id, unnest(['merchant_name', 'merchant_category', 'city', 'country', 'risk_level']),
           unnest([v.merchant_name, v.merchant_category, v.city, v.country, v.risk_level]),
           unnest([s.merchant_name, s.merchant_category, s.city, s.country, s.risk_level]), extract_date
    FROM gold_dim_merchant v JOIN silver_merchants s USING (merchant_id) WHERE is_current
)
SELECT * FROM pairs
QUALIFY last_seen = max(last_seen) OVER (PARTITION BY dimension, natural_id)
    AND stored_value IS DISTINCT FROM source_value
